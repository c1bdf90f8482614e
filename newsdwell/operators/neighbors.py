"""Cosine nearest-neighbor search over DataFrames with an ``id`` and a non-zero ``embedding``.

Each vector is assigned to the *cell* of its nearest k-means centroid and searches that home cell first.
Its k-th best match sets a search radius, and it probes only the other cells within that radius. The
number of probed cells grows with the table, so nearby cells are clustered into a fixed number of
*cell groups* (also called ``districts``), and a query is shuffled once per group rather than once per
cell. Cells and groups are split into tiles of bounded size, and each tile emits only the top k matches
per query.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.columns import COMPARISON_DECIMALS
from newsdwell.functions.vectors import unit_vector
from newsdwell.operators.bounded import collect_bounded
from newsdwell.operators.kernels import largest_per_row, to_matrix, unit_rows
from newsdwell.operators.learning import fit_kmeans
from newsdwell.operators.ordering import top_per_group
from newsdwell.operators.skew import skew_join
from newsdwell.operators.tiles import TILE_SIDE, map_tiles
from newsdwell.sinks.scratch import materialize

INDEX_ITERATIONS = 5
NUM_CELL_GROUPS = 16

_VECTOR_BATCH_SIZE = 250
# In radians. Exceeds the largest angle whose cosine still rounds to 1.
_ANGLE_TOLERANCE = 1e-4
# Tile side multiplier for cell groups. Their tiles can be larger because they are multiplied one cell at a time.
_CELL_GROUP_TILE_SIDES = 32

Kernel = Callable[[pa.Table, pa.Table], pa.Table]
ProbeFilter = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def nearest_neighbors(
    vectors: DataFrame,
    count: int,
    radius_factor: float = 1.0,
    cell_size: int = TILE_SIDE,
    max_cells: int = 16_384,
    tile_side: int = TILE_SIDE,
    seed: int = 1,
) -> DataFrame:
    """Return each vector's ``count`` nearest neighbors as ``id``, ``neighbor_rank``, ``other_id`` and ``cosine``.

    The search is exact when ``radius_factor`` is 1. Smaller values skip cells beyond that fraction of
    the angle to the query's k-th best match. Cells are fitted on all vectors. The centroids are sent to
    every task, so the cell count is capped at ``max_cells``, beyond which cells grow larger. Cosines are
    compared to nine decimal places, and ties are broken by the smallest id. Self-matches are excluded.
    """
    # Identical vectors have the same neighbors, so query only one of them. No result can contain more than
    # the first count + 1 duplicates, so the rest are dropped to bound the cost of heavily duplicated vectors.
    vectors = vectors.withColumn(
        "digest", F.unhex(F.md5(F.col("embedding").cast("string")))
    )
    capped = materialize(top_per_group(vectors, ["digest"], ["id"], count + 1, "copy"))
    is_first = F.col("copy") == 1
    centroids = _fit_centroids(capped.filter(is_first), cell_size, max_cells, seed)
    order_by = [F.desc("closeness"), "other_id"]

    def keep_top_k(pairs: DataFrame) -> DataFrame:
        return top_per_group(pairs, ["asker"], order_by, count + 1, "place")

    if centroids is None:
        indexed = capped.withColumn("cell", F.explode(F.array(F.lit(0))))
    else:
        indexed = materialize(
            capped.withColumn("home", _nearest_cell(centroids)).select(
                *capped.columns, "home.*"
            )
        )
    candidates = indexed.select("id", "embedding", "cell")
    queries = indexed.filter(is_first).select(candidates.columns)
    top_k = keep_top_k(
        _best_per_tile(queries, candidates, _make_cell_kernel(count + 1), tile_side)
    )
    if centroids is not None:
        top_k = materialize(top_k)
        kth_cosines = top_k.filter(F.col("place") == count + 1).select(
            F.col("asker").alias("id"), "cosine"
        )
        in_range = _make_probe_filter(
            indexed.filter(is_first), centroids, radius_factor
        )
        groups = _group_cells(centroids)
        probes = _route_queries(indexed.filter(is_first), kth_cosines, in_range, groups)
        group_id = F.from_json(F.lit(str(groups.tolist())), "array<int>")[F.col("cell")]
        group_candidates = candidates.select(
            "id", "embedding", F.col("cell").alias("home"), group_id.alias("cell")
        )
        search = _make_cell_group_kernel(count + 1, in_range, tile_side)
        probe_matches = _best_per_tile(
            probes, group_candidates, search, tile_side * _CELL_GROUP_TILE_SIDES
        )
        top_k = keep_top_k(top_k.drop("place").unionByName(probe_matches))

    with_query_id = skew_join(
        vectors,
        capped.filter(is_first).select("digest", F.col("id").alias("asker")),
        "digest",
    )
    matches = skew_join(with_query_id, top_k, "asker").filter(
        F.col("id") != F.col("other_id")
    )
    ranked = top_per_group(matches, ["id"], order_by, count, "neighbor_rank")
    return ranked.select("id", "neighbor_rank", "other_id", "cosine")


def _best_per_tile(
    queries: DataFrame, candidates: DataFrame, search: Kernel, tile_side: int
) -> DataFrame:
    schema = "asker string, other_id string, cosine double, closeness double"
    return map_tiles(queries, candidates, search, schema, tile_side)


def _make_cell_kernel(count: int) -> Kernel:
    def find_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        cosines = (
            unit_rows(to_matrix(queries["embedding"]))
            @ unit_rows(to_matrix(candidates["embedding"])).T
        )
        rounded_cosines = cosines.round(COMPARISON_DECIMALS)
        rows, cols = largest_per_row(rounded_cosines, count)
        return pa.table(
            {
                "asker": queries["id"].take(rows),
                "other_id": candidates["id"].take(cols),
                "cosine": cosines[rows, cols],
                "closeness": rounded_cosines[rows, cols],
            }
        )

    return find_top_k


def _make_cell_group_kernel(
    count: int, in_range: ProbeFilter, batch_size: int
) -> Kernel:
    """Build a kernel that finds each query's top matches in its probed cells.

    Matches worse than the query's k-th best match in its home cell are discarded.
    """

    def find_top_k(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        query_vecs = unit_rows(to_matrix(queries["embedding"]))
        cand_vecs = unit_rows(to_matrix(candidates["embedding"]))
        home_cells = queries["home"].to_numpy()
        kth_cosines = queries["cosine"].to_numpy()
        cells, cell_idx = np.unique(candidates["home"].to_numpy(), return_inverse=True)

        def split_batches(indices: np.ndarray) -> list[np.ndarray]:
            return [
                indices[start : start + batch_size]
                for start in range(0, len(indices), batch_size)
            ]

        batches = split_batches(np.arange(len(query_vecs)))
        probe_mask = np.vstack(
            [
                in_range(query_vecs[idx], home_cells[idx], kth_cosines[idx], cells)
                for idx in batches
            ]
        )
        # Running top k per query, best first. Empty slots hold a sentinel below any valid cosine.
        top_idx = np.full((len(query_vecs), count), -1)
        top_cosines = np.full((len(query_vecs), count), -2.0)
        min_cosines = np.nan_to_num(kth_cosines, nan=-2.0)
        for cell in range(len(cells)):
            for cand_idx in split_batches(np.flatnonzero(cell_idx == cell)):
                for query_idx in split_batches(np.flatnonzero(probe_mask[:, cell])):
                    cosines = query_vecs[query_idx] @ cand_vecs[cand_idx].T
                    cutoffs = (
                        np.maximum(min_cosines[query_idx], top_cosines[query_idx, -1])
                        - 2 * 10.0**-COMPARISON_DECIMALS
                    )
                    rows, cols = np.divmod(
                        np.flatnonzero(cosines >= cutoffs[:, np.newaxis]), len(cand_idx)
                    )
                    to_update = query_idx[np.unique(rows)]
                    merged_queries = np.append(
                        np.repeat(to_update, count), query_idx[rows]
                    )
                    merged_matches = np.append(top_idx[to_update], cand_idx[cols])
                    merged_cosines = np.append(
                        top_cosines[to_update], cosines[rows, cols]
                    )
                    order = np.lexsort(
                        (
                            merged_matches,
                            -merged_cosines.round(COMPARISON_DECIMALS),
                            merged_queries,
                        )
                    )
                    best_idx = order[
                        np.searchsorted(merged_queries[order], to_update)[:, np.newaxis]
                        + np.arange(count)
                    ]
                    top_idx[to_update], top_cosines[to_update] = (
                        merged_matches[best_idx],
                        merged_cosines[best_idx],
                    )
        rows, ranks = np.nonzero(top_idx >= 0)
        return pa.table(
            {
                "asker": queries["id"].take(rows),
                "other_id": candidates["id"].take(top_idx[rows, ranks]),
                "cosine": top_cosines[rows, ranks],
                "closeness": top_cosines[rows, ranks].round(COMPARISON_DECIMALS),
            }
        )

    return find_top_k


def _fit_centroids(
    vectors: DataFrame, cell_size: int, max_cells: int, seed: int
) -> np.ndarray | None:
    """Fit unit-length cell centroids, or return ``None`` if there is only one cell."""
    num_vectors = vectors.count()
    num_cells = min(math.ceil(num_vectors / cell_size), max_cells)
    if num_cells < 2:
        return None
    # Random initialization puts more centroids in dense regions, which keeps cell sizes roughly balanced.
    kmeans = KMeans(k=num_cells, seed=seed, maxIter=INDEX_ITERATIONS, initMode="random")
    model = fit_kmeans(
        kmeans,
        vectors.withColumn("embedding", unit_vector("embedding")),
        "id",
        num_vectors,
    )
    return unit_rows(np.array(model.clusterCenters()))


def _nearest_cell(centroids: np.ndarray) -> Column:
    @F.arrow_udf("cell int, angle double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        unit_vecs = unit_rows(to_matrix(vectors))
        batches = np.array_split(
            unit_vecs, math.ceil(len(unit_vecs) / _VECTOR_BATCH_SIZE)
        )
        cells = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        angles = np.arccos((unit_vecs * centroids[cells]).sum(axis=1).clip(-1, 1))
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), angles], ["cell", "angle"]
        )

    return assign_cell("embedding")


def _group_cells(centroids: np.ndarray) -> np.ndarray:
    """Assign each cell to a group by k-means on the centroids. Grouping affects the shuffle, not the results."""
    group_centroids = centroids[:NUM_CELL_GROUPS]
    for _ in range(INDEX_ITERATIONS):
        groups = (centroids @ group_centroids.T).argmax(axis=1)
        group_centroids = unit_rows(np.eye(len(group_centroids))[groups].T @ centroids)
    return groups


def _make_probe_filter(
    queries: DataFrame, centroids: np.ndarray, radius_factor: float
) -> ProbeFilter:
    """Build a predicate that selects the non-home cells that could improve on a query's k-th best match.

    A vector in another cell lies beyond the hyperplane bisecting the two centroids, and within that
    cell's radius of its centroid. Each gives a lower bound on its angle to the query. A query with
    fewer than k matches has an unbounded search radius.
    """
    cell_stats = collect_bounded(
        queries.groupBy("cell").agg(F.max("angle").alias("radius")),
        len(centroids),
        "cells",
    )
    radii = np.full(len(centroids), -np.inf)
    radii[cell_stats["cell"].to_numpy()] = cell_stats["radius"].to_numpy()

    def in_range(
        vecs: np.ndarray,
        home_cells: np.ndarray,
        kth_cosines: np.ndarray,
        cells: np.ndarray,
    ) -> np.ndarray:
        centroid_cosines = vecs @ centroids[cells].T
        centroid_dists = np.sqrt(
            np.maximum(
                2 - 2 * centroids[home_cells] @ centroids[cells].T, _ANGLE_TOLERANCE**2
            )
        )
        margins = (vecs * centroids[home_cells]).sum(
            axis=1, keepdims=True
        ) - centroid_cosines
        max_angles = (
            np.nan_to_num(radius_factor * np.arccos(kth_cosines.clip(-1, 1)), nan=np.pi)
            + _ANGLE_TOLERANCE
        )
        mask = (
            margins
            <= centroid_dists
            * np.where(max_angles < np.pi / 2, np.sin(max_angles), np.inf)[
                :, np.newaxis
            ]
        )
        rows, cols = np.nonzero(mask)
        mask[rows, cols] = (
            np.arccos(centroid_cosines[rows, cols].clip(-1, 1)) - radii[cells[cols]]
            <= max_angles[rows]
        )
        return mask & (home_cells[:, np.newaxis] != cells)

    return in_range


def _route_queries(
    queries: DataFrame,
    kth_cosines: DataFrame,
    in_range: ProbeFilter,
    districts: np.ndarray,
) -> DataFrame:
    """Emit one row per query and cell group to probe, with the group id in ``cell``."""

    @F.arrow_udf("array<int>")
    def find_probe_groups(
        vectors: pa.Array, cells: pa.Array, cosines: pa.Array
    ) -> pa.Array:
        vecs = unit_rows(to_matrix(vectors))
        home_cells = cells.to_numpy()
        cutoffs = cosines.to_numpy(zero_copy_only=False)
        group_mask = np.zeros((len(vecs), districts.max() + 1), bool)
        for start in range(0, len(vecs), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            rows, cols = np.nonzero(
                in_range(
                    vecs[batch],
                    home_cells[batch],
                    cutoffs[batch],
                    np.arange(len(districts)),
                )
            )
            group_mask[start + rows, districts[cols]] = True
        rows, cols = np.nonzero(group_mask)
        offsets = np.searchsorted(rows, np.arange(len(vecs) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cols.astype(np.int32))

    groups = find_probe_groups("embedding", "cell", "cosine").alias("districts")
    routes = queries.join(kth_cosines, "id", "left").select(
        "id", "embedding", F.col("cell").alias("home"), "cosine", groups
    )
    return (
        materialize(routes).withColumn("cell", F.explode("districts")).drop("districts")
    )
