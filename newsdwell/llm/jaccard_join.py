"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Deduplicate documents with identical n-gram sets into one representative, regardless of group size.
2. Shuffle the representatives by band hash to find the buckets with more than one member.
3. Group buckets with the same smallest member into a cell, so a text is shuffled once per cell, not per band.
   Split large cells into tiles of bounded size, which are distributed across tasks.
4. In each tile, compute exact Jaccard similarity for the pairs whose first matching band belongs to its cell, so
   every candidate pair is verified exactly once. Emit only a link count and one edge per member, not the pairs.
5. Run connected components on the edges to get the clusters.

Counting the links in a group of distinct but mutually similar texts is quadratic in the group size.
That work is distributed across tasks as matrix products and is never capped. Clustering alone can skip
pairs that are already connected, so without link counts such a group takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.llm import arrays
from newsdwell.llm.components import connected_components
from newsdwell.llm.corpus import stored, sanitized_text
from newsdwell.llm.texts import flatten_strings, map_text_chunks, shingle_hashes
from newsdwell.operators.skew import skew_join
from newsdwell.session import shuffle_partitions

_TILE_KEYS = ("cell", "low_part", "high_part")
_PART_BYTES = 2 << 20
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two documents are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {threshold}"
        )


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    max_hashes: int = 160,
    tile_rows: int = 1024,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per ``doc_id`` with its link count (``n_links``) and its cluster's smallest id (``class_id``).

    Two documents are linked if their sets of ``shingle_words``-grams, lowercased and split on ASCII whitespace,
    meet the Jaccard ``threshold``. Clusters are the connected components. A link at the threshold is found with
    probability ``recall``, and a more similar pair almost certainly. ``tile_rows`` does not affect the result.
    Disabling ``count_links`` gives the same clusters, omits ``n_links``, and is much cheaper for large groups.

    A text shorter than ``shingle_words`` is a single n-gram, so null, empty and blank texts are duplicates
    of each other. Long texts are not truncated. Rows with a null id are dropped. Rows that share an id are
    treated as one document, whose text is chosen by hash. Other columns are ignored.
    """
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("version", F.xxhash64("text"))

    signature = map_text_chunks(
        partial(_compute_signatures, banding, shingle_words),
        "digest binary, bands array<long>",
        F.col("text"),
    )
    doc_struct = F.struct(
        "version", F.octet_length("text").alias("size"), signature.alias("sketch")
    )
    signatures = (
        texts.select("doc_id", doc_struct.alias("own"))
        .groupBy("doc_id")
        .agg(F.min("own").alias("own"))
    )
    signatures = stored(
        signatures.select("doc_id", "own.version", "own.size", "own.sketch.*")
    )
    representatives = signatures.groupBy("digest").agg(
        F.min(
            F.struct(F.col("doc_id").alias("node"), "version", "size", "bands")
        ).alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = stored(representatives.select("digest", "copies", "first.*"))

    def verify_candidates(seats: DataFrame) -> DataFrame:
        verify_partition = partial(_verify_tiles, banding, shingle_words, threshold)
        return stored(
            _tiles(seats, nodes, texts).mapInArrow(
                verify_partition, "node long, root long, links long"
            )
        )

    members = _split_cells(_cell_members(nodes), tile_rows)
    cluster_id = F.coalesce("root", "node").alias("class_id")
    if count_links:
        verified = verify_candidates(
            _assign_part_ranges(members, F.col("part"), F.lit(0), F.col("parts") - 1)
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        enriched_nodes = nodes.join(link_counts, "node", "left").join(
            connected_components(_edges(verified)), "node", "left"
        )
        clusters = enriched_nodes.select(
            "digest",
            cluster_id,
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    else:
        clusters = nodes.join(
            _find_component_roots(members, verify_candidates, tile_rows), "node", "left"
        ).select("digest", cluster_id)
    return skew_join(signatures.select("doc_id", "digest"), clusters, "digest").drop(
        "digest"
    )


def drop_near_duplicates(documents: DataFrame, **settings: float) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster and rows with a null id, deduplicating identical rows."""
    clusters = cluster_near_duplicates(documents, count_links=False, **settings)
    duplicate_ids = clusters.filter(F.col("doc_id") != F.col("class_id")).select(
        "doc_id"
    )
    retained_docs = documents.select("doc_id", F.struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    # Use groupBy because ``distinct`` does not support map columns.
    return retained_docs.groupBy("doc_id", "row").count().select("row.*")


def _cell_members(nodes: DataFrame) -> DataFrame:
    """Return one row per ``cell`` and ``node`` in a shared bucket. ``owns`` lists the bands assigned to that cell."""
    node_buckets = nodes.select(
        "node", "size", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("members")
    )
    collisions = skew_join(
        node_buckets, buckets.filter(F.col("members") > 1).drop("members"), "bucket"
    )
    return stored(
        collisions.groupBy("cell", "node", "size").agg(
            F.collect_list("band").alias("owns")
        )
    )


def _part_count(rows: Column, size: Column, tile_rows: int) -> Column:
    return F.least(
        F.greatest(F.ceil(rows / tile_rows), F.ceil(size / _PART_BYTES)), rows
    )


def _part_id(num_parts_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_parts_col)


def _split_cells(members: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each cell, adding its number of ``parts`` and each member's ``part``."""
    cells = members.groupBy("cell").agg(
        _part_count(F.count("*"), F.sum("size"), tile_rows).alias("parts")
    )
    return skew_join(members, cells, "cell").withColumn("part", _part_id("parts"))


def _assign_part_ranges(
    members: DataFrame, part: Column, first_met: Column, last_met: Column
) -> DataFrame:
    """Assign each member its part and the inclusive range of parts to compare it with."""
    return members.select(
        "cell",
        "node",
        "owns",
        part.alias("part"),
        first_met.alias("first_met"),
        last_met.alias("last_met"),
    )


def _edges(verified: DataFrame) -> DataFrame:
    return verified.filter(F.col("root") < F.col("node")).select("node", "root")


def _find_component_roots(
    members: DataFrame,
    verify_candidates: Callable[[DataFrame], DataFrame],
    tile_rows: int,
) -> DataFrame:
    """Find the same component roots as verifying all candidate pairs, using two passes over far fewer pairs.

    The first pass compares each part with itself and its two neighbours. This connects most of a group of
    similar texts and fully resolves cells with one or two parts. The second pass resolves the remaining cells.
    """
    part, num_parts = F.col("part"), F.col("parts")
    adjacent_ranges = _assign_part_ranges(
        members, part, F.greatest(part - 1, F.lit(0)), F.least(part + 1, num_parts - 1)
    )
    roots = connected_components(_edges(verify_candidates(adjacent_ranges)))
    unresolved = stored(
        _unresolved_part_ranges(members.filter(num_parts > 2), roots, tile_rows)
    )
    return (
        roots
        if unresolved.isEmpty()
        else connected_components(
            roots.unionByName(_edges(verify_candidates(unresolved)))
        )
    )


def _unresolved_part_ranges(
    members: DataFrame, roots: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign part ranges that cover all pairs in a cell except those already connected within its largest cluster."""
    labeled_members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes = labeled_members.groupBy("cell", "root").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    largest = F.max(F.struct("rows", "size", "root"))
    cells = cluster_sizes.groupBy("cell").agg(
        largest["root"].alias("main_root"),
        _part_count(largest["rows"], largest["size"], tile_rows).alias("main_parts"),
        _part_count(
            F.sum("rows") - largest["rows"], F.sum("size") - largest["size"], tile_rows
        ).alias("rest_parts"),
    )
    in_largest_cluster = F.col("root") == F.col("main_root")
    rest_parts = F.col("rest_parts")
    return _assign_part_ranges(
        skew_join(labeled_members, cells.filter(rest_parts > 0), "cell"),
        part=F.when(in_largest_cluster, rest_parts + _part_id("main_parts")).otherwise(
            _part_id("rest_parts")
        ),
        first_met=F.lit(0),
        last_met=F.when(in_largest_cluster, rest_parts).otherwise(
            rest_parts + F.col("main_parts")
        )
        - 1,
    )


def _tiles(seats: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to the part assignments and repartition by tile. A tile pairs two parts of a cell, or one with itself."""
    with_texts = (
        seats.join(
            nodes.select("node", F.col("version").alias("chosen"), "bands", "copies"),
            "node",
        ).join(texts.withColumnRenamed("doc_id", "node"), "node")
        # A range predicate keeps this equality out of the join keys, which avoids a second shuffle.
        .filter(F.col("version").between(F.col("chosen"), F.col("chosen")))
    )
    part = F.col("part")
    other_part = F.col("other_part")
    tiled = with_texts.withColumn(
        "other_part", F.explode(F.sequence("first_met", "last_met"))
    ).select(
        "cell",
        F.least(part, other_part).alias("low_part"),
        F.greatest(part, other_part).alias("high_part"),
        *("part", "node", "copies", "bands", "owns", "text"),
    )
    return tiled.repartition(
        shuffle_partitions(seats.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "node")


def _compute_signatures(
    banding: LshBanding, shingle_words: int, texts: pa.Array
) -> pa.StructArray:
    shingles, offsets = shingle_hashes(texts, shingle_words)
    digests = []
    for start, stop in pairwise(offsets.tolist()):
        sorted_shingles = np.sort(shingles[start:stop])
        digests.append(
            blake2b(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ],
                digest_size=16,
            ).digest()
        )

    # Force odd values: zero is unchanged by any multiplier, so it would be the minimum of every hash function.
    hashes32 = shingles.astype(np.uint32) | 1
    bands = np.tile(arrays.hash_multipliers(banding.bands)[:, None], len(texts))
    for hash_idx, multiplier in enumerate(
        arrays.hash_multipliers(banding.bands * banding.rows).astype(np.uint32)
    ):
        band = hash_idx // banding.rows
        bands[band] = arrays.mix64(
            bands[band] + np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
        )
    return arrays.struct_array(
        digest=pa.array(digests, pa.binary()),
        bands=arrays.matrix_to_list_array(bands.T.view(np.int64)),
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that contain only complete tiles, each with its tile offsets."""

    def get_tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return arrays.run_offsets(*(rows[name].to_numpy() for name in _TILE_KEYS))

    def iter_chunks(
        rows: pa.RecordBatch,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        tile_offsets = get_tile_offsets(rows)
        for tile_slice in arrays.chunk_slices(
            np.diff(flatten_strings(rows["text"])[1][tile_offsets]), _PART_BYTES
        ):
            chunk = rows[tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]]
            chunk = chunk.take(
                arrays.run_offsets(
                    *(chunk[name].to_numpy() for name in (*_TILE_KEYS, "node"))
                )[:-1]
            )
            yield chunk, get_tile_offsets(chunk)

    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = get_tile_offsets(rows)[-2]
        yield from iter_chunks(rows[:last_tile_start])
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield from iter_chunks(rows)


def _verify_tiles(
    banding: LshBanding,
    shingle_words: int,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, tile_offsets in _rebatch_by_tile(batches):
        nodes, copies, part = (
            rows[name].to_numpy() for name in ("node", "copies", "part")
        )
        side_masks = (
            part == rows["low_part"].to_numpy(),
            part == rows["high_part"].to_numpy(),
        )
        bands = arrays.as_matrix(rows["bands"], banding.bands)
        owned_bands = np.zeros(bands.shape, bool)
        owned_bands[
            rows["owns"].value_parent_indices().to_numpy(),
            rows["owns"].flatten().to_numpy(),
        ] = True
        shingles, offsets = shingle_hashes(rows["text"], shingle_words)

        link_counts = np.zeros(len(rows), np.int64)
        roots = nodes.copy()
        for start, stop in pairwise(tile_offsets.tolist()):
            tile = slice(start, stop)
            left, right = (np.flatnonzero(mask[tile]) for mask in side_masks)
            adjacency = _owned_pairs(bands[tile], owned_bands[tile], left, right)
            if adjacency.any():
                shingle_offsets = offsets[start : stop + 1]
                adjacency &= (
                    _jaccard(
                        shingles[shingle_offsets[0] : shingle_offsets[-1]],
                        shingle_offsets - shingle_offsets[0],
                        left,
                        right,
                    )
                    >= threshold
                )
                link_counts[start + left] = adjacency @ copies[start + right]
                link_counts[start + right] = copies[start + left] @ adjacency
                roots[tile] = nodes[tile][
                    _tile_component_roots(adjacency, left, right, stop - start)
                ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _owned_pairs(
    bands: np.ndarray, owned_bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose first matching band belongs to this cell, excluding self-pairs."""
    band_matches = bands[left, None, :] == bands[None, right, :]
    return (
        band_matches.any(axis=2)
        & owned_bands[left[:, None], band_matches.argmax(axis=2)]
        & (left[:, None] != right)
    )


def _jaccard(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each left-right pair by multiplying incidence matrices of the shared n-grams."""
    num_sets = len(offsets) - 1
    entries = np.sort(
        arrays.distinct(shingles)[1] * num_sets + arrays.offsets_to_row_indices(offsets)
    )
    shingle_ids, set_ids = np.divmod(
        entries[arrays.run_offsets(entries)[:-1]], num_sets
    )
    set_sizes = np.bincount(set_ids)
    is_shared = np.bincount(shingle_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    set_ids = set_ids[is_shared[shingle_ids]]

    intersection_sizes = np.zeros((len(left), len(right)))
    num_columns = int(is_shared.sum())
    for first_column in range(0, num_columns, _COLUMN_BATCH_SIZE):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMN_BATCH_SIZE]
        )
        incidence = np.zeros(
            (num_sets, min(_COLUMN_BATCH_SIZE, num_columns - first_column)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )


def _tile_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, count: int
) -> np.ndarray:
    """Return the smallest index in each tile member's connected component."""
    labels = np.arange(count, dtype=np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        np.minimum.at(
            labels,
            prev_labels[left],
            np.where(adjacency, prev_labels[right], count).min(axis=1),
        )
        np.minimum.at(
            labels,
            prev_labels[right],
            np.where(adjacency, prev_labels[left, None], count).min(axis=0),
        )
        for _ in range(math.ceil(math.log2(count))):
            labels = labels[labels]
    return labels
