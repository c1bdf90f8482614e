"""Cluster relabelling that keeps ids stable across runs to minimize device store writes."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.operators.bounded import collect_bounded
from newsdwell.plans.serving import current_tables, get_or_create_device_store
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs

CLUSTER_LIMIT = 2_000

_CLUSTER_MAPPING_SCHEMA = pa.schema(
    {
        "fresh_cluster_id": pa.int64(),
        "cluster_id": pa.int64(),
        "overlap_pct": pa.float64(),
        "device_count": pa.int64(),
    }
)


def _match_greedily(
    overlap_counts: Iterable[tuple[int | None, int | None, int]],
) -> Iterator[tuple[int, int, float | None, int]]:
    """Yield cluster id mapping rows from the device counts per (new, existing) cluster pair."""
    counts_by_new_id = defaultdict(Counter)
    existing_sizes = Counter()
    for new_id, existing_id, device_count in overlap_counts:
        if new_id is not None:
            counts_by_new_id[new_id][existing_id] = device_count
        if existing_id is not None:
            existing_sizes[existing_id] += device_count

    available_ids = sorted(existing_sizes)
    unused_ids = count(max(available_ids, default=-1) + 1)
    for new_id, counts in sorted(counts_by_new_id.items()):
        if available_ids:
            overlap_pcts = [
                100 * counts[existing_id] / existing_sizes[existing_id]
                for existing_id in available_ids
            ]
            max_overlap = max(overlap_pcts)
            yield new_id, available_ids.pop(
                overlap_pcts.index(max_overlap)
            ), max_overlap, counts.total()
        else:
            yield new_id, next(unused_ids), None, counts.total()


def map_cluster_ids(labels: DataFrame, cluster_limit: int = CLUSTER_LIMIT) -> DataFrame:
    """Map each ``fresh_cluster_id`` to the existing ``cluster_id`` with the highest overlap.

    Overlap is the share of the existing cluster's devices that fall in the new cluster. New clusters
    are matched greedily in ascending id order, and get unused ids once all existing ids are assigned.
    Spark aggregates the overlap counts and the driver matches them sequentially, so the collected
    data scales with the number of clusters, not devices. Fails if there are more combinations than
    ``cluster_limit`` new and ``cluster_limit`` existing clusters can produce.
    """
    overlaps = labels.groupBy("fresh_cluster_id", "cluster_id").count()
    counts = collect_bounded(
        overlaps, (cluster_limit + 1) ** 2, "combinations of fresh and served clusters"
    )
    rows = [
        dict(zip(_CLUSTER_MAPPING_SCHEMA.names, row))
        for row in _match_greedily(zip(*counts.to_pydict().values()))
    ]
    return labels.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _CLUSTER_MAPPING_SCHEMA)
    )


def with_stable_ids(labels: DataFrame, cluster_limit: int) -> DataFrame:
    """Return the newly clustered devices with their remapped ``cluster_id`` and their ``old_cluster_id``."""
    id_mapping = F.broadcast(
        map_cluster_ids(labels, cluster_limit).select("fresh_cluster_id", "cluster_id")
    )
    return labels.withColumnRenamed("cluster_id", "old_cluster_id").join(
        id_mapping, "fresh_cluster_id"
    )


def publish_memberships(
    store: KeyedTable, incoming: DataFrame, outputs: Outputs, run: Run
) -> DataFrame:
    """Upsert and return the incoming rows whose ``cluster_id`` differs from the stored value."""
    incoming = incoming.select("device_id", "cluster_id")
    written = store.upsert(
        store.differing(incoming).withColumn("updated_ms", run.stamp())
    )
    counts = incoming.select(
        F.count("*").alias("offered"),
        written.select(F.count("*")).scalar().alias("written"),
    )
    outputs.report("cluster_memberships", counts)
    return written


def cluster_relabel(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cluster_limit: int = CLUSTER_LIMIT,
) -> DataFrame:
    """Return the mapping from the device store's new cluster ids to stable ids."""
    return map_cluster_ids(
        current_tables(spark, data_dir, run).device_store, cluster_limit
    )


def cluster_membership_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cluster_limit: int = CLUSTER_LIMIT,
) -> DataFrame:
    """Publish the store's new clusters under stable ids, upserting only devices whose cluster changed."""
    tables = current_tables(spark, data_dir, run)
    outputs = Outputs(spark, run)
    store, incoming = run_concurrently(
        spark,
        lambda: get_or_create_device_store(tables, outputs),
        lambda: with_stable_ids(tables.device_store, cluster_limit),
    )
    written = publish_memberships(store, incoming, outputs, run).select(
        "device_id", F.lit(True).alias("is_written")
    )
    memberships = store.read().select("device_id", "cluster_id", "updated_ms")
    return memberships.join(written, "device_id", "left").fillna(False, ["is_written"])
