"""End-to-end cluster refresh, from notification opens to published memberships and story scores."""

from __future__ import annotations

from dataclasses import replace
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.plans.clusters.kmeans import KMEANS_STARTS, MAX_CLUSTERS, cluster_devices
from newsdwell.plans.clusters.membership import (
    CLUSTER_LIMIT,
    publish_memberships,
    with_stable_ids,
)
from newsdwell.plans.clusters.scores import publish_open_rates, publish_time_scores
from newsdwell.plans.entities import get_cluster_assignments
from newsdwell.plans.serving import current_tables, get_or_create_device_store
from newsdwell.plans.tastes.rarity import notification_vectors
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import files


def assign_clusters(
    vectors: DataFrame, existing: DataFrame, seed: int, max_clusters: int, starts: int
) -> DataFrame:
    """Cluster the vectors and map the new clusters to existing cluster ids by highest overlap."""
    clustered = cluster_devices(materialize(vectors), seed, max_clusters, starts)
    labels = materialize(
        clustered.withColumnRenamed("cluster_id", "fresh_cluster_id").join(
            existing, "device_id", "full"
        )
    )
    return with_stable_ids(labels, max(max_clusters, CLUSTER_LIMIT)).select(
        "device_id",
        F.col("fresh_cluster_id").alias("model_cluster_id"),
        "cluster_id",
        "old_cluster_id",
        (~F.col("old_cluster_id").eqNullSafe(F.col("cluster_id"))).alias("is_written"),
        "embedding",
    )


def cluster_refresh_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    max_clusters: int = MAX_CLUSTERS,
    starts: int = KMEANS_STARTS,
) -> DataFrame:
    """Rebuild the device vectors, cluster them, and publish vectors, memberships and story scores.

    Assignments are checkpointed before any store is updated. An interrupted run restarted with the
    same settings resumes from the checkpoint, so it never remaps cluster ids against a partially
    updated store. After a completed run, or with different settings, the devices are reclustered.
    """
    tables = current_tables(spark, data_dir, run)
    outputs = Outputs(spark, run)
    store = get_or_create_device_store(tables, outputs)
    day_dir = f"cluster_assignments/run_day={run.day}"
    run_dir = f"{day_dir}/run_no={len(files.list_complete_folders(spark, outputs.path(f'{day_dir}/*/finished'))) + 1}"
    settings = data_dir, replace(run, output_root=None), max_clusters, starts
    checkpoint_dir = (
        f"{run_dir}/settings={sha256(repr(settings).encode()).hexdigest()[:16]}"
    )
    if not files.is_complete(spark, outputs.path(checkpoint_dir)):
        vectors = notification_vectors(tables, run).drop("story_count")
        existing = get_cluster_assignments(store.read())
        outputs.write_parquet(
            checkpoint_dir,
            assign_clusters(vectors, existing, run.seed, max_clusters, starts),
        )
    assignments = spark.read.parquet(outputs.path(checkpoint_dir))
    memberships = assignments.select("device_id", "cluster_id")

    def publish_devices() -> None:
        store.upsert(assignments.select("device_id", "embedding"))
        publish_memberships(store, memberships, outputs, run)

    run_concurrently(
        spark,
        publish_devices,
        lambda: publish_time_scores(tables, memberships, outputs, run),
        lambda: publish_open_rates(tables, memberships, outputs, run),
    )
    return outputs.parquet(f"{run_dir}/finished", assignments.drop("embedding"))
