"""End-to-end orchestration of the jobs that share the device store."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.plans.clusters.membership import cluster_membership_upsert
from newsdwell.plans.clusters.scores import (
    STORY_CLUSTER_KEYS,
    STORY_STORES,
    cluster_open_rates,
    cluster_time_scores,
    story_store,
)
from newsdwell.plans.interests.profiles import notification_profile_upsert
from newsdwell.plans.tastes.stored import device_vector_upsert
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs, with_output_root


def published_scores(outputs: Outputs) -> DataFrame:
    """Merge the four story stores into one row per (story, cluster) pair present in any of them."""
    store_dfs = (
        story_store(outputs, name)
        .read()
        .select("story_id", F.explode("clusters").alias("cluster_id", name))
        for name in STORY_STORES
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), store_dfs
    )
    merged = unioned.groupBy(*STORY_CLUSTER_KEYS).agg(
        *(F.max(name).alias(name) for name in STORY_STORES)
    )
    return merged.select(
        *STORY_CLUSTER_KEYS,
        "story_time_totals.*",
        F.col("story_time_scores").alias("score"),
        "story_open_totals.opened",
        "story_open_totals.shown",
        F.col("story_open_rates").alias("open_rate"),
    )


def serving_store_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score the stories, upsert vectors, memberships and labels into the device store, then rescore.

    Each step is a standalone job that locates the store under the output root and is safe to rerun.
    """
    run = with_output_root(spark, run)
    scoring_jobs = [cluster_time_scores, cluster_open_rates]
    for jobs in (
        scoring_jobs,
        [device_vector_upsert],
        [cluster_membership_upsert],
        [notification_profile_upsert],
        scoring_jobs,
    ):
        run_concurrently(spark, *(partial(job, spark, data_dir, run) for job in jobs))
    return published_scores(Outputs(spark, run))
