"""Time-decayed device vectors, which give recent reads more weight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import EPSILON
from newsdwell.functions.events import IDLE_SECONDS
from newsdwell.functions.time import DAY_MS
from newsdwell.functions.vectors import divide_vector
from newsdwell.operators.skew import skew_join
from newsdwell.operators.vector_sums import sum_vectors
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_story_ids,
    english_story_events,
    filter_by_story_ids,
    story_vectors,
)
from newsdwell.plans.features.vectors import with_deviation
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

LOOKBACK_MS = 7 * DAY_MS
# Exponential decay time constant: a read's weight drops by a factor of e over this interval.
DECAY_MS = 10 * DAY_MS


def last_week_reads_by_event_time(tables: Tables, run: Run) -> DataFrame:
    """Return English reads of eligible stories with a client event timestamp in the week before the run."""
    in_week = F.col("event_timestamp").between(
        run.time_ms - LOOKBACK_MS, run.time_ms - 1
    )
    reads = (
        english_story_events(tables.front_events.filter(in_week))
        .groupBy(*DEVICE_STORY_KEYS)
        .agg(
            F.max("time_spent").alias("seconds"),
            F.max("event_timestamp").alias("last_ms"),
        )
    )
    return filter_by_story_ids(
        reads.filter(F.col("seconds") < IDLE_SECONDS),
        eligible_story_ids(tables.articles),
    )


def time_decayed_vectors(
    reads: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Average each device's story vectors, weighted by time-decayed deviation; null if total weight is near zero."""
    age_ms = reads.select(F.max("last_ms")).scalar() - F.col("last_ms")
    weighted = with_deviation(reads).select(
        *DEVICE_STORY_KEYS,
        (F.col("deviation") * F.exp(-age_ms / DECAY_MS)).alias("weight"),
    )
    sums = sum_vectors(
        skew_join(weighted, vectors, "story_id"), ["device_id"], dimensions, "weight"
    )
    embedding = F.when(
        F.abs("total_weight") > EPSILON, divide_vector("embedding", "total_weight")
    )
    return sums.select(
        "device_id",
        F.col("vector_count").alias("read_count"),
        embedding.alias("embedding"),
    )


def decayed_device_vectors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build device vectors, weighting reads by recency and by deviation from the device's median dwell time."""
    tables = current_tables(spark, data_dir, run)
    reads = materialize(last_week_reads_by_event_time(tables, run))
    device_vectors = time_decayed_vectors(
        reads, story_vectors(tables.article_vectors, run.dimensions), run.dimensions
    )
    return Outputs(spark, run).parquet("decayed_device_vectors", device_vectors)
