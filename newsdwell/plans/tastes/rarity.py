"""IDF-weighted device vectors. Rarely read stories get more weight because they are more informative."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import any_of, max_where
from newsdwell.functions.time import Days, midnight, strictly_between
from newsdwell.functions.vectors import divide_vector
from newsdwell.operators.reshape import unpivot
from newsdwell.operators.skew import skew_join
from newsdwell.operators.vector_sums import sum_vectors
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_articles,
    english_story_events,
    story_vectors,
)
from newsdwell.plans.ingest.live_feeds import live_reads
from newsdwell.plans.reading.engagement import flag_engaged_reads, with_idf
from newsdwell.plans.reading.notifications import count_notifications_by_period
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import feeds
from newsdwell.sources.csv import to_wide_vectors
from newsdwell.sources.tables import Tables

LOOKBACK_DAYS = 41


def idf_weighted_vectors(
    interactions: DataFrame, vectors: DataFrame, dimensions: int, *group_cols: str
) -> DataFrame:
    """Compute each device's mean of IDF-scaled story vectors, along with its ``vector_count``."""
    interactions = materialize(interactions.select(*group_cols, *DEVICE_STORY_KEYS))
    story_keys = [*group_cols, "story_id"]
    device_counts = interactions.groupBy(*story_keys).agg(
        F.count_distinct("device_id").alias("devices")
    )
    weighted = with_idf(device_counts, "devices", *group_cols).join(vectors, "story_id")
    sums = sum_vectors(
        skew_join(interactions, weighted, story_keys),
        [*group_cols, "device_id"],
        dimensions,
        "idf",
    )
    return sums.withColumn(
        "embedding", divide_vector("embedding", "vector_count")
    ).drop("total_weight")


def engaged_reads_as_of(tables: Tables, as_of_days: Sequence[date]) -> DataFrame:
    """Return the engaged reads for each ``as_of`` day, from that day's live feed and earlier stored events.

    The lookback windows mostly overlap, so the views are scanned and shuffled once for all days.
    """
    windows = {day: Days.before(day, LOOKBACK_DAYS) for day in as_of_days}
    max_dwell_aggs = (
        F.struct(
            F.lit(day).alias("as_of"),
            max_where(window.holds(), "time_spent").alias("seconds"),
            F.bool_or(window.holds()).alias("was_read"),
        )
        for day, window in windows.items()
    )
    stored = (
        english_story_events(
            tables.front_events.filter(
                any_of(window.holds() for window in windows.values())
            )
        )
        .groupBy(*DEVICE_STORY_KEYS)
        .agg(F.array(*max_dwell_aggs).alias("by_day"))
        .select(*DEVICE_STORY_KEYS, F.inline("by_day"))
        .filter("was_read")
        .drop("was_read")
    )
    lines = feeds.filter_feed_lines(
        tables.raw_lines, feeds.BATCH_FEED
    ).withColumnRenamed("folder_date", "as_of")
    live = materialize(live_reads(lines.filter(F.col("as_of").isin(*windows)), "as_of"))

    created_in_window = {
        day: {
            "is_current": strictly_between(
                "created_at", midnight(window.first), midnight(day)
            )
        }
        for day, window in windows.items()
    }
    stories_by_day = eligible_articles(tables.articles).select(
        "story_id", unpivot("as_of", created_in_window)
    )
    return flag_engaged_reads(
        stored.unionByName(live), stories_by_day.filter("is_current"), "as_of"
    ).filter("is_engaged")


def notification_vectors(tables: Tables, run: Run) -> DataFrame:
    """Build device vectors from the stories whose notifications were opened in the history period."""
    opens = count_notifications_by_period(tables, run, run.history).filter(
        F.col("opened") > 0
    )
    vectors = story_vectors(tables.article_vectors, run.dimensions)
    return idf_weighted_vectors(opens, vectors, run.dimensions).withColumnRenamed(
        "vector_count", "story_count"
    )


def idf_device_vectors(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Build device vectors from engaged reads as of each of ``days``, by default the last three.

    The output is partitioned by day, and a run overwrites only the partitions for ``days``.
    """
    tables = current_tables(spark, data_dir, run)
    days = days or list(Days.ending(run.day, 3))
    engaged_reads = engaged_reads_as_of(tables, days)
    vectors = story_vectors(tables.article_vectors, run.dimensions)
    device_vectors = idf_weighted_vectors(
        engaged_reads, vectors, run.dimensions, "as_of"
    )
    return Outputs(spark, run).days(
        "idf_device_vectors",
        device_vectors.withColumnRenamed("vector_count", "read_count"),
        "as_of",
        days,
    )


def notification_device_vectors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build device vectors from opened notifications and write them as arrays and as one column per dimension."""
    outputs = Outputs(spark, run)
    vectors = notification_vectors(current_tables(spark, data_dir, run), run)
    device_vectors = outputs.parquet("notification_device_vectors", vectors)
    outputs.write_parquet(
        "notification_device_vectors_wide",
        to_wide_vectors(device_vectors, run.dimensions),
    )
    return device_vectors
