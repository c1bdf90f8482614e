"""Engaged reads (unusually long for their story), story popularity and reader classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import IDLE_SECONDS
from newsdwell.functions.time import Days
from newsdwell.operators.skew import skew_join
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_story_ids,
    english_story_events,
    filter_by_story_ids,
    aggregate_views_to_reads,
)
from newsdwell.plans.ingest.live_feeds import live_reads
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import feeds, files
from newsdwell.sources.csv import CSV_OPTIONS, read_csv
from newsdwell.sources.tables import Tables

# Smooth each story's mean dwell time with one pseudo-observation of seven seconds.
PRIOR_SECONDS = 7.0
PRIOR_READS = 1
# A read is engaged when its dwell time exceeds this multiple of the story's smoothed mean.
ENGAGEMENT_FACTOR = 2.5

# Inclusive read count thresholds per history period: the maximum for light readers, the minimum for suspected bots.
LIGHT_READS_THRESHOLD = 144
EXCESSIVE_READS_THRESHOLD = 9_630


def load_history_reads(tables: Tables, run: Run) -> DataFrame:
    """Load the history period's English reads, regardless of story eligibility."""
    return aggregate_views_to_reads(
        english_story_events(tables.front_events.filter(run.history.holds()))
    )


def compute_story_priors(reads: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the smoothed total dwell time and read count per story."""
    return reads.groupBy(*group_cols, "story_id").agg(
        (PRIOR_SECONDS + F.zeroifnull(F.sum("seconds"))).alias("prior_seconds"),
        (PRIOR_READS + F.count("*")).alias("prior_count"),
    )


def prior_mean() -> Column:
    return (F.col("prior_seconds") / F.col("prior_count")).alias("prior_mean")


def is_engaged() -> Column:
    return F.col("seconds") * F.col("prior_count") > ENGAGEMENT_FACTOR * F.col(
        "prior_seconds"
    )


def flag_engaged_reads(
    reads: DataFrame, stories: DataFrame, *group_cols: str
) -> DataFrame:
    """Return reads of the given stories with their priors and ``is_engaged`` (null if dwell time is null).

    The story filter is applied to the priors so that the much larger reads DataFrame is joined only once.
    """
    join_keys = [*group_cols, "story_id"]
    # A semi join would be pushed down into this branch only, causing the views to be scanned twice.
    priors = compute_story_priors(reads, *group_cols).join(
        stories.select(join_keys).distinct(), join_keys
    )
    return skew_join(reads, priors, join_keys).withColumn("is_engaged", is_engaged())


def load_history_with_engagement(tables: Tables, run: Run) -> DataFrame:
    """Load the history period's reads of eligible stories with an engagement flag."""
    return flag_engaged_reads(
        load_history_reads(tables, run), eligible_story_ids(tables.articles)
    )


def with_idf(stories: DataFrame, device_count_col: str, *group_cols: str) -> DataFrame:
    """Add the IDF weight ``ln(stories with any device / story's device count)``, null for a zero count.

    ``stories`` has one row per story and group and is scanned twice. Groups are the few days of a run.
    """
    totals = stories.groupBy(*group_cols).agg(
        F.count_if(F.col(device_count_col) > 0).alias("_stories")
    )
    if group_cols:
        with_totals = stories.join(F.broadcast(totals), list(group_cols))
    else:
        with_totals = stories.withColumn("_stories", totals.scalar())
    return with_totals.withColumn(
        "idf", F.ln(F.try_divide("_stories", device_count_col))
    ).drop("_stories")


def engaged_reads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the history period's reads whose dwell time exceeds their story's engagement threshold."""
    flagged_reads = load_history_with_engagement(
        current_tables(spark, data_dir, run), run
    )
    return flagged_reads.filter("is_engaged").select(
        *DEVICE_STORY_KEYS, "seconds", prior_mean()
    )


def story_popularity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write each eligible story's smoothed mean dwell time and IDF as of the end of the history period."""
    tables = current_tables(spark, data_dir, run)
    story_stats = materialize(
        load_history_with_engagement(tables, run)
        .groupBy("story_id")
        .agg(
            F.max("prior_seconds").alias("prior_seconds"),
            F.max("prior_count").alias("prior_count"),
            F.count_if("is_engaged").alias("engaged_devices"),
        )
    )
    popularity = (
        eligible_story_ids(tables.articles)
        .join(with_idf(story_stats, "engaged_devices"), "story_id", "left")
        .fillna(
            {
                "prior_seconds": PRIOR_SECONDS,
                "prior_count": PRIOR_READS,
                "engaged_devices": 0,
            }
        )
        .select(
            "story_id",
            "prior_seconds",
            "prior_count",
            prior_mean(),
            "engaged_devices",
            "idf",
        )
    )
    return Outputs(spark, run).parquet(
        f"story_popularity/as_of={run.history.next_day}", popularity
    )


def saved_popularity_reads(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    popularity_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Flag engagement in stored and live reads since ``as_of`` using that day's popularity snapshot.

    Defaults to the snapshot that ``story_popularity`` writes under this run's output root.
    """
    as_of = as_of or run.history.next_day
    snapshot_path = f"{popularity_dir or Outputs(spark, run).path('story_popularity')}/as_of={as_of}"
    if not files.is_complete(spark, snapshot_path):
        raise FileNotFoundError(
            f"no popularity table has been saved as {snapshot_path}"
        )
    priors = spark.read.schema(
        "story_id string, prior_seconds double, prior_count bigint"
    ).parquet(snapshot_path)

    tables = current_tables(spark, data_dir, run)
    stored = aggregate_views_to_reads(
        english_story_events(
            tables.front_events.filter(Days(as_of, run.days_ago(1)).holds())
        )
    )
    live = live_reads(
        feeds.filter_feed_lines(tables.raw_lines, feeds.BATCH_FEED).filter(
            F.col("folder_date") == run.day
        )
    )
    reads = stored.withColumn("read_source", F.lit("stored")).unionByName(
        live.withColumn("read_source", F.lit("live"))
    )
    stories = eligible_story_ids(tables.articles).join(priors, "story_id", "left")
    reads_with_priors = skew_join(
        reads,
        stories.fillna({"prior_seconds": PRIOR_SECONDS, "prior_count": PRIOR_READS}),
        "story_id",
    )
    engaged_flag = F.coalesce(is_engaged(), F.lit(False)).alias("is_engaged")
    return reads_with_priors.select(
        "read_source",
        *DEVICE_STORY_KEYS,
        "seconds",
        "prior_seconds",
        "prior_count",
        engaged_flag,
    )


def regular_readers(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify devices by read count as light, regular or excessive (suspected bots)."""
    tables = current_tables(spark, data_dir, run)
    non_idle_reads = load_history_reads(tables, run).filter(
        F.col("seconds") < IDLE_SECONDS
    )
    reads = filter_by_story_ids(non_idle_reads, eligible_story_ids(tables.articles))
    count = F.count("*")
    reader_class = (
        F.when(count <= LIGHT_READS_THRESHOLD, "light")
        .when(count >= EXCESSIVE_READS_THRESHOLD, "excessive")
        .otherwise("regular")
    )
    return reads.groupBy("device_id").agg(
        count.alias("read_count"), reader_class.alias("reader_class")
    )


def left_out_devices(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Log served devices whose vectors are not refreshed because they have no engaged reads.

    The CSV log is partitioned by run date. A rerun appends only devices missing from that partition.
    """
    tables = current_tables(spark, data_dir, run)
    partition_date = f"{run.day:%Y_%m_%d}"
    engaged_counts = (
        load_history_with_engagement(tables, run)
        .groupBy("device_id")
        .agg(F.count_if("is_engaged").alias("engaged"))
    )
    excluded_devices = materialize(
        tables.device_store.join(engaged_counts, "device_id", "left")
        .filter(F.zeroifnull("engaged") == 0)
        .select("device_id", F.col("engaged").isNotNull().alias("had_reads"))
    )
    _append_unlogged(
        excluded_devices,
        Outputs(spark, run).path(f"left_out_devices/left_out_date={partition_date}"),
    )
    return excluded_devices.select(
        "device_id", F.lit(partition_date).alias("left_out_date"), "had_reads"
    )


def _append_unlogged(devices: DataFrame, log_dir: str) -> None:
    spark = devices.sparkSession
    if files.exists(spark, log_dir):
        devices = devices.join(
            read_csv(spark, log_dir, devices.schema), "device_id", "left_anti"
        )
    devices.write.mode("append").options(**CSV_OPTIONS).csv(log_dir)
