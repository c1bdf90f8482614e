"""Aggregate reads directly from the partition directories delivered by upstream systems."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.time import Days
from newsdwell.plans.entities import DEVICE_STORY_KEYS, english_story_events
from newsdwell.plans.ingest.live_feeds import live_views
from newsdwell.plans.ingest.stored_events import BAD_DAYS
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.day_folders import days_to_scan, read_migrated_day_partitions
from newsdwell.sources.feeds import read_delivered_lines
from newsdwell.sources.tables import SCHEMAS

ARCHIVE_MIGRATION_DATE = date(2024, 3, 1)
# The daily partitions lag the live feed by this many days.
FEED_DAYS = 2


def count_views(stored_events: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Return the stored view count, live view count and maximum time spent per device and story."""
    stored = english_story_events(stored_events).select(
        *DEVICE_STORY_KEYS, "time_spent", F.lit(False).alias("is_live")
    )
    live = live_views(batch_lines).select(
        *DEVICE_STORY_KEYS, "time_spent", F.lit(True).alias("is_live")
    )
    grouped_views = stored.unionByName(live).groupBy(*DEVICE_STORY_KEYS)
    return grouped_views.agg(
        F.count_if(~F.col("is_live")).alias("stored_views"),
        F.count_if("is_live").alias("live_views"),
        F.max("time_spent").alias("seconds"),
    )


def delivered_folder_reads(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    old_root: str | None = None,
    new_root: str | None = None,
    feed_root: str | None = None,
    moved_on: date = ARCHIVE_MIGRATION_DATE,
    stored_days: Days | None = None,
    live_days: Days | None = None,
    bad_days: Sequence[date] = BAD_DAYS,
) -> DataFrame:
    """Overwrite ``delivered_reads`` from the upstream daily and hourly partitions, reading them in place.

    The root paths default to ``old``, ``new`` and ``feed`` under ``data_dir``. By default the feed covers
    the last two days, and the daily partitions cover the rest of the run's history.
    """
    live_days = Days.ending(run.day, FEED_DAYS) if live_days is None else live_days
    stored_days = (
        Days(run.history.first, run.days_ago(FEED_DAYS))
        if stored_days is None
        else stored_days
    )
    archive_roots = old_root or f"{data_dir}/old", new_root or f"{data_dir}/new"
    scan_dates = days_to_scan(stored_days, run.day, bad_days=bad_days)
    events = read_migrated_day_partitions(
        spark, *archive_roots, moved_on, "front", SCHEMAS["front_events"], scan_dates
    )
    feed_lines = read_delivered_lines(spark, feed_root or f"{data_dir}/feed", live_days)
    return Outputs(spark, run).table("delivered_reads", count_views(events, feed_lines))
