"""Scans, extracts and late-arrival statistics for the stored event tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import (
    app_language,
    has_device,
    is_not_secondary_app,
    platform_group,
)
from newsdwell.functions.time import Days, epoch_to_date, is_epoch_seconds
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.day_folders import days_to_scan, read_day_partitions
from newsdwell.sources.tables import Tables

# Dates whose event partitions are known to be corrupt.
BAD_DAYS = (date(2024, 3, 17),)
MAIN_FEEDS = ("My Feed", "All News")
EXTRACT_DAYS = 11


def count_views_by_audience(views: DataFrame) -> DataFrame:
    """Aggregate views, devices and time spent by date, platform and app language, excluding secondary apps."""
    valid_views = views.filter(is_not_secondary_app()).dropna(
        subset=["platform", "tenant"]
    )
    audience_columns = (
        platform_group().alias("platform_group"),
        app_language().alias("app_language"),
    )
    return valid_views.groupBy("event_date", *audience_columns).agg(
        F.count("*").alias("views"),
        F.count_if(F.col("feed_category").isin(*MAIN_FEEDS)).alias("feed_views"),
        F.count_distinct(F.when(has_device(), F.col("device_id"))).alias("devices"),
        F.sum("time_spent").alias("seconds"),
    )


def count_arrival_lags(events: DataFrame) -> DataFrame:
    """Count events by ``source``, arrival date and lag in days between event time and arrival."""
    lag_days = F.datediff("event_date", epoch_to_date("event_timestamp"))
    return events.groupBy("source", "event_date", lag_days.alias("lag_days")).agg(
        F.count("*").alias("event_count"),
        F.count_if(is_epoch_seconds("event_timestamp")).alias("in_seconds"),
    )


def dated_view_scan(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    requested: Days | None = None,
    padding: int = 3,
    bad_days: Sequence[date] = BAD_DAYS,
) -> DataFrame:
    """Count views by audience over a padded range of daily partitions, skipping ``bad_days``.

    The requested range defaults to the two weeks ending three days before the run. Each run overwrites
    only the partitions it reads, so repaired data is picked up and other partitions are left unchanged.
    """
    requested = requested or Days.ending(run.days_ago(3), 14)
    views = Tables(spark, data_dir).front_events.select(
        "device_id",
        "app_name",
        "platform",
        "tenant",
        "feed_category",
        "time_spent",
        "event_date",
    )
    outputs = Outputs(spark, run)
    scan_dates = days_to_scan(requested, run.day, padding, bad_days)
    filtered_views = views.filter(F.col("event_date").isin(scan_dates)).hint(
        "rebalance", "event_date"
    )
    outputs.days("views_by_day", filtered_views, "event_date", scan_dates)
    return count_views_by_audience(
        read_day_partitions(
            spark, outputs.path("views_by_day"), views.schema, scan_dates
        )
    )


def late_event_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Report event arrival lag per daily partition, to determine how much padding a scan needs."""
    tables = Tables(spark, data_dir)
    views, other_events = (
        tables.read(name).select(
            F.lit(name).alias("source"), "event_date", "event_timestamp"
        )
        for name in ("front_events", "other_events")
    )
    return count_arrival_lags(views.unionByName(other_events))


def category_trend_extract(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    start_day: date | None = None,
) -> DataFrame:
    """Export eleven days of main-app category counters with at least one short view, for notification analysis.

    The extract starts on the first day of the run's month unless ``start_day`` is given.
    """
    start_day = start_day or run.month.first
    date_range = Days(start_day, start_day + timedelta(days=EXTRACT_DAYS - 1))
    is_main_app = F.col("app_name").isNull() | F.upper("app_name").isin(
        "UNKNOWN", "HOUSE"
    )
    viewed_categories = Tables(spark, data_dir).category_trend.filter(
        date_range.holds() & (F.col("short_views") >= 1) & is_main_app
    )
    return Outputs(spark, run).parquet(
        f"category_trend_extract/{start_day:%Y_%m_%d}", viewed_categories
    )
