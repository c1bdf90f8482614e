"""Monthly features from the daily counters per device and category."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.categories import canonical_category
from newsdwell.functions.columns import round_for_comparison, flag
from newsdwell.functions.events import has_device, is_main_app_row
from newsdwell.functions.time import Days, utc_literal
from newsdwell.operators.ordering import with_percent_rank
from newsdwell.plans.entities import filter_master_rows, with_master_columns
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

DEVICE_CATEGORY_KEYS = ("device_id", "category")
COUNTER_COLUMNS = (
    "short_views",
    "time_spent",
    "full_story_time",
    "notif_open",
    "notif_shown",
    "bookmarked",
    "shared",
    "back_views",
)
# Devices above this monthly view count are ranked as a separate peer group.
HEAVY_READER_VIEWS = 50
# Minimum active days per month for a device to count as loyal.
LOYAL_DAYS = 21
# The power user flag is undefined for installs before this date, so they form a separate class.
POWER_FLAG_SINCE = datetime(2020, 4, 1)
EARLY_INSTALL = "before_apr_2020"


def category_counters(category_trend: DataFrame, days: Days) -> DataFrame:
    """Return counter rows in the date range that have a device and a category, with canonical category names."""
    valid_counters = category_trend.filter(
        days.holds() & has_device() & F.col("category").isNotNull()
    )
    return valid_counters.withColumn("category", canonical_category())


def count_viewing_days(category_trend: DataFrame, days: Days) -> DataFrame:
    """Count each device's days with at least one card view in the date range."""
    counters_with_views = category_trend.filter(
        days.holds() & has_device() & (F.col("short_views") >= 1)
    )
    return counters_with_views.groupBy("device_id").agg(
        days.count_distinct().alias("days_active")
    )


def rank_categories(
    category_trend: DataFrame, devices: DataFrame, days: Days
) -> DataFrame:
    """Rank dwell time per view within each peer group, then rank categories within each device."""
    device_window = Window.partitionBy("device_id")
    category_totals = (
        category_counters(category_trend.filter(is_main_app_row()), days)
        .groupBy(*DEVICE_CATEGORY_KEYS)
        .agg(
            F.sum("short_views").alias("short_views"),
            F.sum("time_spent").alias("time_spent"),
        )
    )
    category_stats = with_master_columns(
        category_totals, devices, "power_user_flg"
    ).select(
        *DEVICE_CATEGORY_KEYS,
        "power_user_flg",
        "short_views",
        F.sum("short_views").over(device_window).alias("total_views"),
        F.try_divide("time_spent", "short_views").alias("avg_time_spent"),
    )
    peer_percentiles = with_percent_rank(
        materialize(category_stats).withColumn(
            "is_heavy", F.col("total_views") > HEAVY_READER_VIEWS
        ),
        ["power_user_flg", "category", "is_heavy"],
        round_for_comparison("avg_time_spent"),
        "category_percentile",
    )
    # Rank unviewed categories separately so they do not inflate the ranks of viewed ones.
    rank_window = Window.partitionBy("device_id", flag(F.col("short_views") >= 1))
    return peer_percentiles.drop("is_heavy").withColumns(
        {
            "time_rank": F.percent_rank().over(
                rank_window.orderBy("category_percentile")
            ),
            "view_rank": F.percent_rank().over(rank_window.orderBy("short_views")),
        }
    )


def segmentation_days(run: Run) -> Days:
    """Return the rolling 31-day range used to score interests."""
    return run.last_full_days(31)


def category_percentiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each device's time-per-view percentiles by category, among its peers and across its own categories."""
    tables = Tables(spark, data_dir)
    return rank_categories(
        tables.category_trend, tables.devices, segmentation_days(run)
    )


def monthly_category_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Sum the calendar month's counters per known device and category, and derive ratio features."""
    tables = Tables(spark, data_dir)
    category_totals = (
        category_counters(tables.category_trend, run.month)
        .groupBy(*DEVICE_CATEGORY_KEYS)
        .agg(*(F.sum(counter).alias(counter) for counter in COUNTER_COLUMNS))
    )
    is_early_install = F.col("created_at") < utc_literal(POWER_FLAG_SINCE)
    device_classes = filter_master_rows(tables.devices).select(
        "device_id",
        F.when(is_early_install, EARLY_INSTALL)
        .otherwise(F.col("power_user_flg"))
        .alias("power_user_flg"),
    )
    device_window = Window.partitionBy("device_id")
    time_per_view = F.try_divide("time_spent", "short_views")
    features = category_totals.join(device_classes, "device_id").select(
        *DEVICE_CATEGORY_KEYS,
        "power_user_flg",
        *COUNTER_COLUMNS,
        F.sum("short_views").over(device_window).alias("total_views"),
        F.try_divide(100.0 * F.col("notif_open"), "notif_shown").alias("open_pct"),
        F.try_divide(100.0 * F.col("back_views"), "short_views").alias("back_pct"),
        time_per_view.alias("avg_time_spent"),
        F.try_divide(time_per_view, F.sum(time_per_view).over(device_window)).alias(
            "time_share"
        ),
    )
    return Outputs(spark, run).parquet(
        f"monthly_category_features/{run.day:%Y_%m}", features
    )


def activity_percentiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each device's percentile rank by active days in the calendar month.

    Active day counts have low cardinality, so a small cumulative histogram avoids a global sort.
    """
    activity = count_viewing_days(Tables(spark, data_dir).category_trend, run.month)
    days_active = F.col("days_active")
    cumulative_counts = activity.select(
        F.array(
            *(
                F.count_if(days_active < day_count)
                for day_count in range(len(run.month) + 2)
            )
        )
    )
    with_histogram = activity.withColumn("fewer_than", cumulative_counts.scalar())
    other_device_count = F.greatest(F.element_at("fewer_than", -1) - 1, F.lit(1))
    percentile = 100.0 * F.col("fewer_than")[days_active] / other_device_count
    return with_histogram.select(
        "device_id", "days_active", percentile.alias("days_active_percentile")
    )
