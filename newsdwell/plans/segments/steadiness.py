"""Interests that are stable over a month, and the device segments derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.functions.columns import all_of, any_of, round_for_comparison, sum_where
from newsdwell.functions.events import is_main_app_row
from newsdwell.functions.time import Days
from newsdwell.operators.ordering import top_per_group
from newsdwell.plans.entities import with_master_columns
from newsdwell.plans.segments.counters import (
    DEVICE_CATEGORY_KEYS,
    LOYAL_DAYS,
    category_counters,
    count_viewing_days,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

PERIOD_DAYS = 10
# An interest is stable if the relative change is within MAX_STABLE_CHANGE for every pair of periods
# and within SMALL_CHANGE_THRESHOLD for at least one pair.
MAX_STABLE_CHANGE = 0.6
SMALL_CHANGE_THRESHOLD = 0.3

POWER_FLAGS = ("power", "non-power")
SIGNATURE_CATEGORIES = tuple(name for name in CORE_CATEGORIES if name != "science")
COMPARED_CATEGORIES = ("national", "entertainment", "world", "sports")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator, F.when(denominator > 0, denominator))


def _relative_change(earlier_col: str, later_col: str) -> Column:
    return round_for_comparison(
        _safe_divide(F.abs(F.col(later_col) - F.col(earlier_col)), F.col(earlier_col))
    )


def flag_stable_interests(category_trend: DataFrame, run: Run) -> DataFrame:
    """Compute time per view in three periods (``b1`` to ``b3``) and ``is_steady`` per device and category."""
    period_3 = run.last_full_days(PERIOD_DAYS)
    period_2 = period_3.preceding(PERIOD_DAYS)
    period_1 = period_2.preceding(PERIOD_DAYS)
    time_per_view = (
        _safe_divide(
            sum_where(days.holds(), "time_spent"),
            sum_where(days.holds(), "short_views"),
        ).alias(name)
        for name, days in {"b1": period_1, "b2": period_2, "b3": period_3}.items()
    )
    counters = category_counters(
        category_trend.filter(is_main_app_row()), Days(period_1.first, period_3.last)
    )
    changes = [
        _relative_change("b1", "b2"),
        _relative_change("b1", "b3"),
        _relative_change("b2", "b3"),
    ]
    all_within_limit = all_of(change <= MAX_STABLE_CHANGE for change in changes)
    is_stable = all_within_limit & any_of(
        change <= SMALL_CHANGE_THRESHOLD for change in changes
    )
    return (
        counters.groupBy(*DEVICE_CATEGORY_KEYS)
        .agg(*time_per_view)
        .withColumn("is_steady", is_stable)
    )


def get_stable_interests(tables: Tables, run: Run) -> DataFrame:
    stable_interests = flag_stable_interests(tables.category_trend, run).filter(
        "is_steady"
    )
    geo_mean = F.cbrt(F.col("b1") * F.col("b2") * F.col("b3"))
    return with_master_columns(
        stable_interests, tables.devices, "power_user_flg"
    ).select(
        *DEVICE_CATEGORY_KEYS,
        "power_user_flg",
        "b1",
        "b2",
        "b3",
        geo_mean.alias("geo_mean"),
    )


def collect_stable_categories(stable_interests: DataFrame) -> DataFrame:
    """Collect a sorted array of stable categories for each device with a known power-user flag."""
    flagged = stable_interests.filter(F.col("power_user_flg").isin(*POWER_FLAGS))
    return flagged.groupBy("device_id", "power_user_flg").agg(
        F.sort_array(F.collect_list("category")).alias("categories")
    )


def count_category_overlaps(category_sets: DataFrame) -> DataFrame:
    """Count devices per power-user flag and ordered pair of that flag's categories, including zero counts.

    Pre-aggregates by category set, so pairs are exploded once per distinct set rather than per device.
    """
    set_counts = materialize(
        category_sets.groupBy("power_user_flg", "categories").agg(
            F.count("*").alias("devices")
        )
    )
    exploded = set_counts.withColumn("category", F.explode("categories"))
    # Add a zero-count set of all categories per flag so that pairs with no shared devices still appear.
    all_categories = exploded.groupBy("power_user_flg").agg(
        F.collect_set("category").alias("categories")
    )
    return (
        set_counts.unionByName(all_categories.withColumn("devices", F.lit(0)))
        .withColumn("category", F.explode("categories"))
        .withColumn("other_category", F.explode("categories"))
        .groupBy("power_user_flg", "category", "other_category")
        .agg(F.sum("devices").alias("shared_devices"))
    )


def consistent_interests(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the categories in which a device's time per view was stable over three ten-day periods."""
    return get_stable_interests(Tables(spark, data_dir), run)


def interest_signatures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Group devices by their set of stable categories and add the group size to each device."""
    stable_interests = get_stable_interests(Tables(spark, data_dir), run).filter(
        F.col("category").isin(*SIGNATURE_CATEGORIES)
    )
    devices = collect_stable_categories(stable_interests).withColumns(
        {
            "category_count": F.size("categories"),
            "signature": F.concat(F.array_join("categories", "_"), F.lit("_")),
        }
    )
    # Safe to broadcast: two flags times the subsets of nine categories give at most 1,024 groups.
    group_keys = ["power_user_flg", "signature"]
    group_sizes = devices.groupBy(*group_keys).agg(F.count("*").alias("group_size"))
    signatures = devices.join(F.broadcast(group_sizes), group_keys).select(
        *devices.columns, "group_size"
    )
    return Outputs(spark, run).parquet("interest_signatures", signatures)


def category_overlap(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count devices per pair of stable categories and write one CSV matrix per power-user flag."""
    overlaps = materialize(
        count_category_overlaps(
            collect_stable_categories(
                get_stable_interests(Tables(spark, data_dir), run)
            )
        )
    )
    with_headings = overlaps.withColumn(
        "heading", F.concat(F.lit("with_"), "other_category")
    )
    matrix = (
        with_headings.groupBy("power_user_flg", "category")
        .pivot("heading")
        .sum("shared_devices")
    )
    Outputs(spark, run).matrices(
        "category_overlap", matrix, one_per="power_user_flg", row_label="category"
    )
    return overlaps


def interest_breadth(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count devices by power-user class and number of stable categories, including zero."""
    tables = Tables(spark, data_dir)
    category_counts = (
        flag_stable_interests(tables.category_trend, run)
        .groupBy("device_id")
        .agg(F.count_if("is_steady").cast("int").alias("category_count"))
    )
    return (
        with_master_columns(category_counts, tables.devices, "power_user_flg")
        .groupBy(
            F.coalesce("power_user_flg", F.lit("unknown")).alias("user_class"),
            "category_count",
        )
        .agg(F.count("*").alias("device_count"))
    )


def steady_category_regions(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    categories: Sequence[str] = COMPARED_CATEGORIES,
) -> DataFrame:
    """Count devices per power-user flag in each Venn diagram region of stable interest in ``categories``."""
    stable_interests = get_stable_interests(Tables(spark, data_dir), run).filter(
        F.col("category").isin(*categories)
    )
    return (
        collect_stable_categories(stable_interests)
        .groupBy("power_user_flg", "categories")
        .agg(F.count("*").alias("device_count"))
    )


def steadiest_categories(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, places: int = 3
) -> DataFrame:
    """Return each loyal power user's stable categories that changed least between the first two periods."""
    tables = Tables(spark, data_dir)
    activity = count_viewing_days(
        tables.category_trend, run.last_full_days(3 * PERIOD_DAYS)
    )
    candidates = (
        get_stable_interests(tables, run)
        .filter(F.col("power_user_flg") == "power")
        .join(activity.filter(F.col("days_active") >= LOYAL_DAYS), "device_id")
        .select(
            *DEVICE_CATEGORY_KEYS,
            "days_active",
            _relative_change("b1", "b2").alias("change"),
            "geo_mean",
        )
    )
    return top_per_group(
        candidates, ["device_id"], ["change", "category"], places, "place"
    )
