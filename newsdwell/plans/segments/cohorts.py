"""Device cohorts by top-ranked category, and their notification open rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES, is_core
from newsdwell.functions.columns import (
    EPSILON,
    sum_columns,
    flag,
    percent_where,
    sum_where,
)
from newsdwell.functions.events import (
    CARD_VIEW,
    NOTIFICATION_OPENED,
    NOTIFICATION_SHOWN,
    has_device,
    is_main_app_row,
    event_name_in,
)
from newsdwell.functions.time import Days
from newsdwell.operators.reshape import unpivot, spread
from newsdwell.operators.skew import skew_join
from newsdwell.plans.entities import filter_master_rows
from newsdwell.plans.interests.ranks import TOP_RANK, monthly_ranks
from newsdwell.plans.interests.weights import compute_interest_weights
from newsdwell.plans.segments.counters import LOYAL_DAYS
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

COHORT_DAYS = 30
NO_COHORT = "not_clustered_in_top10"
TOTAL_POINTS = 10
ENGAGEMENT_MEASURES = ("views", "seconds", "shown", "opened")


def _filter_house_app_events(events: DataFrame, days: Days) -> DataFrame:
    return events.filter(days.holds() & is_main_app_row() & has_device())


def _latest_ranks(tables: Tables, run: Run) -> DataFrame:
    return monthly_ranks(
        tables.category_scores.filter(F.col("score_month") == run.score_month)
    )


def cohort_members(tables: Tables, run: Run) -> DataFrame:
    """Return one row per active English Android device and cohort, with activity and device master columns."""
    days = run.last_full_days(COHORT_DAYS)
    activity = (
        _filter_house_app_events(tables.front_events, days)
        .filter(event_name_in(CARD_VIEW))
        .groupBy("device_id")
        .agg(F.count("*").alias("views"), days.count_distinct().alias("active_days"))
    )
    audience = filter_master_rows(tables.devices).filter(
        (F.upper("platform") == "ANDROID") & (F.col("tenant") == "en")
    )
    top_categories = (
        _latest_ranks(tables, run)
        .filter(is_core() & (F.col("interest_rank") == TOP_RANK))
        .select("device_id", F.col("category").alias("cohort"))
    )
    return (
        activity.join(audience, "device_id")
        .join(top_categories, "device_id", "left")
        .fillna(NO_COHORT, ["cohort"])
    )


def _view_measures(front_events: DataFrame, days: Days) -> DataFrame:
    views = _filter_house_app_events(front_events, days)
    return views.select(
        "device_id",
        "hash_id",
        F.lit(1).alias("views"),
        F.col("time_spent").alias("seconds"),
    )


def _notification_measures(other_events: DataFrame, days: Days) -> DataFrame:
    notifications = _filter_house_app_events(other_events, days).filter(
        event_name_in(NOTIFICATION_SHOWN, NOTIFICATION_OPENED)
    )
    return notifications.select(
        "device_id",
        "hash_id",
        flag(event_name_in(NOTIFICATION_SHOWN)).alias("shown"),
        flag(event_name_in(NOTIFICATION_OPENED)).alias("opened"),
    )


def sum_by_core_category(
    events: DataFrame, articles: DataFrame, *measures: str
) -> DataFrame:
    """Sum the measures per device, pivoted by core category into ``<category>_<measure>`` columns."""
    exploded_articles = articles.select(
        "hash_id", F.explode("categories").alias("entry")
    )
    position = F.array_position(
        F.lit(list(CORE_CATEGORIES)), F.replace("entry", F.lit(" "))
    )
    categories = exploded_articles.select("hash_id", position.alias("position")).filter(
        F.col("position") > 0
    )
    sum_exprs = (
        F.zeroifnull(sum_where(F.col("position") == index, measure)).alias(
            f"{category}_{measure}"
        )
        for index, category in enumerate(CORE_CATEGORIES, start=1)
        for measure in measures
    )
    return skew_join(events, categories, "hash_id").groupBy("device_id").agg(*sum_exprs)


def _unpivot_categories(
    wide_df: DataFrame, keys: list[str], *measures: str
) -> DataFrame:
    cols_by_category = {
        category: {measure: f"{category}_{measure}" for measure in measures}
        for category in CORE_CATEGORIES
    }
    return wide_df.select(*keys, unpivot("category", cols_by_category))


def score_open_rates(totals: DataFrame) -> DataFrame:
    """Allocate each cohort's points across categories with an open rate above the cohort's weighted average."""
    cohort_window = Window.partitionBy("cohort")
    open_pct = F.col("open_pct")
    exposure = F.col("exposure")
    excess_pct = F.col("excess_pct")
    excess = open_pct - F.try_divide(
        F.sum(open_pct * exposure).over(cohort_window),
        F.sum(exposure).over(cohort_window),
    )
    return (
        totals.withColumn("open_pct", F.try_divide(100.0 * F.col("opened"), "shown"))
        .withColumn("exposure", F.col("shown") / (COHORT_DAYS * F.col("mau")))
        .withColumn("excess_pct", F.when(excess >= EPSILON, excess).otherwise(0.0))
        .withColumn(
            "points",
            F.zeroifnull(
                F.try_divide(
                    TOTAL_POINTS * excess_pct, F.sum(excess_pct).over(cohort_window)
                )
            ),
        )
        .drop("mau")
    )


def open_rates_by_cohort(tables: Tables, run: Run) -> DataFrame:
    notifications = _notification_measures(
        tables.other_events, run.last_full_days(COHORT_DAYS)
    )
    device_totals = sum_by_core_category(
        notifications, tables.articles, "shown", "opened"
    )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in device_totals.columns
        if name != "device_id"
    )
    members = cohort_members(tables, run).join(device_totals, "device_id", "left")
    cohort_totals = members.groupBy("cohort").agg(F.count("*").alias("mau"), *sum_exprs)
    return score_open_rates(
        _unpivot_categories(cohort_totals, ["cohort", "mau"], "shown", "opened")
    )


def blend_points(weights: DataFrame, open_rates: DataFrame) -> DataFrame:
    """Compute a normalized sum of cohort points per device, weighted by its interest in each cohort's category."""
    # Small enough to broadcast: one cohort per core category, plus one for all other devices.
    cohort_points = F.broadcast(
        spread(open_rates, ["cohort"], "category", CORE_CATEGORIES, "points")
    )
    weighted_points = (
        weights.join(cohort_points, F.col("category") == F.col("cohort"))
        .groupBy("device_id", "score_month")
        .agg(
            *(
                F.sum(F.col("weight") * F.col(category)).alias(category)
                for category in CORE_CATEGORIES
            )
        )
        .withColumn("total", sum_columns(CORE_CATEGORIES))
        .filter(F.col("total") >= EPSILON)
    )
    cols_by_category = {
        category: {"points": TOTAL_POINTS * F.col(category) / F.col("total")}
        for category in CORE_CATEGORIES
    }
    return weighted_points.select("device_id", unpivot("category", cols_by_category))


def cohort_report(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile each cohort by size, views, loyalty, new installs and acquisition source."""
    is_new = run.last_full_days(COHORT_DAYS).holds(F.to_date("created_at"))
    members = cohort_members(Tables(spark, data_dir), run)
    report = members.groupBy("cohort").agg(
        F.count("*").alias("mau"),
        F.sum("views").alias("views"),
        F.avg("active_days").alias("avg_active_days"),
        F.count_if(is_new).alias("new_devices"),
        F.zeroifnull(sum_where(is_new, "views")).alias("new_views"),
        percent_where(F.col("power_user_flg") == "power").alias("power_pct"),
        percent_where(F.col("attributed_at").isNull()).alias("organic_pct"),
        percent_where(F.col("active_days") >= LOYAL_DAYS).alias("loyal_pct"),
    )
    return Outputs(spark, run).table("cohort_report", report)


def device_category_engagement(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write view and notification totals as one wide row per device and return them unpivoted by core category."""
    tables = Tables(spark, data_dir)
    days = run.last_full_days(COHORT_DAYS)
    events = _view_measures(tables.front_events, days).unionByName(
        _notification_measures(tables.other_events, days), allowMissingColumns=True
    )
    wide_df = sum_by_core_category(events, tables.articles, *ENGAGEMENT_MEASURES)
    stored_df = Outputs(spark, run).table("device_category_engagement", wide_df)
    long_df = _unpivot_categories(stored_df, ["device_id"], *ENGAGEMENT_MEASURES)
    return long_df.filter(sum_columns(["views", "shown", "opened"]) > 0)


def cohort_open_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score each cohort's notification open rate per category against the cohort average."""
    return open_rates_by_cohort(Tables(spark, data_dir), run)


def device_notification_mix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Allocate ten notification points per device based on the open rates of cohorts matching its interests."""
    tables = Tables(spark, data_dir)
    return blend_points(
        compute_interest_weights(_latest_ranks(tables, run)),
        open_rates_by_cohort(tables, run),
    )
