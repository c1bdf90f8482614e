"""Dwell time per device and category, bucketed by session depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.categories import canonical_category
from newsdwell.functions.columns import sum_columns, round_for_comparison, flag
from newsdwell.functions.events import IDLE_SECONDS, has_device, is_main_app_row
from newsdwell.functions.time import Days
from newsdwell.operators.ordering import number_rows
from newsdwell.operators.skew import skew_join
from newsdwell.plans.segments.counters import DEVICE_CATEGORY_KEYS, segmentation_days
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sources.tables import Tables

# First card number of each session depth band. Dwell time drops as a session progresses.
BAND_STARTS = {"band_1": 1, "band_2": 6, "band_3": 18, "band_4": 79}


def _article_categories(articles: DataFrame) -> DataFrame:
    exploded_articles = articles.select(
        "hash_id", F.explode("categories").alias("entry")
    ).dropna()
    return exploded_articles.select(
        "hash_id", canonical_category(F.translate("entry", "- ", "_")).alias("category")
    )


def _band_number(card_number: Column) -> Column:
    return sum_columns(flag(card_number >= start) for start in BAND_STARTS.values())


def usage_by_depth(
    front_events: DataFrame, articles: DataFrame, days: Days
) -> DataFrame:
    """Compute mean dwell time in each depth band and the mean rank across bands, per device and category."""
    views = front_events.filter(
        days.holds()
        & is_main_app_row()
        & has_device()
        & F.col("session_id").isNotNull()
    )
    session_keys = ["device_id", "session_id"]
    order_cols = ["event_timestamp", "hash_id", "time_spent"]
    seconds = F.col("time_spent")
    cards = number_rows(
        views.select(*session_keys, *order_cols), session_keys, order_cols
    ).select(
        "device_id",
        "hash_id",
        "row_no",
        _band_number(F.col("row_no")).alias("band"),
        F.when(seconds > IDLE_SECONDS, IDLE_SECONDS)
        .otherwise(seconds)
        .alias("seconds"),
    )

    # The left join keeps uncategorized cards under a null category because they count toward session depth.
    band_conditions = {
        name: F.col("band") == index for index, name in enumerate(BAND_STARTS, start=1)
    }
    device_window = Window.partitionBy("device_id")
    usage = (
        skew_join(cards, _article_categories(articles), "hash_id", "left")
        .groupBy(*DEVICE_CATEGORY_KEYS)
        .agg(
            F.max("row_no").alias("depth"),
            *(
                F.avg(F.when(in_band, F.col("seconds"))).alias(name)
                for name, in_band in band_conditions.items()
            ),
            sum_columns(
                F.max(flag(in_band)) for in_band in band_conditions.values()
            ).alias("band_count"),
        )
        .withColumn("depth", F.max("depth").over(device_window))
        .filter(F.col("category").isNotNull())
    )
    ranks = (
        F.percent_rank().over(device_window.orderBy(round_for_comparison(band)))
        for band in BAND_STARTS
    )
    return usage.withColumn("usage_rank", sum_columns(ranks) / F.col("band_count"))


def session_depth_usage(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare each device's categories within session depth bands to control for reader fatigue."""
    tables = Tables(spark, data_dir)
    return usage_by_depth(tables.front_events, tables.articles, segmentation_days(run))
