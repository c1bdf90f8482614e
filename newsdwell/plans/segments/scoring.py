"""Monthly segmentation: features per device and category, three interest scores, and interest ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import round_for_comparison
from newsdwell.functions.events import (
    APP_OPENED,
    PLACEHOLDER_DEVICES,
    has_device,
    is_main_app_row,
    event_name_in,
)
from newsdwell.functions.time import Days
from newsdwell.plans.entities import with_master_columns
from newsdwell.plans.interests.archive import SCORES
from newsdwell.plans.interests.ranks import rank_interests, pivot_ranks
from newsdwell.plans.segments.counters import (
    DEVICE_CATEGORY_KEYS,
    rank_categories,
    segmentation_days,
)
from newsdwell.plans.segments.sessions import usage_by_depth
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

_FEATURE_COLUMNS = (
    "platform",
    "tenant",
    "short_views",
    "time_rank",
    "view_rank",
    "usage_rank",
    "depth",
    "days_active",
    "days_active_7",
)


def interest_scores() -> dict[str, Column]:
    """Return the mean, product and RMS of read duration (``usage_rank``, ``time_rank``) and frequency ranks."""
    duration = (F.col("usage_rank") + F.col("time_rank")) / 2
    frequency = F.col("view_rank")
    return {
        "mean_score": (duration + frequency) / 2,
        "product_score": duration * frequency,
        "rms_score": F.sqrt((duration * duration + frequency * frequency) / 2),
    }


def count_app_open_days(other_events: DataFrame, days: Days) -> DataFrame:
    """Count each device's days with an app open, over the full date range and its last seven days."""
    opens = other_events.filter(
        days.holds() & event_name_in(APP_OPENED) & is_main_app_row() & has_device()
    )
    return opens.groupBy("device_id").agg(
        days.count_distinct().alias("days_active"),
        F.nullifzero(Days.ending(days.last, 7).count_distinct()).alias("days_active_7"),
    )


def build_category_features(tables: Tables, days: Days) -> DataFrame:
    """Build rank, activity and score features per device and category, excluding placeholder device IDs."""
    is_valid_device = ~F.col("device_id").isin(*PLACEHOLDER_DEVICES)
    percentiles, usage = run_concurrently(
        tables.spark,
        lambda: rank_categories(tables.category_trend, tables.devices, days).filter(
            is_valid_device
        ),
        lambda: usage_by_depth(
            tables.front_events.filter(is_valid_device), tables.articles, days
        ),
    )
    features = percentiles.join(usage, list(DEVICE_CATEGORY_KEYS), "left")
    features = features.join(
        count_app_open_days(tables.other_events, days), "device_id", "left"
    )
    features = with_master_columns(features, tables.devices, "platform", "tenant")
    return features.select(*DEVICE_CATEGORY_KEYS, *_FEATURE_COLUMNS).withColumns(
        interest_scores()
    )


def _overwrite_feature_table(tables: Tables, outputs: Outputs, run: Run) -> DataFrame:
    features = build_category_features(tables, segmentation_days(run))
    return outputs.table(f"personalisation_features_{run.day:%Y_%m}", features)


def personalisation_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the month's table of features and interest scores per device and category."""
    return _overwrite_feature_table(Tables(spark, data_dir), Outputs(spark, run), run)


def interest_rank_run(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Run the full segmentation pipeline and return each device's ranks for the ten core categories."""
    outputs = Outputs(spark, run)
    features = _overwrite_feature_table(Tables(spark, data_dir), outputs, run)
    scores = features.dropna(subset=SCORES).select(
        *DEVICE_CATEGORY_KEYS,
        "platform",
        "tenant",
        *(round_for_comparison(score).alias(score) for score in SCORES),
    )
    ranks = pivot_ranks(rank_interests(scores, ["device_id"]), ["device_id"])
    _, rank_matrix = run_concurrently(
        spark,
        lambda: outputs.table(f"interest_scores_{run.day:%Y_%m}", scores),
        lambda: outputs.parquet(f"interest_rank_matrix/grouping_date={run.day}", ranks),
    )
    coverage = features.select(
        F.count_distinct("device_id").alias("devices_with_features"),
        rank_matrix.select(F.count("*")).scalar().alias("devices_ranked"),
    )
    outputs.report("interest_rank_coverage", coverage)
    return rank_matrix.withColumn("grouping_date", F.lit(run.day))
