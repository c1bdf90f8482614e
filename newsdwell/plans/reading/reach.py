"""Approximate distinct readers per story, from daily sketches that can be merged over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.time import Days
from newsdwell.plans.entities import english_story_events
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

# A sketch retains about 2**13 device hashes. Counts are exact up to that size, with a 1.1% standard error above it.
SKETCH_LG_NOM_ENTRIES = 13


def build_daily_reach_sketches(views: DataFrame) -> DataFrame:
    """Compute the view count and a theta sketch of device IDs per story and day.

    A union of theta sketches depends only on the set of devices, whereas a HyperLogLog estimate
    also depends on insertion order.
    """
    return views.groupBy("story_id", "event_date").agg(
        F.count("*").alias("views"),
        F.theta_sketch_agg("device_id", SKETCH_LG_NOM_ENTRIES).alias("devices"),
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("story_id").agg(
        F.sum("views").alias("views"),
        F.count("*").alias("day_count"),
        F.theta_sketch_estimate(
            F.theta_union_agg("devices", SKETCH_LG_NOM_ENTRIES)
        ).alias("reach"),
    )


def approx_story_reach(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, days: Days | None = None
) -> DataFrame:
    """Write daily reader sketches for ``days`` (default: all days) and estimate each story's reach from them.

    Partitions outside the date range are neither read nor overwritten.
    """
    outputs = Outputs(spark, run)
    output_name = "story_reach_sketches"
    sketches = build_daily_reach_sketches(
        english_story_events(Tables(spark, data_dir).front_events)
    )
    if days is None:
        return estimate_reach(
            outputs.parquet(
                output_name, sketches.hint("rebalance", "event_date"), ["event_date"]
            )
        )
    sketches_in_range = sketches.filter(days.holds()).hint("rebalance", "event_date")
    return estimate_reach(
        outputs.days(output_name, sketches_in_range, "event_date", days)
    )
