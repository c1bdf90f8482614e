"""Last week's reads by the categories displayed on the device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import IDLE_SECONDS
from newsdwell.functions.time import calendar_features
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_story_ids,
    english_story_events,
    filter_by_story_ids,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sources.tables import Tables

MAX_CARD_POSITION = 200


def reads_with_categories(views: DataFrame) -> DataFrame:
    """Aggregate views into one valid read per device and story, collecting their distinct categories."""
    exploded_views = views.select("*", F.explode_outer("categories").alias("entry"))
    reads = exploded_views.groupBy(*DEVICE_STORY_KEYS).agg(
        F.max("time_spent").alias("seconds"),
        F.min("card_position").alias("card_position"),
        F.max("event_timestamp").alias("last_ms"),
        F.collect_set(F.lower("entry")).alias("categories"),
    )
    return reads.filter(
        (F.col("seconds") < IDLE_SECONDS)
        & F.col("card_position").between(0, MAX_CARD_POSITION)
    )


def category_reads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return last week's reads exploded by category, with feed position and calendar features.

    Uncategorized reads get an empty string as their category.
    """
    tables = Tables(spark, data_dir)
    views = english_story_events(
        tables.front_events.filter(run.last_full_days(7).holds())
    )
    reads = filter_by_story_ids(
        reads_with_categories(views), eligible_story_ids(tables.articles)
    )
    return (
        reads.select(
            *DEVICE_STORY_KEYS,
            F.explode_outer("categories").alias("category"),
            "seconds",
            "card_position",
            "last_ms",
        )
        .fillna("", ["category"])
        .withColumns(calendar_features("last_ms"))
    )
