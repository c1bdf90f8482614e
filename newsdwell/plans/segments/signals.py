"""Interest signals other than dwell time: topic feedback and video watch ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import EPSILON
from newsdwell.functions.events import (
    TOPIC_FEEDBACK,
    VIDEO_ENDED,
    has_device,
    event_name_in,
    event_name_in_ignore_case,
)
from newsdwell.functions.text import parse_decimal
from newsdwell.functions.time import IST_OFFSET_MS
from newsdwell.operators.ordering import number_rows
from newsdwell.operators.skew import skew_join
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

MIN_VIDEO_SECONDS = 5
MAX_WATCH_SECONDS = 600
RECENT_PERCENT = 15


def _top_color_by(measure: str) -> Column:
    """Aggregate to the color with the highest ``measure``, breaking ties by color ascending, nulls last."""
    return F.min_by(
        "color", F.struct(-F.col(measure), F.col("color").isNull(), "color")
    )


def aggregate_topic_feedback(feedback_events: DataFrame) -> DataFrame:
    """Return the most frequent feedback color, its count and the latest color per device and topic."""
    color_counts = feedback_events.groupBy(
        "device_id", F.lower("topic_tag").alias("category"), "color"
    ).agg(F.count("*").alias("verdicts"), F.max("event_timestamp").alias("last_ms"))
    return color_counts.groupBy("device_id", "category").agg(
        _top_color_by("verdicts").alias("top_color"),
        F.max("verdicts").alias("top_count"),
        _top_color_by("last_ms").alias("latest_color"),
    )


def video_views(other_events: DataFrame) -> DataFrame:
    """Return valid video-end events with the video's ``length`` and the seconds ``watched``."""
    views = other_events.filter(event_name_in(VIDEO_ENDED) & has_device()).select(
        "device_id",
        "hash_id",
        "event_timestamp",
        parse_decimal("custom_field2").alias("length"),
        parse_decimal("custom_field3").alias("watched"),
    )
    return views.filter(
        (F.col("length") >= MIN_VIDEO_SECONDS) & (F.col("watched") <= MAX_WATCH_SECONDS)
    )


def score_video_views(views: DataFrame) -> DataFrame:
    """Standardize the watch ratio within each device and rank its most recent views."""
    ratio = F.col("watched") / F.col("length")
    device_stats = views.groupBy("device_id").agg(
        F.avg("watched").alias("avg_watched"),
        F.stddev_pop("watched").alias("std_watched"),
        F.avg(ratio).alias("avg_ratio"),
        F.stddev_pop(ratio).alias("std_ratio"),
    )
    newest_first = [
        F.desc_nulls_last("event_timestamp"),
        F.asc_nulls_last("hash_id"),
        "watched",
        "length",
    ]
    mean = F.col("avg_ratio")
    stddev = F.col("std_ratio")
    is_recent = 100 * F.col("row_no") <= RECENT_PERCENT * F.col("group_size")
    return skew_join(
        number_rows(views, ["device_id"], newest_first), device_stats, "device_id"
    ).select(
        "device_id",
        "hash_id",
        "event_timestamp",
        "watched",
        ratio.alias("view_ratio"),
        "avg_watched",
        "std_watched",
        F.when(stddev < EPSILON, mean)
        .otherwise((ratio - mean) / stddev)
        .alias("view_score"),
        F.when(is_recent, F.col("row_no").cast("int")).alias("recent_rank"),
    )


def relevancy_colors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the month's most frequent and latest feedback colors per device and topic."""
    in_month = run.month.holds_instant("event_timestamp", IST_OFFSET_MS)
    is_feedback = F.col("topic_tag").isNotNull() & event_name_in_ignore_case(
        TOPIC_FEEDBACK
    )
    return aggregate_topic_feedback(
        Tables(spark, data_dir).other_events.filter(
            in_month & is_feedback & has_device()
        )
    )


def video_view_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score each video view against its device's baseline and rank the device's most recent 15% of views."""
    views = materialize(video_views(Tables(spark, data_dir).other_events))
    return Outputs(spark, run).table("video_view_scores", score_video_views(views))
