"""Streaming jobs over card view files: windowed story popularity and the partitioned partner export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdwell.functions.events import (
    CARD_VIEW,
    IDLE_SECONDS,
    is_main_app_row,
    event_name_in,
)
from newsdwell.functions.time import IST_OFFSET_MS, to_epoch_day
from newsdwell.plans.entities import with_story_id
from newsdwell.plans.exports.export_day import EARLIEST_EVENT_MS
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import SCHEMAS, Tables
from newsdwell.streaming.runner import (
    FILES_PER_BATCH,
    StreamConfig,
    start_upsert_stream,
)

WINDOW = "6 hours"
# The rows accepted for one arrival date span two days of event time.
LOSSLESS_WATERMARK = "2 days"
REJECTED = "rejected"

_EXPORT_FOLDER = "live_export"


def _days_late(utc_offset_ms: int = 0) -> Column:
    return F.unix_date("event_date") - to_epoch_day("event_timestamp", utc_offset_ms)


def views_by_window(views: DataFrame, arrives_in_day_order: bool = False) -> DataFrame:
    """Aggregate views and mean dwell time per story and six-hour window, accepting rows up to a day late.

    Lateness is measured against each row's own arrival date, so the result does not depend on file
    order. If files are known to arrive in date order, a watermark evicts closed windows from state.
    """
    seconds = F.col("time_spent")
    is_valid = (
        event_name_in(CARD_VIEW)
        & (seconds >= 0)
        & (seconds < IDLE_SECONDS)
        & _days_late().between(0, 1)
    )
    events = with_story_id(views.filter(is_valid)).withColumn(
        "event_time", F.timestamp_millis("event_timestamp")
    )
    if arrives_in_day_order:
        events = events.withWatermark("event_time", LOSSLESS_WATERMARK)
    windows = events.groupBy("story_id", F.window("event_time", WINDOW)).agg(
        F.count("*").alias("views"), F.avg(seconds).alias("mean_seconds")
    )
    return windows.select(
        "story_id",
        F.unix_millis("window.start").alias("window_start_ms"),
        "views",
        "mean_seconds",
    )


def story_windows_table(outputs: Outputs) -> KeyedTable:
    schema = (
        "story_id string, window_start_ms bigint, views bigint, mean_seconds double"
    )
    return KeyedTable(
        outputs.spark,
        outputs.path("live_story_windows"),
        ["story_id", "window_start_ms"],
        schema,
    )


def start_story_windows(
    views: DataFrame,
    outputs: Outputs,
    config: StreamConfig,
    arrives_in_day_order: bool = False,
) -> StreamingQuery:
    return start_upsert_stream(
        views_by_window(views, arrives_in_day_order),
        story_windows_table(outputs).upsert,
        config,
    )


def with_export_day(views: DataFrame) -> DataFrame:
    """Add ``export_day``: the later of arrival date and IST event date, or ``rejected`` for an invalid timestamp."""
    days_ahead = -_days_late(IST_OFFSET_MS)
    has_valid_timestamp = (F.col("event_timestamp") >= EARLIEST_EVENT_MS) & (
        days_ahead <= 1
    )
    day = F.when(days_ahead == 1, F.date_add("event_date", 1)).otherwise(
        F.col("event_date")
    )
    card_views = views.filter(event_name_in(CARD_VIEW) & is_main_app_row())
    return card_views.withColumn(
        "export_day",
        F.when(has_valid_timestamp, day.cast("string")).otherwise(REJECTED),
    )


def start_export_stream(
    views: DataFrame, outputs: Outputs, config: StreamConfig
) -> StreamingQuery:
    """Append views as gzip JSON partitioned by export day. The sink's metadata log makes this exactly-once."""
    # Without a shuffle, every task would write a small file to each partition it has late rows for.
    rebalanced = with_export_day(views).hint("rebalance", "export_day")
    writer = rebalanced.writeStream.format("json").partitionBy("export_day")
    return config.start(
        writer.options(path=outputs.path(_EXPORT_FOLDER), compression="gzip")
    )


def summarize_export_folders(outputs: Outputs) -> DataFrame:
    """Read the committed files and return the row count, late row count and total seconds per partition."""
    schema = f"{SCHEMAS['front_events']}, export_day string"
    exported = outputs.spark.read.schema(schema).json(outputs.path(_EXPORT_FOLDER))
    is_late = (F.col("export_day") != REJECTED) & (_days_late(IST_OFFSET_MS) > 0)
    return exported.groupBy(
        F.translate("export_day", "-", "/").alias("folder_name")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late).alias("late_count"),
        F.sum("time_spent").alias("seconds"),
    )


def stream_story_windows(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
    arrives_in_day_order: bool = False,
) -> DataFrame:
    """Update each story's view count and mean dwell time per six-hour window from the event files.

    If files are known to arrive in date order, set ``arrives_in_day_order`` to evict closed windows from state.
    """
    outputs = Outputs(spark, run)
    views = Tables(spark, data_dir).stream("front_events", files_per_batch)
    config = StreamConfig.under(outputs, "live_story_windows")
    start_story_windows(views, outputs, config, arrives_in_day_order).awaitTermination()
    return story_windows_table(outputs).read()


def stream_export_folders(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write the available card views to their export day partitions and return a summary per partition."""
    outputs = Outputs(spark, run)
    views = Tables(spark, data_dir).stream("front_events", files_per_batch)
    start_export_stream(
        views, outputs, StreamConfig.under(outputs, _EXPORT_FOLDER)
    ).awaitTermination()
    return summarize_export_folders(outputs)
