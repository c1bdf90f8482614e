"""Recent reads, aggregated from the union of stored views and the run day's live feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import max_where, sum_where
from newsdwell.functions.events import CARD_VIEW, IDLE_SECONDS, event_name_in
from newsdwell.functions.time import IST_OFFSET_MS, Days, epoch_to_date
from newsdwell.operators.ordering import number_rows
from newsdwell.plans.entities import DEVICE_STORY_KEYS, story_events
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import feeds
from newsdwell.sources.tables import Tables

WEEK_DAYS = 7
_VIEW_COLUMNS = (
    "device_id",
    "hash_id",
    "event_name",
    "time_spent",
    "event_timestamp",
    "event_date",
)


@dataclass(frozen=True)
class RecentReads:
    """Reads for the past week and the run day: ``device_id``, ``story_id``, total ``seconds`` and ``last_ms``."""

    week: DataFrame
    today: DataFrame


def _arrival_days(run: Run, ist_days: int) -> Days:
    """Return the arrival dates to scan, with one extra day because an IST day starts on the previous UTC date."""
    return Days.ending(run.day, ist_days + 1)


def _stored_and_live_views(tables: Tables, run: Run, days: Days) -> DataFrame:
    feed_lines = feeds.filter_feed_lines(tables.raw_lines, feeds.FLAT_FEED).filter(
        F.col("folder_date") == run.day
    )
    live_events = (
        feeds.flat_events(feed_lines)
        .filter(days.holds_instant("event_timestamp"))
        .withColumn("event_date", epoch_to_date("event_timestamp"))
    )
    views = (
        tables.front_events.filter(days.holds())
        .select(*_VIEW_COLUMNS)
        .unionByName(live_events.select(*_VIEW_COLUMNS))
    )
    return story_events(views.filter(event_name_in(CARD_VIEW)))


def _aggregate_read_in_window(run: Run, ist_days: int) -> Column:
    """Aggregate a device-story pair's views over the last ``ist_days`` IST days into one read.

    The result is null if the total time reaches the idle threshold or the last view is outside the window.
    """
    in_arrival_window = _arrival_days(run, ist_days).holds()
    seconds = sum_where(in_arrival_window, "time_spent")
    last_ms = max_where(in_arrival_window, "event_timestamp")
    is_valid_read = (seconds < IDLE_SECONDS) & Days.ending(
        run.day, ist_days
    ).holds_instant(last_ms, IST_OFFSET_MS)
    return F.when(
        is_valid_read, F.struct(seconds.alias("seconds"), last_ms.alias("last_ms"))
    )


def load_recent_reads(tables: Tables, run: Run) -> RecentReads:
    """Load reads for the past week and the run day in a single pass over the views."""
    aggregated_reads = materialize(
        _stored_and_live_views(tables, run, _arrival_days(run, WEEK_DAYS))
        .groupBy(*DEVICE_STORY_KEYS)
        .agg(
            _aggregate_read_in_window(run, WEEK_DAYS).alias("week"),
            _aggregate_read_in_window(run, 1).alias("today"),
        )
    )
    week, today = (
        aggregated_reads.filter(F.col(period).isNotNull()).select(
            *DEVICE_STORY_KEYS, f"{period}.*"
        )
        for period in ("week", "today")
    )
    return RecentReads(week, today)


def number_reads(reads: DataFrame) -> DataFrame:
    """Add ``read_no``, the row number of each read within its device, ordered by timestamp."""
    numbered_reads = number_rows(reads, ["device_id"], ["last_ms", "story_id"])
    return numbered_reads.select(
        *reads.columns, F.col("row_no").cast("int").alias("read_no")
    )


def recent_reads(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return one numbered read per device and story from a week of stored views and today's live feed."""
    return number_reads(load_recent_reads(Tables(spark, data_dir), run).week)
