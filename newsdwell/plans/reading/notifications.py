"""Push notification impressions and opens from stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import (
    NOTIFICATION_OPENED,
    NOTIFICATION_SHOWN,
    event_name_in,
    adjust_shown_count,
)
from newsdwell.functions.time import Days
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_story_ids,
    english_story_events,
    filter_by_story_ids,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sources.tables import Tables


def filter_stored_notifications(other_events: DataFrame, days: Days) -> DataFrame:
    """Return English notification events in the date range that have a device and a story."""
    predicate = days.holds() & event_name_in(NOTIFICATION_SHOWN, NOTIFICATION_OPENED)
    return english_story_events(other_events.filter(predicate))


def count_notifications(notifications: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the events' counter columns per device and story; a sum is null if all its inputs are null."""
    counts = notifications.groupBy(*group_cols, *DEVICE_STORY_KEYS).agg(
        F.max("time_spent").alias("seconds"),
        F.sum("notification_shown").alias("shown"),
        F.sum("notification_opened").alias("opened"),
    )
    return counts.withColumn("shown", adjust_shown_count())


def count_notifications_by_period(tables: Tables, run: Run, days: Days) -> DataFrame:
    """Notification counts per period, device and eligible story, over days within the periods."""
    notifications = filter_stored_notifications(tables.other_events, days).withColumn(
        "period_name", run.period_name()
    )
    return filter_by_story_ids(
        count_notifications(notifications, "period_name"),
        eligible_story_ids(tables.articles),
    )


def notification_counts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count impressions and opens per device and story in the history, training and test periods."""
    return count_notifications_by_period(
        Tables(spark, data_dir), run, Days(run.history.first, run.test.last)
    )
