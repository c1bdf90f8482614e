"""Reading activity spans for the devices in an audience segment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import truncated_div
from newsdwell.functions.events import (
    app_language,
    has_device,
    is_not_secondary_app,
    platform_group,
)
from newsdwell.functions.time import epoch_to_date
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sources.tables import Tables

MONTH_DAYS = 30
# Devices buffer events for at most this many days, so an older timestamp indicates clock skew.
MAX_DELAY_DAYS = 10


def filter_audience_events(
    events: DataFrame,
    platform: str | None = None,
    language: str | None = None,
    app: str | None = None,
    feeds: Sequence[str] = (),
) -> DataFrame:
    """Filter events by platform group, app language, app and feed categories. Each filter is optional.

    If ``app`` is omitted, secondary apps are excluded. App filtering is skipped when there is no
    ``app_name`` column.
    """
    if platform:
        events = events.filter(platform_group() == platform)
    if language:
        events = events.filter(app_language() == language)
    if feeds:
        events = events.filter(F.col("feed_category").isin(*feeds))
    if "app_name" in events.columns:
        events = events.filter(
            F.col("app_name") == app if app else is_not_secondary_app()
        )
    return events


def activity_spans(views: DataFrame, max_delay_days: int = MAX_DELAY_DAYS) -> DataFrame:
    """Return each device's total view count and its first and last view dates, based on client timestamps.

    Views whose client date is null, after the arrival date or more than ``max_delay_days`` before it
    are also counted in ``implausible_views`` and excluded from the date range. Devices with only
    such views have null dates.
    """
    client_date = epoch_to_date("event_timestamp")
    valid_date = F.when(
        F.datediff("event_date", client_date).between(0, max_delay_days), client_date
    )
    dated_views = views.filter(has_device()).withColumn("day", valid_date)
    span_days = F.datediff(F.max("day"), F.min("day"))
    return dated_views.groupBy("device_id").agg(
        F.count("*").alias("views"),
        F.count_if(F.col("day").isNull()).alias("implausible_views"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.date_format(F.min("day"), "yyyy/MM").alias("first_month"),
        span_days.alias("span_days"),
        truncated_div(span_days, MONTH_DAYS).cast("int").alias("span_months"),
    )


def device_activity_spans(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    platform: str | None = None,
    language: str | None = None,
    app: str | None = None,
    feeds: Sequence[str] = (),
    max_delay_days: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return the first and last view dates and the activity span in days and months for each device in an audience.

    ``platform`` is ``ANDROID`` or ``IOS``, and ``language`` is ``en`` or ``hi``. Every view is
    counted, but only those timestamped up to ``max_delay_days`` before arrival determine the dates.
    """
    views = filter_audience_events(
        Tables(spark, data_dir).front_events, platform, language, app, feeds
    )
    return activity_spans(views, max_delay_days)
