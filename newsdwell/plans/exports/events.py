"""User event export for the recommendation partner."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import (
    CARD_VIEW,
    VIDEO_ENDED,
    is_main_app_row,
    event_name_in,
)
from newsdwell.functions.text import parse_decimal
from newsdwell.operators.skew import skew_join
from newsdwell.plans.exports.content import stage_articles
from newsdwell.plans.exports.export_day import (
    EARLIEST_EVENT_MS,
    export_cutoff_ms,
    export_folder,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

# Card actions that the partner uses as training signals.
EXPORTED_ACTIONS = (
    "News Bookmarked",
    "News Unbookmarked",
    "News Shared",
    "TimeSpent-Back",
    VIDEO_ENDED,
)
# Feed names that the partner recognises. Some app versions report them in lower case.
KNOWN_FEEDS = ("My Feed", "All News", "Unread", "Top Stories", "Trending", "Bookmark")

_DEVICE_COLUMNS = (
    "platform",
    "app_version",
    "os_version",
    "device_model",
    "network_type",
)
LOG_COLUMNS = (
    "device_id",
    "event_type",
    "event_timestamp",
    "event_date",
    "hash_id",
    "feed_category",
    "card_position",
    "time_spent",
    "search_term",
    *_DEVICE_COLUMNS,
    "locality",
    "district_code",
    "traffic_source",
    "video_watch_duration",
)
EXPORT_COLUMNS = (
    "device_id",
    "event_type",
    "event_timestamp",
    "hash_id",
    "feed_category",
    "card_position",
    "time_spent",
    "author",
    "search_term",
    *_DEVICE_COLUMNS,
    "locality",
    "country",
    "state",
    "district",
    "traffic_source",
    "video_watch_duration",
    "video_duration",
)


def _feed_name() -> Column:
    feed = F.coalesce("feed_category", F.lit(""))
    name = F.when(feed.isin(*KNOWN_FEEDS, "Bookmarks"), feed)
    for known_feed in KNOWN_FEEDS:
        name = name.when(feed == known_feed.lower(), known_feed)
    return name.when(F.lower(feed).isin("", "null", "unknown"), "Unknown").otherwise(
        "Others"
    )


def _to_log_schema(events: DataFrame, **overrides: Column) -> DataFrame:
    defaults = {
        "event_type": F.col("event_name"),
        "feed_category": _feed_name(),
        "traffic_source": F.coalesce("feed_type", F.lit("")),
        "search_term": F.lit(None).cast("string"),
        "video_watch_duration": F.lit(None).cast("double"),
    }
    return events.withColumns(defaults | overrides).select(*LOG_COLUMNS)


def unify_events(front_events: DataFrame, other_events: DataFrame) -> DataFrame:
    """Union card views, deck views, searches and actions into a common schema, scanning each table once."""
    kind = F.col("event_kind")
    is_deck = kind == "deck"
    is_search = kind == "search"
    is_action = kind == "other"
    exportable_events = other_events.filter(
        (
            is_deck
            & event_name_in("Deck Card View")
            & (F.col("deck_type") == "DECK_CONTENT")
        )
        | (is_search & event_name_in("Search"))
        | (is_action & event_name_in(*EXPORTED_ACTIONS) & is_main_app_row())
    )
    other_log = _to_log_schema(
        exportable_events,
        event_type=F.when(is_deck, CARD_VIEW).otherwise(F.col("event_name")),
        feed_category=F.when(is_deck, "Deck").otherwise(_feed_name()),
        time_spent=F.when(is_deck, F.col("deck_time_ms") / 1000).when(
            is_action, F.col("time_spent")
        ),
        search_term=F.when(is_search, F.col("search_term")),
        video_watch_duration=F.when(is_action, parse_decimal("custom_field3")),
        card_position=F.when(~is_search, F.col("card_position")),
        locality=F.when(~is_search, F.col("locality")),
        district_code=F.when(~is_search, F.col("district_code")),
    )
    return _to_log_schema(
        front_events.filter(event_name_in(CARD_VIEW) & is_main_app_row())
    ).unionByName(other_log)


def is_in_export_window(day: date) -> Column:
    """Match events before the cutoff that arrived on ``day``, or the day before but timestamped past its cutoff."""
    previous_day = day - timedelta(days=1)
    arrival_date = F.col("event_date")
    event_ms = F.col("event_timestamp")
    arrived_on_day = (arrival_date == day) & (event_ms >= EARLIEST_EVENT_MS)
    is_carryover = (arrival_date == previous_day) & (
        event_ms >= export_cutoff_ms(previous_day)
    )
    return (arrived_on_day | is_carryover) & (event_ms < export_cutoff_ms(day))


def _article_lookup(articles: DataFrame) -> DataFrame:
    """Build a single lookup table of article attributes so that events need only one join."""
    staged = stage_articles(articles).select(
        "hash_id", "content_id", F.col("video_seconds").alias("video_duration")
    )
    auto_generated = articles.filter("is_auto_gen").select(
        "hash_id", F.col("hash_id").alias("content_id")
    )
    metadata = articles.select(
        F.col("hash_id").alias("content_id"),
        "author",
        F.col("country_code").alias("country"),
    )
    return skew_join(
        staged.unionByName(auto_generated, allowMissingColumns=True),
        metadata,
        "content_id",
        "left",
    )


def _place_names(districts: DataFrame) -> DataFrame:
    name_columns = (
        F.col("state_name").alias("state"),
        F.col("district_name").alias("district"),
    )
    return (
        districts.filter(F.col("district_code").isNotNull())
        .select("district_code", *name_columns)
        .distinct()
    )


def build_event_export(
    events: DataFrame, articles: DataFrame, districts: DataFrame, day: date
) -> DataFrame:
    """Enrich the export day's events with author and location names, mapping ``hash_id`` to its content id."""
    with_article = skew_join(
        events.filter(is_in_export_window(day)),
        _article_lookup(articles),
        "hash_id",
        "left",
    )
    with_location = skew_join(
        with_article, _place_names(districts), "district_code", "left"
    )
    return with_location.withColumn(
        "hash_id", F.coalesce("content_id", "hash_id")
    ).select(*EXPORT_COLUMNS)


def export_events(tables: Tables, outputs: Outputs, day: date) -> DataFrame:
    events = unify_events(tables.front_events, tables.other_events)
    return outputs.json(
        export_folder("event", day),
        build_event_export(events, tables.articles, tables.districts, day),
    )


def unified_event_log(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return all card, deck, search and action events in a common schema, with normalised feed names."""
    tables = Tables(spark, data_dir)
    return unify_events(tables.front_events, tables.other_events)


def daily_event_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, day: date | None = None
) -> DataFrame:
    """Export the events for ``day`` (default: yesterday), including late-arriving events."""
    return export_events(
        Tables(spark, data_dir), Outputs(spark, run), day or run.days_ago(1)
    )
