"""Constants, filters and derived columns for event ids, event names and audience attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName, as_column

# Event names as emitted by the app.
CARD_VIEW = "TimeSpent-Front"
NOTIFICATION_SHOWN = "Notification Shown"
NOTIFICATION_OPENED = "Notification Opened"
APP_OPENED = "App Opened"
VIDEO_ENDED = "Video Ended"
TOPIC_FEEDBACK = "Relevancy Option Selected"

# Upper-cased app_name values that identify the main ("house") app.
MAIN_APP_NAMES = ("", "UNKNOWN", "HOUSE")
# app_name values that identify the secondary apps.
SECONDARY_APP_NAMES = ("mini", "lite")
# tenant values that identify Hindi as the app language.
HINDI_TENANTS = ("hi", "HINDI", "Hindi", "hindi")
# Placeholder ids shared by many devices.
PLACEHOLDER_DEVICES = ("000000000000000", "00000000")

# Dwell time at which a card view counts as idle rather than read.
IDLE_SECONDS = 100


def is_present(identifier: ColumnOrName) -> Column:
    """Match ids that are neither null nor empty."""
    return as_column(identifier) != ""


def has_device() -> Column:
    return is_present("device_id")


def extract_story_id(hash_id: ColumnOrName = "hash_id") -> Column:
    """Extract the story id from an article id of the form ``<story>-<edition>``."""
    return F.substring_index(hash_id, "-", 1)


def event_name_in(*names: str) -> Column:
    return F.col("event_name").isin(*names)


def event_name_in_ignore_case(*names: str) -> Column:
    return F.lower("event_name").isin(*(name.lower() for name in names))


def is_main_app_row() -> Column:
    """Match rows from the main app, including those with a null ``app_name``."""
    return F.col("app_name").isNull() | F.upper("app_name").isin(*MAIN_APP_NAMES)


def is_not_secondary_app() -> Column:
    """Match rows whose ``app_name`` is neither null nor a secondary app."""
    return ~F.col("app_name").isin(*SECONDARY_APP_NAMES)


def is_english_row() -> Column:
    """Match rows from a known, non-secondary app whose app language is neither null nor Hindi."""
    return is_not_secondary_app() & ~F.col("tenant").isin(*HINDI_TENANTS)


def app_language() -> Column:
    """Normalise ``tenant`` to ``hi`` or ``en``, preserving nulls."""
    is_hindi = F.col("tenant").isin(*HINDI_TENANTS)
    return F.when(is_hindi, "hi").when(~is_hindi, "en")


def platform_group() -> Column:
    """Return ``ANDROID`` for Android and ``IOS`` for every other platform, preserving nulls."""
    is_android = F.col("platform") == "ANDROID"
    return F.when(is_android, "ANDROID").when(~is_android, "IOS")


def adjust_shown_count(
    shown: ColumnOrName = "shown", opened: ColumnOrName = "opened"
) -> Column:
    """Raise the impression count to at least the open count, since devices under-report impressions."""
    shown = as_column(shown)
    opened = as_column(opened)
    return F.when(shown < opened, opened).otherwise(shown)
