"""Definitions of devices, stories and reads shared by all jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.events import (
    has_device,
    is_english_row,
    is_present,
    extract_story_id,
)
from newsdwell.functions.time import strictly_between
from newsdwell.functions.vectors import is_valid_vector
from newsdwell.operators.skew import skew_join

DEVICE_STORY_KEYS = ("device_id", "story_id")
HOUSE_APP = "house"


def filter_master_rows(devices: DataFrame) -> DataFrame:
    """Return each device's master record, which is its row for the main app."""
    return devices.filter((F.col("app_name") == HOUSE_APP) & has_device())


def with_master_columns(df: DataFrame, devices: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from the device master records. Intended for inputs with few rows per device."""
    return df.join(
        filter_master_rows(devices).select("device_id", *columns), "device_id", "left"
    )


def notifiable_devices(devices: DataFrame) -> DataFrame:
    """Return the devices eligible for personalised notifications: Android devices set to English."""
    is_eligible = (F.col("platform") == "ANDROID") & (F.col("tenant") == "en")
    return filter_master_rows(devices).filter(is_eligible).select("device_id")


def stored_device_vectors(device_store: DataFrame, dimensions: int) -> DataFrame:
    is_valid = has_device() & is_valid_vector("embedding", dimensions)
    return device_store.filter(is_valid).select("device_id", "embedding")


def get_cluster_assignments(device_store: DataFrame) -> DataFrame:
    return device_store.filter(F.col("cluster_id").isNotNull()).select(
        "device_id", "cluster_id"
    )


def with_story_id(df: DataFrame) -> DataFrame:
    """Derive ``story_id`` from ``hash_id`` and drop rows where it is missing."""
    return df.withColumn("story_id", extract_story_id()).filter(is_present("story_id"))


def eligible_articles(articles: DataFrame) -> DataFrame:
    """Return English articles whose first publish group targets India, with ``story_id`` added."""
    first_market = F.get("publish_groups", 0)["country_code"]
    return with_story_id(articles).filter(
        (F.col("news_language") == "english") & (first_market == "IN")
    )


def eligible_story_ids(articles: DataFrame) -> DataFrame:
    return eligible_articles(articles).select("story_id").distinct()


def recent_story_ids(articles: DataFrame, until: datetime, days: int) -> DataFrame:
    """Return the ids of stories with an eligible article created within ``days`` before ``until``."""
    is_recent = strictly_between("created_at", until - timedelta(days=days), until)
    return eligible_story_ids(articles.filter(is_recent))


def filter_by_story_ids(df: DataFrame, story_ids: DataFrame) -> DataFrame:
    return skew_join(df, story_ids.select("story_id"), "story_id", "left_semi")


def latest_story_vectors_with_date(
    article_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return each story's latest valid embedding and its ``embed_date``."""
    valid_vectors = article_vectors.filter(
        is_present("story_id") & is_valid_vector("embedding", dimensions)
    )
    return valid_vectors.groupBy("story_id").agg(
        F.max("embed_date").alias("embed_date"),
        F.max_by("embedding", "embed_date").alias("embedding"),
    )


def story_vectors(article_vectors: DataFrame, dimensions: int) -> DataFrame:
    return latest_story_vectors_with_date(article_vectors, dimensions).drop(
        "embed_date"
    )


def story_events(events: DataFrame) -> DataFrame:
    """Return the events that have both a device and a story, with ``story_id`` added."""
    return with_story_id(events.filter(has_device()))


def english_story_events(events: DataFrame) -> DataFrame:
    return story_events(events.filter(is_english_row()))


def aggregate_views_to_reads(views: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate views to one read per device, story and ``extra_keys``, with the max time spent as ``seconds``."""
    return views.groupBy(*extra_keys, *DEVICE_STORY_KEYS).agg(
        F.max("time_spent").alias("seconds")
    )


def with_device_and_story_vectors(
    pairs: DataFrame, device_embeddings: DataFrame, story_embeddings: DataFrame
) -> DataFrame:
    """Add ``device_embedding`` and ``story_embedding``, dropping pairs that lack either."""
    devices = device_embeddings.withColumnRenamed("embedding", "device_embedding")
    stories = story_embeddings.withColumnRenamed("embedding", "story_embedding")
    # Join stories last: they are more likely to be broadcast, which avoids shuffling the pairs
    # with an embedding attached.
    return skew_join(skew_join(pairs, devices, "device_id"), stories, "story_id")
