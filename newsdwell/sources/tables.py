"""The app's tables and their schemas. Timestamps are timezone-naive and in UTC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsdwell.sources import files

CATALOG_PREFIX = "catalog:"

_EVENT_COLUMNS = """
    device_id string, event_name string, event_timestamp bigint, event_date date, hash_id string,
    card_position int, time_spent double, feed_category string, feed_type string, platform string,
    app_version string, os_version string, device_model string, network_type string,
    locality string, district_code string, app_name string, tenant string"""

SCHEMAS = {
    "front_events": f"{_EVENT_COLUMNS}, session_id string, categories array<string>",
    "other_events": f"""{_EVENT_COLUMNS},
        event_kind string, notification_shown int, notification_opened int, custom_field2 string,
        custom_field3 string, topic_tag string, color string, deck_type string,
        deck_time_ms double, search_term string""",
    "level_events": "device_id string, hash_id string, interest_level string, event_timestamp bigint",
    "raw_lines": "feed string, folder_date date, folder_hour int, raw_line string",
    "articles": """
        hash_id string, title string, content string, news_type string, author string,
        source_name string, categories array<string>, hashtags array<string>, image_url string,
        video_url string, video_length string, news_language string,
        publish_groups array<struct<country_code: string>>, country_code string,
        publisher_type string, group_vendor string, limited_audience boolean, is_deleted boolean,
        is_auto_gen boolean, sponsored_by string, location_level string, news_sub_district string,
        news_district string, news_state string, similar_group_id string,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "article_vectors": "story_id string, embed_date date, embedding array<double>",
    "devices": """
        device_id string, app_name string, group_code string, platform string, tenant string,
        power_user_flg string, created_at timestamp_ntz, last_active_at timestamp_ntz,
        attributed_at timestamp_ntz, app_updated_at string, network_type string, os_version string,
        device_model string, district string, sub_admin_area string""",
    "device_profiles": """
        device_id string, app_name string, sub_district_code string, district_code string,
        state_code string,
        relevancy array<struct<tag_id: string, color: string, sync_time: timestamp_ntz>>""",
    "districts": "sub_district_code string, district_code string, district_name string, state_name string",
    "category_trend": """
        device_id string, category string, event_date date, app_name string, short_views bigint,
        time_spent double, full_story_time double, notif_shown bigint, notif_open bigint,
        bookmarked bigint, shared bigint, back_views bigint""",
    "category_scores": """
        device_id string, score_month date, category string, platform string, tenant string,
        mean_score double, product_score double, rms_score double""",
    "device_store": """
        device_id string, embedding array<double>, cluster_id bigint, fresh_cluster_id bigint,
        category_group array<struct<category: string, label: int>>,
        created_ms bigint, updated_ms bigint""",
    "text_encoder": "file_name string, file_bytes binary",
}


def _table(name: str, grain: str) -> property:
    return property(lambda tables: tables.read(name), doc=grain)


@dataclass(frozen=True)
class Tables:
    """The input tables at one location.

    ``location`` is either a directory with one ``<table>.parquet`` file or folder per table, or
    ``catalog:<database>`` for tables in the session catalog.
    """

    spark: SparkSession
    location: str

    def read(self, name: str) -> DataFrame:
        if self.location.startswith(CATALOG_PREFIX):
            return self.spark.table(self._catalog_name(name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.location}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, starting with its existing files."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if self.location.startswith(CATALOG_PREFIX):
            return reader.table(self._catalog_name(name))
        path = f"{self.location}/{name}.parquet"
        # The file stream source requires a directory or glob, so pass a single-file table as a glob.
        source = (
            path
            if files.is_folder(self.spark, path)
            else f"{self.location}/{{{name}}}.parquet"
        )
        return reader.schema(SCHEMAS[name]).parquet(source)

    def _catalog_name(self, name: str) -> str:
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"

    front_events = _table("front_events", "One row per view of a news card.")
    other_events = _table("other_events", "One row per app event of any other kind.")
    level_events = _table("level_events", "Reads labelled with a level of interest.")
    raw_lines = _table(
        "raw_lines", "Lines of the live JSON feeds, by feed and hour of arrival."
    )
    articles = _table("articles", "One row per language edition of a story.")
    article_vectors = _table(
        "article_vectors", "Append-only store of story embeddings."
    )
    devices = _table("devices", "One row per device and app.")
    device_profiles = _table(
        "device_profiles", "One document of places and topic verdicts per device."
    )
    districts = _table("districts", "One row per sub-district.")
    category_trend = _table("category_trend", "Daily counters per device and category.")
    category_scores = _table(
        "category_scores", "Archived interest scores per device, month and category."
    )
    device_store = _table("device_store", "One serving document per device.")
    text_encoder = _table(
        "text_encoder", "One row per file of a pretrained language model."
    )
