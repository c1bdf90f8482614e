"""Article catalogue export for the recommendation partner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import flag
from newsdwell.functions.text import non_blank, parse_duration
from newsdwell.functions.time import IST_OFFSET_MS, day_start_ms, to_epoch_ms
from newsdwell.operators.ordering import first_per_group
from newsdwell.plans.exports.export_day import export_cutoff_ms, export_folder
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

# Articles created on or after this date (IST) are tagged by publisher type instead of vendor.
PUBLISHER_TAGS_SINCE = date(2024, 3, 15)
HOUSE_PUBLISHER = "HOUSE"

CATALOG_COLUMNS = (
    "hash_id",
    "is_recommendable",
    "with_video",
    "is_ad",
    "available_location",
    "video_seconds",
    "similar_group_id",
    "categories",
    "created_ms",
)
CONTENT_COLUMNS = (
    "content_id",
    "is_recommendable",
    "title",
    "content",
    "news_type",
    "author",
    "categories",
    "hashtags",
    "image_url",
    "video_url",
    "available_location",
    "created_ms",
    "updated_ms",
    "news_language",
    "source_name",
    "with_video",
    "is_ad",
)


def _available_location() -> Column:
    level = F.coalesce("location_level", F.lit("DISTRICT"))
    return (
        F.when(level == "SUB_DISTRICT", F.col("news_sub_district"))
        .when(level == "DISTRICT", F.col("news_district"))
        .when(level == "STATE", F.col("news_state"))
    )


def _categories_with_publisher_tag() -> Column:
    """Append a tag to third-party articles' categories. Untagged articles since ``PUBLISHER_TAGS_SINCE`` get null."""
    is_after_cutover = to_epoch_ms("created_at") >= day_start_ms(
        PUBLISHER_TAGS_SINCE, IST_OFFSET_MS
    )
    publisher_tag = F.when(
        F.col("publisher_type").isin("CREATOR", "VENDOR"), F.lower("publisher_type")
    )
    vendor_tag = F.when(F.col("group_vendor") != HOUSE_PUBLISHER, "vendor")
    tag = F.when(is_after_cutover, publisher_tag).otherwise(vendor_tag)
    tagged_categories = F.array_append(
        F.array_compact(F.coalesce("categories", F.array())), tag
    )
    return (
        F.when(tag.isNotNull(), tagged_categories)
        .when(is_after_cutover, None)
        .otherwise(F.col("categories"))
    )


def stage_articles(articles: DataFrame) -> DataFrame:
    """Filter out auto-generated articles and add the derived catalogue columns."""
    is_ad = non_blank("sponsored_by").isNotNull()
    is_third_party_video = (F.col("news_type") == "VIDEO_NEWS") & ~F.col(
        "publisher_type"
    ).eqNullSafe(HOUSE_PUBLISHER)
    is_ineligible = (
        F.col("limited_audience") | F.col("is_deleted") | is_ad | is_third_party_video
    )
    return articles.filter(~F.col("is_auto_gen").eqNullSafe(True)).withColumns(
        {
            "is_recommendable": 1 - flag(is_ineligible),
            "with_video": flag(non_blank("video_url").isNotNull()),
            "is_ad": flag(is_ad),
            "available_location": _available_location(),
            "video_seconds": parse_duration("video_length"),
            "similar_group_id": non_blank("similar_group_id"),
            "content_id": F.coalesce(non_blank("similar_group_id"), "hash_id"),
            "categories": _categories_with_publisher_tag(),
            "created_ms": to_epoch_ms("created_at"),
            "updated_ms": to_epoch_ms("updated_at"),
        }
    )


def build_content_export(articles: DataFrame, day: date) -> DataFrame:
    """Return the latest article in each similarity group as of the end of the export day."""
    published = stage_articles(articles).filter(
        F.col("created_ms") < export_cutoff_ms(day)
    )
    return first_per_group(
        published, ["content_id"], [F.desc("created_ms"), "hash_id"]
    ).select(*CONTENT_COLUMNS)


def export_content(tables: Tables, outputs: Outputs, day: date) -> DataFrame:
    return outputs.json(
        export_folder("content", day), build_content_export(tables.articles, day)
    )


def article_catalog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stage the articles with their recommendation flags, location, video length and tags."""
    staged = stage_articles(Tables(spark, data_dir).articles).select(*CATALOG_COLUMNS)
    return Outputs(spark, run).parquet("article_catalog", staged)


def daily_content_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, day: date | None = None
) -> DataFrame:
    """Export the catalogue as of ``day`` (default: yesterday), deduplicating similar articles."""
    return export_content(
        Tables(spark, data_dir), Outputs(spark, run), day or run.days_ago(1)
    )
