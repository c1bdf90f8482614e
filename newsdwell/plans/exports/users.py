"""User (device) export for the recommendation partner."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import deduplicate_sorted_array
from newsdwell.functions.text import non_blank, parse_timestamp
from newsdwell.functions.time import EPOCH, to_epoch_ms, utc_literal
from newsdwell.plans.entities import HOUSE_APP, filter_master_rows
from newsdwell.plans.exports.export_day import export_cutoff_ms, export_folder
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

FEEDBACK_COLORS = ("red", "yellow", "green")
_COPIED_COLUMNS = (
    "device_id",
    "group_code",
    "platform",
    "tenant",
    "os_version",
    "device_model",
    "network_type",
    "sub_admin_area",
)


def _latest_topic_feedback() -> Column:
    """Return the latest feedback per topic, newest first. Null timestamps sort last; ties break by color ascending."""

    def topic_sort_key(entry: Column) -> Column:
        age = F.struct(entry.sync_time.isNull(), utc_literal(EPOCH) - entry.sync_time)
        topic = F.lower(entry.tag_id)
        color = F.upper(entry.color)
        return F.struct(
            topic.alias("topic"), age.alias("age"), color.isNull(), color.alias("color")
        )

    def age_sort_key(feedback: Column) -> Column:
        return F.struct(
            *(feedback[field].alias(field) for field in ("age", "topic", "color"))
        )

    with_topic = F.filter("relevancy", lambda entry: entry.tag_id.isNotNull())
    latest = deduplicate_sorted_array(
        F.sort_array(F.transform(with_topic, topic_sort_key)), "topic"
    )
    return F.sort_array(F.transform(latest, age_sort_key))


def summarize_profiles(device_profiles: DataFrame) -> DataFrame:
    """Return each profile's most granular location and its topics grouped by latest feedback color.

    All feedback for a device is stored in a single row, so no shuffle is needed.
    """

    def get_topics_by_color(color: str) -> Column:
        return F.nullif(
            F.filter("latest", lambda feedback: feedback.color == color.upper()).topic,
            F.array(),
        )

    location = F.coalesce(
        *map(non_blank, ("sub_district_code", "district_code", "state_code"))
    )
    return device_profiles.withColumn("latest", _latest_topic_feedback()).select(
        "device_id",
        F.when(F.col("app_name") == HOUSE_APP, location).alias("place"),
        *(get_topics_by_color(color).alias(color) for color in FEEDBACK_COLORS),
    )


def build_user_export(
    devices: DataFrame, device_profiles: DataFrame, day: date
) -> DataFrame:
    """Build one record per device that installed the app before the end of the export day."""
    installed = filter_master_rows(devices).filter(
        to_epoch_ms("created_at") < export_cutoff_ms(day)
    )
    return installed.join(
        summarize_profiles(device_profiles), "device_id", "left"
    ).select(
        *_COPIED_COLUMNS,
        F.coalesce("place", "district").alias("district"),
        to_epoch_ms("created_at").alias("created_ms"),
        to_epoch_ms("last_active_at").alias("last_active_ms"),
        to_epoch_ms(parse_timestamp("app_updated_at")).alias("app_updated_ms"),
        F.struct(*FEEDBACK_COLORS).alias("relevancy"),
    )


def export_users(tables: Tables, outputs: Outputs, day: date) -> DataFrame:
    return outputs.json(
        export_folder("user", day),
        build_user_export(tables.devices, tables.device_profiles, day),
    )


def daily_user_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, day: date | None = None
) -> DataFrame:
    """Export every device as of ``day`` (default: yesterday), with its location and topic feedback."""
    exported = export_users(
        Tables(spark, data_dir), Outputs(spark, run), day or run.days_ago(1)
    )
    return exported.select("*", "relevancy.*").drop("relevancy")
