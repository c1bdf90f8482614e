"""I/O and parsing for the two live JSON feeds. The parsers accept batch and streaming DataFrames.

A ``batch`` line holds an array of events; a ``flat`` line is one event. Every value is parsed as a
string and cast afterwards, so that a type mismatch in one field does not affect the rest of the line.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.text import parse_decimal, parse_integer
from newsdwell.sources import files

BATCH_FEED = "batch"
FLAT_FEED = "flat"

BATCH_LINE_FIELDS = "batch: array<string>"
BATCH_EVENT_SCHEMA = "event string, properties struct<deviceId: string, hashId: string, timeSpent: string>"
FLAT_LINE_FIELDS = "event_name: string, device_id: string, hashId: string, short_time: string, `at`: string"
PARTITION_COLUMNS = ("folder_date", "folder_hour")

_LANDED_SCHEMA = "raw_line string, folder_date date, folder_hour int"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def filter_feed_lines(raw_lines: DataFrame, feed: str) -> DataFrame:
    return raw_lines.filter(F.col("feed") == feed).drop("feed")


def prepare_hourly_partitions(lines: DataFrame) -> DataFrame:
    """Prepare one feed's lines for a text write partitioned by ``PARTITION_COLUMNS``."""
    # JSON treats a tab like a line break: whitespace between tokens, invalid inside a string.
    single_line = F.regexp_replace(F.coalesce("raw_line", F.lit("")), "[\r\n]", "\t")
    return lines.select(single_line.alias("raw_line"), *PARTITION_COLUMNS).hint(
        "rebalance", *PARTITION_COLUMNS
    )


def land_lines(lines: DataFrame, path: str) -> None:
    """Write one feed's lines as gzip text partitioned by date and hour, overwriting only affected partitions."""
    writer = (
        prepare_hourly_partitions(lines)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*PARTITION_COLUMNS).text(path, compression="gzip")


def read_delivered_lines(
    spark: SparkSession, root: str, days: Iterable[date]
) -> DataFrame:
    """Read a vendor's gzip files in place from the ``yyyy/MM/dd/HH`` partitions for the given days."""
    folders = [
        folder
        for day in set(days)
        for folder in files.glob_paths(spark, f"{root}/{day:%Y/%m/%d}/[0-2][0-9]")
    ]
    if not folders:
        return files.empty_dataframe(spark, "raw_line string")
    return spark.read.schema("raw_line string").text(folders, pathGlobFilter="*.gz")


def read_landed_lines(
    spark: SparkSession,
    path: str,
    days: Iterable[date] | None = None,
    hours: Iterable[int] | None = None,
) -> DataFrame:
    """Read the lines for the given days and hours (all by default), without listing other partitions."""

    def to_glob(values: Iterable[object] | None) -> str:
        return "*" if values is None else "{" + ",".join(map(str, values)) + "}"

    folders = sorted(
        set(
            files.glob_paths(
                spark,
                f"{path}/folder_date={to_glob(days)}/folder_hour={to_glob(hours)}",
            )
        )
    )
    if not folders:
        return files.empty_dataframe(spark, _LANDED_SCHEMA)
    return spark.read.schema(_LANDED_SCHEMA).option("basePath", path).text(folders)


def parse_lines(lines: DataFrame, fields: str) -> DataFrame:
    """Add a ``line`` struct with the given fields; null unless ``raw_line`` is exactly one valid JSON object."""
    # The parser ignores trailing content after the first complete value. Wrap the line in an array
    # with a sentinel, which parses as the second and last element only if the whole line is consumed.
    wrapped = F.concat(F.lit("["), "raw_line", F.lit(',{"_end":"end"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _end: string>>", _STRICT_JSON
    )
    is_valid = (F.size("_parts") == 2) & (F.get("_parts", 1)["_end"] == "end")
    parsed_df = _evaluate_once(lines, "_parts", parsed)
    return parsed_df.withColumn("line", F.when(is_valid, F.get("_parts", 0))).drop(
        "_parts"
    )


def parse_batch_event(event_json: Column) -> Column:
    return F.from_json(event_json, BATCH_EVENT_SCHEMA, _STRICT_JSON)


def batch_events(lines: DataFrame) -> DataFrame:
    """Explode valid batch lines into one row per event. ``time_spent`` is whole seconds or null."""
    passthrough_cols = _passthrough_columns(lines)
    entries = parse_lines(lines, BATCH_LINE_FIELDS).select(
        *passthrough_cols, F.explode("line.batch").alias("entry")
    )
    seconds = F.col("parsed.properties.timeSpent")
    return _evaluate_once(entries, "parsed", parse_batch_event(F.col("entry"))).select(
        *passthrough_cols,
        F.col("parsed.event").alias("event_name"),
        F.col("parsed.properties.deviceId").alias("device_id"),
        F.col("parsed.properties.hashId").alias("hash_id"),
        F.when(seconds.rlike(r"^[0-9]+\z"), seconds.try_cast("int")).alias(
            "time_spent"
        ),
    )


def flat_events(lines: DataFrame) -> DataFrame:
    """Return one row per valid flat line, using the column names of the event tables."""
    valid_lines = parse_lines(lines, FLAT_LINE_FIELDS).filter(F.col("line").isNotNull())
    return valid_lines.select(
        *_passthrough_columns(lines),
        F.col("line.event_name").alias("event_name"),
        F.col("line.device_id").alias("device_id"),
        F.col("line.hashId").alias("hash_id"),
        parse_decimal("line.short_time").alias("time_spent"),
        parse_integer("line.at").alias("event_timestamp"),
    )


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "raw_line"]


def _evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so that pushed-down filters do not re-evaluate it."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
