"""Readers for Parquet events partitioned by arrival date."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsdwell.functions.time import Days
from newsdwell.sources import files


def days_to_scan(
    date_range: Days, today: date, padding: int = 0, bad_days: Collection[date] = ()
) -> list[date]:
    """Return ``date_range`` extended by up to ``padding`` complete days for late events, excluding ``bad_days``."""
    late_arrival_days = Days(
        date_range.next_day, date_range.last + timedelta(days=padding)
    )
    candidate_days = [*date_range, *(day for day in late_arrival_days if day < today)]
    return [day for day in candidate_days if day not in bad_days]


def read_day_partitions(
    spark: SparkSession, path: str, schema: StructType | str, days: Iterable[date]
) -> DataFrame:
    """Read the existing partitions for ``days``, without listing or opening any other partition."""
    candidate_paths = (f"{path}/event_date={day}" for day in sorted(set(days)))
    folders = [folder for folder in candidate_paths if files.exists(spark, folder)]
    if not folders:
        return files.empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def read_migrated_day_partitions(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    cutover_date: date,
    dataset: str,
    schema: StructType | str,
    days: Iterable[date],
) -> DataFrame:
    """Read ``yyyy/MM/dd/<dataset>`` partitions in place, using ``new_root`` from ``cutover_date`` onwards.

    Missing partitions are treated as empty.
    """
    paths = (
        f"{old_root if day < cutover_date else new_root}/{day:%Y/%m/%d}/{dataset}"
        for day in sorted(set(days))
    )
    return files.read_parquet_folders(
        spark, [folder for folder in paths if files.exists(spark, folder)], schema
    )
