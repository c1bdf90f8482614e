"""Writers for the datasets, tables and reports under a job's output root."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from newsdwell.run import Run
from newsdwell.session import shuffle_partitions
from newsdwell.sinks.scratch import unique_scratch_path
from newsdwell.sources import files
from newsdwell.sources.csv import CSV_OPTIONS

log = logging.getLogger(__name__)

_MAX_LOGGED_REPORT_ROWS = 50


def _overwrite_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer


def sort_for_partitioned_write(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort by ``sort_cols``, which should start with the partition columns.

    Each output partition then gets few files, a large partition is still written by many tasks, and
    small partitions are written in parallel.
    """
    return df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def with_output_root(spark: SparkSession, run: Run) -> Run:
    """Return the run with its output root defaulting to a new scratch path, so several jobs can share it."""
    return replace(
        run, output_root=run.output_root or unique_scratch_path(spark, "output")
    )


class Outputs:
    """Named datasets and tables under the run's output root.

    Every write overwrites previous output of the same name, so a job can safely be rerun after a
    failure. Methods that return a DataFrame read it back from the written files.
    """

    def __init__(self, spark: SparkSession, run: Run):
        self.spark = spark
        self.root = files.qualify_path(spark, with_output_root(spark, run).output_root)
        self._database = run.database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        """Return the qualified table name, creating the run's database if it does not exist."""
        sql_args = {"name": self._database, "path": self.path(f"{self._database}.db")}
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_args
        )
        return f"{self._database}.{name}"

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self.write_parquet(name, df, partition_by)
        return self._read_parquet(name, df)

    def write_parquet(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Write like :meth:`parquet`, but skip the read-back and its file listing."""
        _overwrite_writer(df, partition_by).options(**(options or {})).parquet(
            self.path(name)
        )

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet dataset and the external catalog table that points to it."""
        _overwrite_writer(df, ()).saveAsTable(
            self.table_name(name), "parquet", path=self.path(name)
        )
        return self._read_parquet(name, df)

    def days(
        self, name: str, df: DataFrame, date_col: str, days: Iterable[date]
    ) -> DataFrame:
        """Overwrite the Parquet partitions for the given days, leaving other partitions unchanged."""
        folders = {day: f"{name}/{date_col}={day}" for day in days}
        old_files = {
            day: files.glob_paths(self.spark, self.path(f"{folder}/part-*"))
            for day, folder in folders.items()
        }
        _overwrite_writer(df, [date_col]).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(name))
        for day, old_paths in old_files.items():
            # Dynamic overwrite skips partitions with no new rows, so clear their stale files explicitly.
            if old_paths and files.exists(self.spark, old_paths[0]):
                self.write_parquet(folders[day], df.drop(date_col).limit(0))
        return self._read_parquet(name, df).filter(F.col(date_col).isin(*folders))

    def json(self, name: str, df: DataFrame, compression: str = "gzip") -> DataFrame:
        _overwrite_writer(df, ()).json(self.path(name), compression=compression)
        return self.spark.read.schema(df.schema).json(self.path(name))

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        _overwrite_writer(df, partition_by).options(**CSV_OPTIONS).csv(self.path(name))

    def matrices(self, name: str, df: DataFrame, one_per: str, row_label: str) -> None:
        """Write small aggregated matrices as one sorted CSV file per value of ``one_per``."""
        self.csv(
            name,
            df.repartition(one_per).sortWithinPartitions(one_per, row_label),
            [one_per],
        )

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write a small set of aggregated metrics as JSON under ``reports/`` and log them."""
        saved = self.json(f"reports/{name}", metrics, compression="none")
        if log.isEnabledFor(logging.INFO):
            for row in saved.take(_MAX_LOGGED_REPORT_ROWS):
                log.info("%s: %s", name, row.asDict())

    def _read_parquet(self, name: str, source_df: DataFrame) -> DataFrame:
        return (
            self.spark.read.schema(source_df.schema)
            .parquet(self.path(name))
            .select(*source_df.columns)
        )
