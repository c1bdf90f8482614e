"""Serving stores that jobs maintain under the output root for downstream jobs and app services."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.run import Run
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources import files
from newsdwell.sources.tables import Tables


class StoryVectorStore:
    """An append-only store with one vector per story and one Parquet folder per run.

    Only complete folders are read, so an interrupted run can safely be retried. Each folder is
    registered as a partition of the catalog table, so it cannot be added twice.
    """

    NAME = "story_vector_store"
    SCHEMA = "story_id string, embed_date date, embedding array<double>, run_no int"

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self._spark = outputs.spark
        self._path = outputs.path(self.NAME)

    @cached_property
    def _table(self) -> str:
        return self._outputs.table_name(self.NAME)

    def read(self) -> DataFrame:
        folders = self._folders()
        if not folders:
            return files.empty_dataframe(self._spark, self.SCHEMA)
        return (
            self._spark.read.schema(self.SCHEMA)
            .option("basePath", self._path)
            .parquet(*folders)
        )

    def append_new(self, vectors: DataFrame) -> DataFrame:
        """Append and return the vectors of stories not yet in the store. Expects one vector per story."""
        run_no = len(self._folders()) + 1
        self._declare_table(is_new_store=run_no == 1)
        new_vectors = vectors.select("story_id", "embed_date", "embedding").join(
            self.read(), "story_id", "left_anti"
        )
        new_vectors.write.mode("overwrite").parquet(f"{self._path}/run_no={run_no}")
        partitions = " ".join(
            f"PARTITION (run_no = {number})" for number in range(1, run_no + 1)
        )
        self._spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")
        return self.read().filter(F.col("run_no") == run_no)

    def _declare_table(self, is_new_store: bool) -> None:
        if is_new_store:
            # This store is empty, so any existing table with this name points to another store. Replace it.
            empty_df = files.empty_dataframe(self._spark, self.SCHEMA)
            empty_df.write.saveAsTable(
                self._table, "parquet", "overwrite", "run_no", path=self._path
            )
        else:
            definition = (
                f"{self._table} ({self.SCHEMA}) USING parquet PARTITIONED BY (run_no)"
            )
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {definition} LOCATION :path",
                {"path": self._path},
            )

    def _folders(self) -> list[str]:
        return files.list_complete_folders(self._spark, f"{self._path}/run_no=*")


def _device_store(outputs: Outputs, template_df: DataFrame) -> KeyedTable:
    return KeyedTable(
        outputs.spark, outputs.path("device_store"), ["device_id"], template_df.schema
    )


def get_or_create_device_store(tables: Tables, outputs: Outputs) -> KeyedTable:
    """Return the device store under the output root, initializing it from the input table on first use."""
    documents = tables.device_store
    return _device_store(outputs, documents).start_from(documents)


@dataclass(frozen=True)
class _TablesWithStores(Tables):
    outputs: Outputs

    def read(self, name: str) -> DataFrame:
        input_df = super().read(name)
        if name == "article_vectors":
            return input_df.unionByName(
                StoryVectorStore(self.outputs).read().drop("run_no"),
                allowMissingColumns=True,
            )
        if (
            name == "device_store"
            and (store := _device_store(self.outputs, input_df)).exists()
        ):
            return store.read()
        return input_df


def current_tables(spark: SparkSession, data_dir: str, run: Run) -> Tables:
    """Return the input tables, with story vectors and device documents that earlier jobs wrote to the output root."""
    if run.output_root is None:
        return Tables(spark, data_dir)
    return _TablesWithStores(spark, data_dir, Outputs(spark, run))
