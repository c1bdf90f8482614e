"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def write_without_success_marker(df: DataFrame, folder: str) -> None:
    """Write Parquet without a ``_SUCCESS`` marker. Call :func:`mark_complete` to commit the folder."""
    df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.create(hadoop_path).close()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, in ascending order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern and have a ``_SUCCESS`` marker, in ascending order."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/{SUCCESS_MARKER}")
    ]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_dataframe(spark, schema)
    )


class ManagedFolders:
    """Tracks the folders it creates and only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._created: set[str] = set()

    def create(self, folder: str) -> None:
        """Create and track the folder. A pre-existing folder is not tracked, so it is never deleted."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
            self._created.add(folder)

    def remove(self, folder: str) -> bool:
        """Delete the folder and return True if this instance created it; otherwise return False."""
        if folder not in self._created:
            return False
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        file_system.delete(hadoop_path, True)
        self._created.remove(folder)
        return True

    def remove_at_exit(self) -> None:
        """Register all folders created so far for deletion on application exit."""
        for folder in self._created:
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, folder)
            file_system.deleteOnExit(hadoop_path)
