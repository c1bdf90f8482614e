"""Intermediate results stored in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from newsdwell.sources.files import ManagedFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsdwell-"))
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_scratch_root(spark)}/newsdwell/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    path = unique_scratch_path(spark, prefix)
    managed_folders = ManagedFolders(spark)
    managed_folders.create(path)
    managed_folders.remove_at_exit()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame so that downstream steps can reuse it without recomputation.

    The data is stored as Parquet until the application exits. Unlike an RDD checkpoint, this allows
    column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "step")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, preserving the partitioning and row order that model fitting relies on."""
    sc = df.sparkSession.sparkContext
    root = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()
