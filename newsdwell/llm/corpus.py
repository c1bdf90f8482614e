"""Helpers for corpus tables, held-out folds, labelled samples and intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.draws import random_order
from newsdwell.session import PLAN_SETTINGS, borrowed_settings
from newsdwell.sinks.scratch import materialize

_WRITE_SETTINGS = {
    **PLAN_SETTINGS,
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are never read again once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the cluster's shared storage and read it back to truncate its lineage."""
    with borrowed_settings(df.sparkSession, _WRITE_SETTINGS):
        return materialize(df)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_cols: list[str], size: int
) -> DataFrame:
    """Sample up to ``size`` documents by id hash, returning ``doc_id``, ``text`` and a ``labels`` array.

    Label rows containing nulls are ignored. Conflicting labels resolve to the maximum, and multiple
    texts with the same id resolve to the minimum.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", *label_cols])
        .groupBy("doc_id")
        .agg(
            F.array(*(F.max(F.col(name).cast("int")) for name in label_cols)).alias(
                "labels"
            )
        )
        .orderBy(random_order("labelled sample", 0, "doc_id"), "doc_id")
        .limit(size)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "labels").agg(
        F.min(sanitized_text()).alias("text")
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    fields = df.select(struct_col).schema[0].dataType.names
    return df.withColumn(fields[0], struct_col).withColumns(
        {field: F.col(fields[0])[field] for field in fields}
    )
