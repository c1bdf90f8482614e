"""Helpers for CSV with a header, and for wide-format vectors with one column per dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdwell.functions.vectors import elements

# These options preserve whitespace, quotes and line breaks across a write/read round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def to_wide_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``embedding`` with one column per dimension, named ``0``, ``1`` and so on."""
    vector_cols = (
        element.alias(str(index))
        for index, element in enumerate(elements("embedding", dimensions))
    )
    return df.select(
        *(name for name in df.columns if name != "embedding"), *vector_cols
    )


def read_wide_vectors(
    spark: SparkSession,
    path: str,
    key: str,
    dimensions: int,
    partition_schema: str = "",
) -> DataFrame:
    """Read wide-format CSV back into ``key`` and ``embedding`` columns.

    ``partition_schema`` declares the partition columns as DDL, such as ``embed_date date``.
    """
    vector_cols = [str(index) for index in range(dimensions)]
    fields = [
        f"{key} string",
        *(f"`{name}` double" for name in vector_cols),
        partition_schema,
    ]
    wide_df = read_csv(spark, path, ", ".join(filter(None, fields)))
    # The CSV reader turns empty strings into nulls. Keys are never null, so restore them.
    return (
        wide_df.withColumn("embedding", F.array(*vector_cols))
        .drop(*vector_cols)
        .fillna("", [key])
    )
