"""Reshape DataFrames between long and wide formats."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName, as_column, max_where


def spread(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot to one row per key and one column per label, filling missing values with 0.

    Each (key, label) pair must be unique. This allows a single aggregation where ``pivot`` needs two,
    and input that is already partitioned by the keys is not shuffled again.
    """
    agg_exprs = (
        F.zeroifnull(max_where(F.col(label_col) == label, value_col)).alias(label)
        for label in labels
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def unpivot(
    label_col: str, fields_by_label: Mapping[object, Mapping[str, ColumnOrName]]
) -> Column:
    """Build a generator expression that emits one row per label, containing the label and its fields."""
    structs = (
        F.struct(
            F.lit(label).alias(label_col),
            *(as_column(column).alias(field) for field, column in fields.items()),
        )
        for label, fields in fields_by_label.items()
    )
    return F.inline(F.array(*structs))
