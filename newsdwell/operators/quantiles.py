"""Exact, linearly interpolated quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.columns import max_where
from newsdwell.operators.ordering import positions_by_range
from newsdwell.operators.skew import apply_by_group_size


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with a column for each named quantile. Groups with only null values are omitted."""
    return apply_by_group_size(
        df.select(*keys, value_col).filter(F.col(value_col).isNotNull()),
        keys,
        lambda ordinary_df: _quantiles_in_single_task(
            ordinary_df, keys, value_col, quantiles
        ),
        lambda hot_df: _quantiles_by_range(hot_df, keys, value_col, quantiles),
        hot_keys,
    )


def _quantiles_in_single_task(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    percentiles = F.percentile(value_col, list(quantiles.values()))
    return df.groupBy(*keys).agg(
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles))
    )


def _quantiles_by_range(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    positions = positions_by_range(df, keys, value_col)
    return positions.groupBy(*keys).agg(
        *(
            quantile_of_positions(value_col, probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def quantile_of_positions(value_col: str, probability: float) -> Column:
    """Build an aggregate for the quantile at ``probability`` over the output of :func:`positions_by_range`."""
    position = probability * (F.col("group_size") - 1)
    lower = max_where(F.col("rows_before") <= F.floor(position), value_col)
    upper = max_where(F.col("rows_before") <= F.ceil(position), value_col)
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
