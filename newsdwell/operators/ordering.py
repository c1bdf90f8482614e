"""Exact row numbers and ranks for groups of any size.

A window function sorts each group in a single task. Hot groups are range-partitioned instead:
each range is counted independently, then offset by the total size of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName
from newsdwell.operators.skew import skew_join, apply_by_group_size
from newsdwell.session import shuffle_partitions
from newsdwell.sinks.scratch import materialize


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole group, keeping the ordering so that both windows share one sort."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so each task shuffles few rows even for a hot group.
    """
    numbered = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return numbered.filter(F.col(rank_col) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_group(rows, keys, order_by, 1, "_number").drop("_number")


def running_count_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: Column,
) -> DataFrame:
    """Add ``rows_before`` and ``group_size`` using range partitioning. Intended for a few large groups.

    Each row counts as ``weight`` rows, and the sort key must be unique within a group.
    """
    # Range boundaries are resampled on every query, so materialize to keep the partition assignment stable.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]

    window = Window.partitionBy(*keys).orderBy("_range")
    size = F.col("_size")
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_size"))
        .withColumns(
            {
                "_offset": F.sum(size).over(window) - size,
                "_total": F.sum(size).over(_unbounded_window(window)),
            }
        )
    )
    # Only groups that span a range boundary need an offset: at most two rows per shuffle partition.
    boundary_offsets = F.broadcast(offsets.filter(F.col("_total") > size))

    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    # Repartition by id to keep one range per task; hash partitioning would put several in the same task.
    counted = partitioned.repartitionById(
        shuffle_partitions(rows.sparkSession), "_range"
    ).withColumns(
        {
            "rows_before": F.sum(weight).over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - weight,
            "group_size": F.sum(weight).over(_unbounded_window(range_window)),
        }
    )
    return skew_join(counted, boundary_offsets, range_keys, "left").select(
        *rows.columns,
        (F.col("rows_before") + F.zeroifnull("_offset")).alias("rows_before"),
        F.coalesce("_total", "group_size").alias("group_size"),
    )


def positions_in_one_task(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Like :func:`positions_by_range` for groups that fit in one task, but keeps every row, with ``copies`` = 1."""
    numbered = _number_in_single_task(rows.select(*keys, value), keys, [value])
    return numbered.withColumns(
        {"copies": F.lit(1), "rows_before": F.col("row_no") - 1}
    ).drop("row_no")


def positions_by_range(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute ``copies``, ``rows_before`` and ``group_size`` for each distinct value in a few large groups."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    return running_count_by_range(counts, keys, [value], F.col("copies"))


def number_all_rows(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a global 1-based ``row_no`` and the total row count as ``group_size``. The sort key must be unique."""
    return _number_by_range(
        rows.withColumn("_table", F.lit(0)), ["_table"], order_by
    ).drop("_table")


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group and the ``group_size``. Ties are broken arbitrarily."""

    def number_hot_groups(df: DataFrame) -> DataFrame:
        # A unique id lets identical rows spread across several ranges. Materialize it first,
        # since a retried task could otherwise generate different ids.
        with_ids = materialize(df.withColumn("_id", F.monotonically_increasing_id()))
        return _number_by_range(with_ids, keys, [*order_by, "_id"]).drop("_id")

    return apply_by_group_size(
        rows,
        keys,
        lambda df: _number_in_single_task(df, keys, order_by),
        number_hot_groups,
    )


def _number_in_single_task(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    row_no = F.row_number().over(window).cast("long")
    group_size = F.count("*").over(_unbounded_window(window))
    return rows.withColumns({"row_no": row_no, "group_size": group_size})


def _number_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    counted = running_count_by_range(rows, keys, order_by, F.lit(1))
    return counted.withColumn("row_no", F.col("rows_before") + 1).drop("rows_before")


def with_percent_rank(
    rows: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the percent rank of ``value`` within each group. Nulls sort first."""

    def rank_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            output_col,
            F.percent_rank().over(Window.partitionBy(*keys).orderBy("_value")),
        )

    def rank_by_range(df: DataFrame) -> DataFrame:
        rank = F.col("rows_before") / F.greatest(F.col("group_size") - 1, F.lit(1))
        ranks = positions_by_range(df, keys, "_value").select(
            *keys, "_value", rank.alias(output_col)
        )
        return skew_join(df, ranks, [*keys, "_value"])

    return apply_by_group_size(
        rows.withColumn("_value", value), keys, rank_by_window, rank_by_range
    ).drop("_value")
