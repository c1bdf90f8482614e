"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Computed doubles are rounded to this many decimals before comparison, so summation order cannot break a tie.
COMPARISON_DECIMALS = 9
EPSILON = 1e-9


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def sum_columns(terms: Iterable[ColumnOrName]) -> Column:
    """Sum the terms as a balanced tree to keep the expression shallow for long sums."""
    columns = [as_column(term) for term in terms]
    while len(columns) > 1:
        columns = [
            reduce(add, columns[start : start + 2])
            for start in range(0, len(columns), 2)
        ]
    return columns[0]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def truncated_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return truncated_div(dividend, divisor) - flag(as_column(dividend) % divisor < 0)


def round_for_comparison(value: ColumnOrName) -> Column:
    return F.round(value, COMPARISON_DECIMALS)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element in any lambda inside ``func``."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def deduplicate_sorted_array(entries: Column, field: str) -> Column:
    """Keep the first entry for each value of ``field`` in an array of structs sorted by that field."""

    def drop_consecutive_duplicates(array: Column) -> Column:
        return F.filter(
            array,
            lambda entry, index: ~entry[field].eqNullSafe(
                F.get(array, index - 1)[field]
            ),
        )

    return evaluate_once(entries, drop_consecutive_duplicates)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum over the rows that meet the condition, null if there are none."""
    return F.sum(F.when(condition, as_column(value)))


def max_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: maximum over the rows that meet the condition, null if there are none."""
    return F.max(F.when(condition, as_column(value)))


def percent_where(condition: Column) -> Column:
    """Aggregate: percentage of the rows that meet the condition."""
    return 100 * F.count_if(condition) / F.count("*")
