"""Arithmetic on ``array<double>`` columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import (
    ColumnOrName,
    sum_columns,
    as_column,
    evaluate_once,
)


def elements(vector: ColumnOrName, dimensions: int) -> list[Column]:
    column = as_column(vector)
    return [column[index] for index in range(dimensions)]


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Match vectors of the expected length whose elements are all finite numbers."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_only_numbers = ~F.array_contains(vector, math.nan)
    is_bounded = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    return (F.size(vector) == dimensions) & has_only_numbers & is_bounded


def dot(left: ColumnOrName, right: ColumnOrName, dimensions: int) -> Column:
    """Compute the dot product. It runs once per read event, so it is unrolled for codegen; lambdas are interpreted."""
    return sum_columns(
        a * b for a, b in zip(elements(left, dimensions), elements(right, dimensions))
    )


def norm(vector: ColumnOrName) -> Column:
    """Compute the L2 norm, using ``hypot`` to avoid overflow and underflow from squaring."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, element: F.hypot(acc, element))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.aggregate(
        subtract_vectors(left, right), F.lit(0.0), lambda acc, diff: acc + diff * diff
    )


def subtract_vectors(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def divide_vector(vector: ColumnOrName, divisor: ColumnOrName) -> Column:
    return F.transform(vector, lambda element: element / as_column(divisor))


def unit_vector(vector: ColumnOrName) -> Column:
    """Normalise the vector to unit length. Zero vectors are returned unchanged."""
    safe_norm = F.when(is_all_zero(vector), 1.0).otherwise(norm(vector))
    return evaluate_once(safe_norm, lambda divisor: divide_vector(vector, divisor))


def is_all_zero(vector: ColumnOrName) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)
