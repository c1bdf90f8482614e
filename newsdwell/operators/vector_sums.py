"""Weighted sums of the ``embedding`` column, using fixed-size aggregation buffers that combine map-side."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole-stage codegen supports aggregations of up to 100 fields. Longer vectors are split into
# slices below that limit, which at 768 dimensions is six times faster than one wide row.
MAX_SLICE_WIDTH = 64


def sum_vectors(
    df: DataFrame, keys: Sequence[str], dimensions: int, weight_col: str | None = None
) -> DataFrame:
    """Compute ``vector_count``, ``total_weight`` and the weighted vector sum (``embedding``) for each group."""
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    num_slices = math.ceil(dimensions / MAX_SLICE_WIDTH)
    width = math.ceil(dimensions / num_slices)

    def build_aggregates(vector_col: str) -> list[Column]:
        sums = F.array(
            *(F.sum(weight * F.get(vector_col, index)) for index in range(width))
        )
        return [
            F.count("*").alias("vector_count"),
            F.sum(weight).alias("total_weight"),
            sums.alias("embedding"),
        ]

    if num_slices == 1:
        return df.groupBy(*keys).agg(*build_aggregates("embedding"))

    slices = F.array(
        *(
            F.slice("embedding", start + 1, width)
            for start in range(0, dimensions, width)
        )
    )
    sorted_slices = F.sort_array(
        F.collect_list(F.struct("_strip_no", "embedding"))
    ).embedding
    return (
        df.select("*", F.posexplode(slices).alias("_strip_no", "_strip"))
        .groupBy(*keys, "_strip_no")
        .agg(*build_aggregates("_strip"))
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.max("vector_count")).alias("vector_count"),
            F.max("total_weight").alias("total_weight"),
            F.slice(F.flatten(sorted_slices), 1, dimensions).alias("embedding"),
        )
    )


def count_and_total(vectors: DataFrame, dimensions: int) -> tuple[int, np.ndarray]:
    """Return the number of vectors and their element-wise sum."""
    totals = sum_vectors(vectors, [], dimensions).first()
    return totals.vector_count, (
        np.array(totals.embedding) if totals.vector_count else np.zeros(dimensions)
    )
