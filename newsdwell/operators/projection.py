"""Principal component analysis (PCA) and whitening of the ``embedding`` column.

Only the mean and the covariance matrix are collected to the driver; their size depends only on
the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.operators.kernels import to_matrix, to_vectors, unit_rows
from newsdwell.operators.vector_sums import count_and_total

# Variances below this threshold are treated as zero.
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class PrincipalAxes:
    """The top principal axes of a set of vectors, stored as matrix columns. Zero-variance axes are zeroed."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray

    def components(self) -> Column:
        """Project the embedding onto the principal axes without centering it."""
        return _linear_map(self.directions, np.zeros_like(self.mean), unit_length=False)

    def whitened(self) -> Column:
        """Center and project the embedding, scale each component to unit variance, then L2-normalize."""
        std_devs = np.sqrt(np.maximum(self.variances, MIN_VARIANCE))
        return _linear_map(self.directions / std_devs, self.mean, unit_length=True)


def principal_axes(vectors: DataFrame, dimensions: int, k: int) -> PrincipalAxes:
    """Compute the top ``k`` principal axes, each oriented so that its largest-magnitude loading is positive."""
    if k > dimensions:
        raise ValueError(f"cannot take {k} directions from {dimensions} dimensions")
    mean, covariance = mean_and_covariance(vectors, dimensions)
    variances, directions = (
        np.flip(array, axis=-1)[..., :k] for array in np.linalg.eigh(covariance)
    )
    max_loadings = directions[np.abs(directions).argmax(axis=0), np.arange(k)]
    return PrincipalAxes(
        mean,
        directions * np.sign(max_loadings) * (variances >= MIN_VARIANCE),
        variances,
    )


def mean_and_covariance(
    vectors: DataFrame, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and sample covariance in two passes. Centering first avoids precision loss for large means."""
    count, total = count_and_total(vectors, dimensions)
    mean = total / max(count, 1)
    if count < 2:
        return mean, np.zeros((dimensions, dimensions))

    def compute_partition_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dimensions, dimensions))
        for batch in batches:
            centered = to_matrix(batch["embedding"]) - mean
            scatter += centered.T @ centered
        yield pa.record_batch(
            {"cell": np.arange(scatter.size), "value": scatter.ravel()}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        compute_partition_scatter, "cell long, value double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return mean, totals["value"].to_numpy().reshape(dimensions, dimensions) / (
        count - 1
    )


def _linear_map(matrix: np.ndarray, origin: np.ndarray, unit_length: bool) -> Column:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projected = (to_matrix(vectors) - origin) @ matrix
        return to_vectors(unit_rows(projected) if unit_length else projected)

    return project("embedding")
