"""Fitting Spark ML models repeatably, on features held as ``array<double>``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.operators.bounded import collect_bounded
from newsdwell.session import run_concurrently
from newsdwell.sinks.scratch import checkpoint, create_scratch_folder

ROWS_PER_PARTITION = 100_000
# Minimum partition count, so that training on small datasets still runs in parallel.
MIN_PARTITIONS = 8
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class ClassLabels:
    """The sorted class names of a string target column and the number of labeled rows."""

    column: str
    names: list[str]
    row_count: int

    @classmethod
    def of(
        cls, train_df: DataFrame, column: str, max_classes: int = MAX_CLASSES
    ) -> ClassLabels:
        counts = collect_bounded(
            train_df.groupBy(column).count(), max_classes, f"values of {column}"
        )
        return cls(
            column, sorted(counts[column].to_pylist()), sum(counts["count"].to_pylist())
        )

    def label(self) -> Column:
        return F.array_position(F.lit(self.names), F.col(self.column)) - 1

    def name_of(self, label: Column) -> Column:
        """Return the class name for a label index, or null if there is no such class."""
        return F.get(F.lit(self.names).cast("array<string>"), label.cast("int"))


def checkpoint_training_data(
    rows: DataFrame, keys: Sequence[str], row_count: int, **columns: Column
) -> DataFrame:
    """Checkpoint the named columns, deterministically partitioned and sorted by ``keys``.

    Spark ML seeds its random number generators per partition. With a fixed layout, the same rows
    produce the same model, up to rounding, on any cluster and in any input order.
    """
    num_partitions = max(MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_PARTITION))
    partitioned = rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return checkpoint(
        partitioned.select(*(column.alias(name) for name, column in columns.items()))
    )


def with_prediction(
    rows: DataFrame, model: Model, features_col: str, prediction: Column
) -> DataFrame:
    """Apply the model to an array column and append ``prediction``, an expression over the model's output."""
    model = _without_training_summary(rows.sparkSession, model)
    packed = rows.select(
        F.struct(*rows.columns).alias("_row"),
        array_to_vector(features_col).alias("features"),
    )
    return model.transform(packed).select("_row.*", prediction)


def _without_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop the training summary, if any, by saving and reloading the model.

    A summary causes the SparkSession to be serialized into every task, which fails once the session
    has observed metrics.
    """
    stages = model.stages if isinstance(model, PipelineModel) else [model]
    if not any(
        isinstance(stage, HasTrainingSummary) and stage.hasSummary for stage in stages
    ):
        return model
    path = f"{create_scratch_folder(spark, 'model')}/fitted"
    model.save(path)
    return type(model).load(path)


def build_mlp_pipeline(layers: Sequence[int], max_iter: int, seed: int) -> Pipeline:
    """Build an MLP classifier on standardized features. Early stopping is the only regularization."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=list(layers), maxIter=max_iter, seed=seed
    )
    return Pipeline(stages=[scaler, mlp])


def fit_kmeans(
    kmeans: KMeans, vectors: DataFrame, key: str, row_count: int, num_runs: int = 1
) -> KMeansModel:
    """Fit ``kmeans`` on ``embedding`` with ``num_runs`` consecutive seeds and return the lowest-cost model."""
    train_df = checkpoint_training_data(
        vectors, [key], row_count, features=array_to_vector("embedding")
    )
    estimators = (
        kmeans.copy().setSeed(kmeans.getSeed() + i).setSolver("block")
        for i in range(num_runs)
    )
    models = run_concurrently(
        vectors.sparkSession,
        *(partial(estimator.fit, train_df) for estimator in estimators),
    )
    # Compare costs to nine significant digits so that floating-point summation order cannot break ties.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
