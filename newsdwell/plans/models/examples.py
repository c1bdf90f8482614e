"""Shared helpers for building training sets and reporting model metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.time import Days
from newsdwell.operators.metrics import accuracy, per_class_metrics
from newsdwell.plans.entities import (
    stored_device_vectors,
    story_vectors,
    with_device_and_story_vectors,
)
from newsdwell.run import Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables


def train_test_days(run: Run) -> Days:
    """Return the date range from the start of the training period to the end of the test period."""
    return Days(run.train.first, run.test.last)


def in_training_period() -> Column:
    return F.col("period_name") == "train"


def with_features(pairs: DataFrame, tables: Tables, run: Run) -> DataFrame:
    """Concatenate the device and story embeddings into ``features``, dropping pairs that are missing either."""
    device_vectors = stored_device_vectors(tables.device_store, run.dimensions)
    joined = with_device_and_story_vectors(
        pairs, device_vectors, story_vectors(tables.article_vectors, run.dimensions)
    )
    return joined.select(
        *pairs.columns,
        F.concat("device_embedding", "story_embedding").alias("features"),
    )


def report_classification_metrics(
    outputs: Outputs, name: str, df: DataFrame, label_col: str, prediction_col: str
) -> None:
    """Report the accuracy per split, and precision, recall and F1 per split and class."""
    run_concurrently(
        outputs.spark,
        lambda: outputs.report(
            f"{name}_accuracy", accuracy(df, "split_name", label_col, prediction_col)
        ),
        lambda: outputs.report(
            f"{name}_by_class",
            per_class_metrics(df, "split_name", label_col, prediction_col),
        ),
    )
