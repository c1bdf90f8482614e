"""Labelled examples for predicting whether a device opens a story's notification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import flag
from newsdwell.functions.draws import uniform_draw
from newsdwell.functions.events import (
    NOTIFICATION_OPENED,
    has_device,
    is_english_row,
    event_name_in,
)
from newsdwell.functions.time import Days
from newsdwell.operators.metrics import binary_metrics
from newsdwell.operators.skew import skew_join
from newsdwell.plans.entities import DEVICE_STORY_KEYS, stored_device_vectors
from newsdwell.plans.models.examples import train_test_days, with_features
from newsdwell.plans.reading.notifications import count_notifications_by_period
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

TRAIN_FRACTION = 0.7
TRIAL_FRACTION = 0.1


def build_open_labels(tables: Tables, run: Run, days: Days) -> DataFrame:
    """Return a ``label`` (1 if opened, else 0) for each period, device and story with a known outcome."""
    counts = count_notifications_by_period(tables, run, days).filter(
        F.col("opened").isNotNull()
    )
    return counts.select(
        "period_name", *DEVICE_STORY_KEYS, flag(F.col("opened") >= 1).alias("label")
    )


def build_open_examples(tables: Tables, run: Run) -> DataFrame:
    return with_features(
        build_open_labels(tables, run, train_test_days(run)), tables, run
    )


def count_labels(examples: DataFrame) -> tuple[int, int]:
    """Return the counts of negative (ignored) and positive (opened) examples."""
    num_negative, num_positive = examples.select(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    return num_negative, num_positive


def balance_labels(
    examples: DataFrame, seed: int, downsample: bool = True
) -> DataFrame:
    """Add a balanced ``class_weight`` column and optionally downsample the negative examples.

    Downsampling keeps every positive and roughly as many negatives. Weights are based on the
    class counts before downsampling.
    """
    num_negative, num_positive = count_labels(examples)
    downsample_factor = (
        max(1, num_negative // num_positive) if num_positive and downsample else 1
    )
    is_open = F.col("label") == 1
    sample = examples.filter(
        is_open
        | (uniform_draw("balance", seed, *DEVICE_STORY_KEYS) < 1 / downsample_factor)
    )
    num_classes = (num_negative > 0) + (num_positive > 0)
    class_size = F.when(is_open, float(num_positive)).otherwise(float(num_negative))
    return sample.withColumn(
        "class_weight",
        F.try_divide(F.lit(num_negative + num_positive), num_classes * class_size),
    )


def open_training_set(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write the labelled train and test examples, and report how many devices are dropped for missing embeddings."""
    tables = current_tables(spark, data_dir, run)
    outputs = Outputs(spark, run)
    labels = materialize(build_open_labels(tables, run, train_test_days(run)))
    device_vectors = stored_device_vectors(
        tables.device_store, run.dimensions
    ).withColumn("kept", F.lit(1))
    coverage = (
        labels.select("period_name", "device_id")
        .distinct()
        .join(device_vectors, "device_id", "left")
        .groupBy("period_name")
        .agg(
            F.count("*").alias("devices"),
            F.count_if(F.col("kept").isNull()).alias("devices_without_vector"),
        )
    )
    examples, _ = run_concurrently(
        spark,
        lambda: outputs.parquet(
            "open_training_set", with_features(labels, tables, run), ["period_name"]
        ),
        lambda: outputs.report("open_training_coverage", coverage),
    )
    return examples


def open_balanced_sample(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write the training examples with negatives downsampled to reduce class imbalance."""
    tables = current_tables(spark, data_dir, run)
    examples = with_features(
        materialize(build_open_labels(tables, run, run.train)), tables, run
    )
    sample = Outputs(spark, run).parquet(
        "open_balanced_sample", balance_labels(examples, run.seed)
    )
    return sample.select(*DEVICE_STORY_KEYS, "label", "class_weight")


def open_random_split(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Deterministically split the open examples 70/30 and flag a 10% sample for quick experiments."""
    key_cols = ("period_name", *DEVICE_STORY_KEYS)
    is_train = uniform_draw("split", run.seed, *key_cols) < TRAIN_FRACTION
    return build_open_examples(current_tables(spark, data_dir, run), run).select(
        *key_cols,
        "label",
        F.when(is_train, "fit").otherwise("holdout").alias("split_name"),
        (uniform_draw("trial", run.seed, *key_cols) < TRIAL_FRACTION).alias(
            "in_sample"
        ),
    )


def open_baseline_metrics(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Evaluate a baseline that predicts an open for any device that previously opened a notification."""
    tables = current_tables(spark, data_dir, run)
    is_prior_open = (
        run.history.holds()
        & event_name_in(NOTIFICATION_OPENED)
        & is_english_row()
        & has_device()
    )
    prior_openers = (
        tables.other_events.filter(is_prior_open)
        .select("device_id", F.lit(1).alias("prediction"))
        .distinct()
    )
    predictions = skew_join(
        build_open_examples(tables, run), prior_openers, "device_id", "left"
    ).fillna(0, ["prediction"])
    return binary_metrics(predictions, "period_name")
