"""Predict a read's interest level from device and story embeddings and time features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.draws import hash_bucket
from newsdwell.functions.time import calendar_features
from newsdwell.operators.learning import (
    ClassLabels,
    build_mlp_pipeline,
    checkpoint_training_data,
    with_prediction,
)
from newsdwell.operators.metrics import accuracy
from newsdwell.operators.ordering import number_all_rows
from newsdwell.plans.entities import DEVICE_STORY_KEYS, story_events
from newsdwell.plans.models.examples import report_classification_metrics, with_features
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs, sort_for_partitioned_write
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

LABELLED_READ_COLUMNS = (*DEVICE_STORY_KEYS, "event_timestamp", "interest_level")
TIME_FEATURES = (
    "event_timestamp",
    "hour_of_day",
    "quarter_of_day",
    "day_of_week",
    "is_weekend",
)
TRAIN_PERCENT = 70
BUCKETS = 400
# Hidden layer sizes for each candidate architecture.
NETWORK_ARCHITECTURES = {"wide": (180,), "deep": (60, 60, 60)}
ITERATIONS = 20


def level_examples(tables: Tables, run: Run) -> DataFrame:
    """Return distinct labelled reads with features, split chronologically into 70% ``train`` and 30% ``test``."""
    reads = (
        story_events(tables.level_events)
        .select(*LABELLED_READ_COLUMNS)
        .dropna()
        .distinct()
    )
    # Drop the embeddings before sorting, since they are twenty times the size of the reads.
    valid_reads = with_features(reads, tables, run).drop("features")
    numbered = number_all_rows(
        valid_reads, ["event_timestamp", *DEVICE_STORY_KEYS, "interest_level"]
    )
    is_train = 100 * F.col("row_no") <= TRAIN_PERCENT * F.col("group_size")
    return with_features(numbered, tables, run).select(
        *LABELLED_READ_COLUMNS,
        "features",
        *(
            column.alias(name)
            for name, column in calendar_features("event_timestamp").items()
        ),
        F.when(is_train, "train").otherwise("test").alias("split_name"),
    )


def predict_levels(
    examples: DataFrame,
    train_df: DataFrame,
    run: Run,
    hidden_layers: Sequence[int],
    iterations: int,
) -> DataFrame:
    """Fit an MLP on ``train_df`` and add ``predicted_level`` to the examples (null if ``train_df`` is empty)."""
    levels = ClassLabels.of(train_df, "interest_level")
    if len(levels.names) < 2:
        return examples.withColumn("predicted_level", levels.name_of(F.lit(0)))

    inputs = F.concat("features", F.array(*TIME_FEATURES).cast("array<double>"))
    checkpointed_df = checkpoint_training_data(
        train_df,
        LABELLED_READ_COLUMNS,
        levels.row_count,
        features=array_to_vector(inputs),
        label=levels.label(),
    )
    layers = [
        2 * run.dimensions + len(TIME_FEATURES),
        *hidden_layers,
        len(levels.names),
    ]
    model = build_mlp_pipeline(layers, iterations, run.seed).fit(checkpointed_df)
    predicted_level = levels.name_of(F.col("prediction")).alias("predicted_level")
    return with_prediction(
        examples.withColumn("inputs", inputs), model, "inputs", predicted_level
    ).drop("inputs")


def level_training_set(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write labelled reads with features, partitioned by device hash bucket, and report row counts per level."""
    outputs = Outputs(spark, run)
    bucket = hash_bucket("device_id", BUCKETS)
    examples = materialize(
        level_examples(current_tables(spark, data_dir, run), run).withColumn(
            "bucket_no", bucket
        )
    )
    sorted_examples = sort_for_partitioned_write(
        examples, "bucket_no", "event_timestamp", *DEVICE_STORY_KEYS
    )
    run_concurrently(
        spark,
        lambda: outputs.write_parquet(
            "level_training_set", sorted_examples, ["bucket_no"]
        ),
        lambda: outputs.report(
            "rows_per_level", examples.groupBy("interest_level").count()
        ),
    )
    return examples


def level_classifier(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    hidden_layers: Sequence[int] = NETWORK_ARCHITECTURES["wide"],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Predict each read's interest level with an MLP trained on the earliest reads, and report metrics."""
    examples = materialize(level_examples(current_tables(spark, data_dir, run), run))
    train_df = examples.filter(F.col("split_name") == "train")
    predictions = predict_levels(examples, train_df, run, hidden_layers, iterations)
    predictions = materialize(
        predictions.select(*LABELLED_READ_COLUMNS, "split_name", "predicted_level")
    )
    report_classification_metrics(
        Outputs(spark, run), "level", predictions, "interest_level", "predicted_level"
    )
    return predictions


def level_network_comparison(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    folds: int = 3,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Cross-validate a wide and a deep network on the training split to select the classifier's architecture.

    Folds are grouped by device, so accuracy is measured on unseen devices.
    """
    train_df = level_examples(current_tables(spark, data_dir, run), run).filter(
        F.col("split_name") == "train"
    )
    examples = materialize(train_df.withColumn("fold", hash_bucket("device_id", folds)))

    def evaluate_fold(architecture: str, fold: int) -> DataFrame:
        validation_df = examples.filter(F.col("fold") == fold)
        fold_train_df = examples.filter(F.col("fold") != fold)
        predictions = predict_levels(
            validation_df,
            fold_train_df,
            run,
            NETWORK_ARCHITECTURES[architecture],
            iterations,
        )
        return accuracy(
            predictions, "fold", "interest_level", "predicted_level"
        ).select(F.lit(architecture).alias("network"), "*")

    trials = (
        partial(evaluate_fold, architecture, fold)
        for architecture in NETWORK_ARCHITECTURES
        for fold in range(folds)
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *trials))
