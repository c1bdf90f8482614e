"""Predict whether a read's duration reaches the device's typical reading time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.draws import uniform_draw
from newsdwell.functions.vectors import unit_vector
from newsdwell.operators.learning import build_mlp_pipeline
from newsdwell.operators.metrics import accuracy, roc_curve
from newsdwell.operators.scorer import Scorer
from newsdwell.plans.entities import DEVICE_STORY_KEYS
from newsdwell.plans.features.events import DEVICE, STORY, rated_reads
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize

HIDDEN_UNITS = 180
TRAIN_FRACTION = 0.7
MEDIAN_FEATURE_COLUMNS = (*DEVICE.columns, *STORY.columns)


def rating_features() -> Column:
    """Concatenate both normalized embeddings with the sixteen medians, asinh-transformed to compress long tails.

    Device embeddings are divided by a sum that can be near zero, so only their direction is used.
    """
    medians = F.array(*(F.asinh(F.zeroifnull(name)) for name in MEDIAN_FEATURE_COLUMNS))
    return F.concat(
        unit_vector("device_embedding"), unit_vector("story_embedding"), medians
    )


def rating_classifier(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, iterations: int = 20
) -> DataFrame:
    """Train an MLP on 70% of the run date's rated reads, save it, and score both splits with the reloaded model."""
    outputs = Outputs(spark, run)
    split = F.when(
        uniform_draw("rating split", run.seed, *DEVICE_STORY_KEYS) < TRAIN_FRACTION,
        "train",
    ).otherwise("test")
    rated = rated_reads(current_tables(spark, data_dir, run), run).withColumnRenamed(
        "rating", "label"
    )
    examples = materialize(
        rated.select(
            *DEVICE_STORY_KEYS,
            "label",
            split.alias("split_name"),
            rating_features().alias("features"),
        )
    )

    classifier = build_mlp_pipeline(
        [2 * run.dimensions + len(MEDIAN_FEATURE_COLUMNS), HIDDEN_UNITS, 2],
        iterations,
        run.seed,
    )
    path = outputs.path("models/rating_classifier")
    Scorer.fit(
        classifier, examples.filter(F.col("split_name") == "train"), DEVICE_STORY_KEYS
    ).save(spark, path)
    scored = materialize(Scorer.load(spark, path).score(examples, "rating_score"))

    auc_df = (
        roc_curve(scored, "split_name", "rating_score")
        .select("split_name", "area")
        .distinct()
    )
    outputs.report(
        "rating_classifier",
        accuracy(scored, "split_name", "label", "prediction").join(
            auc_df, "split_name"
        ),
    )
    return scored.withColumnRenamed("label", "rating")
