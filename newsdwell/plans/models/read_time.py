"""Reading time regression models, fitted on the training period and evaluated on a later test period."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.events import IDLE_SECONDS
from newsdwell.operators.learning import checkpoint_training_data, with_prediction
from newsdwell.operators.metrics import regression_metrics
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    eligible_story_ids,
    english_story_events,
    filter_by_story_ids,
    aggregate_views_to_reads,
)
from newsdwell.plans.models.examples import (
    train_test_days,
    in_training_period,
    with_features,
)
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables


def read_time_examples(tables: Tables, run: Run) -> DataFrame:
    """Return each period's English reads of eligible stories, with ``seconds`` and ``features``."""
    views = english_story_events(
        tables.front_events.filter(train_test_days(run).holds())
    )
    reads = aggregate_views_to_reads(
        views.withColumn("period_name", run.period_name()), "period_name"
    )
    eligible_reads = filter_by_story_ids(
        reads.filter(F.col("seconds") < IDLE_SECONDS),
        eligible_story_ids(tables.articles),
    )
    return with_features(eligible_reads, tables, run)


def predict_seconds(
    examples: DataFrame, regressors: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the regressors and replace ``features`` with one prediction column each (null if there is no training data)."""
    train_df = examples.filter(in_training_period())
    row_count = train_df.count()
    if not row_count:
        return examples.drop("features").withColumns(
            dict.fromkeys(regressors, F.lit(None).cast("double"))
        )
    checkpointed_df = checkpoint_training_data(
        train_df,
        DEVICE_STORY_KEYS,
        row_count,
        features=array_to_vector("features"),
        label=F.col("seconds"),
    )
    models = run_concurrently(
        examples.sparkSession,
        *(partial(regressor.fit, checkpointed_df) for regressor in regressors.values()),
    )
    for name, model in zip(regressors, models):
        examples = with_prediction(
            examples, model, "features", F.col("prediction").alias(name)
        )
    return examples.drop("features")


def _fit_and_report(
    examples: DataFrame, outputs: Outputs, name: str, **regressors: Estimator
) -> DataFrame:
    predictions = materialize(predict_seconds(examples, regressors))
    outputs.report(
        name,
        regression_metrics(predictions, "period_name", "seconds", list(regressors)),
    )
    return predictions


def read_time_linear_models(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write the examples, predict reading time with least squares and elastic net, and report error metrics."""
    outputs = Outputs(spark, run)
    return _fit_and_report(
        outputs.parquet(
            "read_time_examples",
            read_time_examples(current_tables(spark, data_dir, run), run),
            ["period_name"],
        ),
        outputs,
        "read_time_linear_models",
        plain_seconds=LinearRegression(),
        elastic_seconds=LinearRegression(
            regParam=0.3, elasticNetParam=0.8, maxIter=100
        ),
    )


def read_time_tree_models(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict reading time with a decision tree and with ten gradient-boosted trees, and report error metrics."""
    return _fit_and_report(
        materialize(read_time_examples(current_tables(spark, data_dir, run), run)),
        Outputs(spark, run),
        "read_time_tree_models",
        tree_seconds=DecisionTreeRegressor(maxDepth=5, seed=run.seed),
        boosted_seconds=GBTRegressor(maxIter=10, lossType="squared", seed=run.seed),
    )
