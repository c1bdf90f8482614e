"""Three notification open classifiers, trained on class-balanced data and evaluated on a later test period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.operators.learning import build_mlp_pipeline
from newsdwell.operators.metrics import binary_metrics, roc_curve
from newsdwell.operators.scorer import Scorer
from newsdwell.operators.skew import skew_join
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    stored_device_vectors,
    story_vectors,
)
from newsdwell.plans.ingest.live_feeds import live_notifications
from newsdwell.plans.models.examples import in_training_period
from newsdwell.plans.models.open_examples import balance_labels, build_open_examples
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import feeds

# Embedding dimensions are strongly correlated; light L2 regularization keeps the coefficients stable.
L2_REG_PARAM = 0.05

LOGISTIC_MODEL_FOLDER = "models/open_logistic_model"


def fit_and_score_opens(
    examples: DataFrame,
    train_df: DataFrame,
    classifier: Estimator,
    path: str | None = None,
) -> DataFrame:
    """Fit the classifier on ``train_df``, save it if ``path`` is given, and score the examples.

    If ``train_df`` has a single class, the score is that class's label. If it is empty, the score is 0.
    """
    scorer = Scorer.fit(classifier, train_df, DEVICE_STORY_KEYS)
    if path:
        scorer.save(examples.sparkSession, path)
    return scorer.score(examples, "open_score")


def score_new_pairs(
    pairs: DataFrame,
    device_embeddings: DataFrame,
    story_embeddings: DataFrame,
    scorer: Scorer,
) -> DataFrame:
    """Return every pair with its ``score_status``, plus a score and prediction if it has both embeddings."""
    with_device = skew_join(
        pairs,
        device_embeddings.withColumnRenamed("embedding", "device"),
        "device_id",
        "left",
    )
    status = (
        F.when(F.col("device").isNull(), "no_device_vector")
        .when(F.col("embedding").isNull(), "no_story_vector")
        .otherwise("scored")
    )
    features = F.concat("device", "embedding").alias("features")
    with_status = skew_join(with_device, story_embeddings, "story_id", "left").select(
        *DEVICE_STORY_KEYS, status.alias("score_status"), features
    )
    with_status = materialize(with_status)
    is_scorable = F.col("score_status") == "scored"
    scored = scorer.score(with_status.filter(is_scorable), "open_score")
    return scored.unionByName(
        with_status.filter(~is_scorable).drop("features"), allowMissingColumns=True
    )


def _fit_and_report(
    spark: SparkSession,
    data_dir: str,
    run: Run,
    name: str,
    classifier: Estimator,
    thin_out: bool = True,
) -> DataFrame:
    outputs = Outputs(spark, run)
    examples = materialize(
        build_open_examples(current_tables(spark, data_dir, run), run)
    )
    train_df = balance_labels(examples.filter(in_training_period()), run.seed, thin_out)
    # Skip saving when there is no output root, since later runs could not locate the model.
    path = outputs.path(f"models/{name}") if run.output_root else None
    scored = materialize(fit_and_score_opens(examples, train_df, classifier, path))
    outputs.report(name, binary_metrics(scored, "period_name"))
    return scored


def open_logistic_model(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    weigh_classes: bool = False,
) -> DataFrame:
    """Predict opens with logistic regression, and report metrics per period.

    If ``weigh_classes`` is set, use all training rows with class weights instead of downsampling.
    """
    weight_params = {"weightCol": "class_weight"} if weigh_classes else {}
    classifier = LogisticRegression(regParam=L2_REG_PARAM, tol=1e-4, **weight_params)
    return _fit_and_report(
        spark,
        data_dir,
        run,
        "open_logistic_model",
        classifier,
        thin_out=not weigh_classes,
    )


def open_logistic_roc(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the logistic model's ROC curve and AUC per period, for choosing a notification threshold.

    Uses the model saved under the output root, and fits a new one only if none exists.
    """
    path = Outputs(spark, run).path(LOGISTIC_MODEL_FOLDER)
    if Scorer.is_saved(spark, path):
        scored = Scorer.load(spark, path).score(
            build_open_examples(current_tables(spark, data_dir, run), run), "open_score"
        )
    else:
        scored = open_logistic_model(spark, data_dir, run)
    return roc_curve(scored, "period_name", "open_score")


def open_neural_model(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    hidden_layers: Sequence[int] | None = None,
    iterations: int = 20,
) -> DataFrame:
    """Predict opens with a neural network, and report metrics per period.

    Defaults to one hidden layer of the same size as the input layer.
    """
    input_size = 2 * run.dimensions
    classifier = build_mlp_pipeline(
        [input_size, *(hidden_layers or [input_size]), 2], iterations, run.seed
    )
    return _fit_and_report(spark, data_dir, run, "open_neural_model", classifier)


def open_forest_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict opens with a random forest of three shallow trees, and report metrics per period."""
    classifier = RandomForestClassifier(
        numTrees=3, maxDepth=4, maxBins=32, impurity="gini", seed=run.seed
    )
    return _fit_and_report(spark, data_dir, run, "open_forest_model", classifier)


def live_open_scores(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    model_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Score the device-story pairs notified on ``day`` with a saved model, and overwrite that day's partition.

    ``day`` defaults to the run date, and the model to the one that ``open_logistic_model`` saved
    under the output root. No model is trained.
    """
    tables = current_tables(spark, data_dir, run)
    outputs = Outputs(spark, run)
    day = day or run.day
    scorer = Scorer.load(spark, model_dir or outputs.path(LOGISTIC_MODEL_FOLDER))
    lines = feeds.filter_feed_lines(tables.raw_lines, feeds.FLAT_FEED).filter(
        F.col("folder_date") == day
    )
    scores = score_new_pairs(
        live_notifications(lines).select(*DEVICE_STORY_KEYS).distinct(),
        stored_device_vectors(tables.device_store, run.dimensions),
        story_vectors(tables.article_vectors, run.dimensions),
        scorer,
    )
    scores = outputs.parquet(f"live_open_scores/folder_date={day}", scores)
    outputs.report(
        "unscored_pairs",
        scores.filter(F.col("open_score").isNull()).groupBy("score_status").count(),
    )
    return scores
