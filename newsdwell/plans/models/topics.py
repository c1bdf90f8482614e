"""Predict an article's category from its text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.categories import canonical_category
from newsdwell.functions.draws import uniform_draw
from newsdwell.functions.text import words
from newsdwell.operators.learning import MAX_CLASSES, ClassLabels
from newsdwell.plans.entities import eligible_articles
from newsdwell.plans.models.examples import report_classification_metrics
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

TRAIN_FRACTION = 0.8
NUM_HASH_FEATURES = 2**16


def build_labelled_texts(articles: DataFrame, seed: int) -> DataFrame:
    """Tokenize eligible articles and label each with its first category.

    All editions of a story are assigned to the same split.
    """
    first_category = F.get(F.filter("categories", lambda entry: F.trim(entry) != ""), 0)
    is_train = uniform_draw("topics", seed, "story_id") < TRAIN_FRACTION
    texts = eligible_articles(articles).select(
        "hash_id",
        F.when(is_train, "train").otherwise("test").alias("split_name"),
        canonical_category(F.trim(first_category)).alias("category"),
        words(F.concat_ws(" ", "title", "content")).alias("words"),
    )
    return texts.dropna(subset=["category"])


def predict_categories(
    texts: DataFrame, train_df: DataFrame, max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Fit naive Bayes on the term frequencies of ``train_df`` and add ``predicted_category`` to the texts."""
    classes = ClassLabels.of(train_df, "category", max_classes)
    if len(classes.names) < 2:
        return texts.withColumn("predicted_category", classes.name_of(F.lit(0)))
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    model = Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.1)]).fit(
        train_df.withColumn("label", classes.label())
    )
    predicted_category = classes.name_of(F.col("prediction")).alias(
        "predicted_category"
    )
    return model.transform(texts).select(*texts.columns, predicted_category)


def article_category_classifier(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each eligible article's main category from its full text, holding out 20% of stories for testing."""
    texts = build_labelled_texts(Tables(spark, data_dir).articles, run.seed)
    train_df = texts.filter(F.col("split_name") == "train")
    predictions = materialize(
        predict_categories(texts, train_df, max_classes).drop("words")
    )
    report_classification_metrics(
        Outputs(spark, run),
        "article_category",
        predictions,
        "category",
        "predicted_category",
    )
    return predictions
