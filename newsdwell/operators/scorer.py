"""A fitted binary classifier that is saved by one run and loaded for scoring by later runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import flag
from newsdwell.operators.learning import checkpoint_training_data, with_prediction
from newsdwell.sources import files


@dataclass(frozen=True)
class Scorer:
    """Predicts the probability of label 1, or the constant ``only_label`` if trained on fewer than two classes."""

    model: Model | None
    only_label: float | None = None

    @classmethod
    def fit(cls, classifier: Estimator, df: DataFrame, keys: Sequence[str]) -> Scorer:
        """Fit on ``features``, ``label`` and an optional ``class_weight``. Empty input gives a constant score of 0."""
        num_neg, num_pos = df.select(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        if not (num_neg and num_pos):
            return cls(None, float(num_pos > 0))
        targets = {
            name: F.col(name)
            for name in ("label", "class_weight")
            if name in df.columns
        }
        train_df = checkpoint_training_data(
            df, keys, num_neg + num_pos, features=array_to_vector("features"), **targets
        )
        return cls(classifier.fit(train_df))

    def score(self, df: DataFrame, score_col: str) -> DataFrame:
        """Replace ``features`` with ``score_col`` and a ``prediction`` flag for scores above 0.5."""
        if self.model is None:
            scored = df.withColumn(score_col, F.lit(self.only_label))
        else:
            scored = with_prediction(
                df,
                self.model,
                "features",
                vector_to_array(F.col("probability"))[1].alias(score_col),
            )
        return scored.withColumn("prediction", flag(F.col(score_col) > 0.5)).drop(
            "features"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save a new version under ``path``.

        A version is visible only once fully written, so an interrupted run leaves the previous one active.
        """
        version_path = f"{path}/{len(_list_versions(spark, path)) + 1:06d}"
        if self.model is not None:
            PipelineModel([self.model]).write().overwrite().save(
                f"{version_path}/model"
            )
        metadata = spark.range(1, numPartitions=1).select(
            F.lit(self.only_label).cast("double").alias("only_label")
        )
        metadata.write.mode("overwrite").json(f"{version_path}/about")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(_list_versions(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scorer:
        """Load the latest version under ``path``. Raise ``FileNotFoundError`` if there is none."""
        versions = _list_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no model has been saved under {path}")
        (only_label,) = (
            spark.read.schema("only_label double").json(f"{versions[-1]}/about").first()
        )
        return (
            cls(PipelineModel.load(f"{versions[-1]}/model"))
            if only_label is None
            else cls(None, only_label)
        )


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        folder.removesuffix("/about")
        for folder in files.list_complete_folders(spark, f"{path}/*/about")
    ]
