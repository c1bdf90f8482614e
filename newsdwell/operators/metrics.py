"""Model evaluation metrics. Each uses a single aggregation; ratios with a zero denominator are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdwell.operators.reshape import unpivot


def _precision_recall_f1() -> dict[str, Column]:
    tp = F.col("true_pos")
    fp = F.col("false_pos")
    fn = F.col("false_neg")
    return {
        "precision_value": F.try_divide(tp, tp + fp),
        "recall_value": F.try_divide(tp, tp + fn),
        "f1_value": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }


def binary_metrics(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of ``prediction`` vs. ``label`` (0 or 1)."""
    predicted_pos = F.col("prediction") == 1
    actual_pos = F.col("label") == 1
    confusion_matrix = df.groupBy(group_col).agg(
        F.count_if(predicted_pos & actual_pos).alias("true_pos"),
        F.count_if(predicted_pos & ~actual_pos).alias("false_pos"),
        F.count_if(~predicted_pos & actual_pos).alias("false_neg"),
        F.count_if(~predicted_pos & ~actual_pos).alias("true_neg"),
        (F.count_if(predicted_pos == actual_pos) / F.count("*")).alias("accuracy"),
    )
    return confusion_matrix.withColumns(_precision_recall_f1())


def roc_curve(
    df: DataFrame, group_col: str, score_col: str, steps: int = 1_000
) -> DataFrame:
    """Compute the true and false positive rates at each ``threshold`` and the area under the curve.

    Scores from 0 to 1 are counted in bins of width ``1 / steps``, so only the bin counts are sorted.
    The lower bound of each non-empty bin is an inclusive threshold.
    """
    counts = df.groupBy(
        group_col, (F.floor(F.col(score_col) * steps) / steps).alias("threshold")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    group_window = Window.partitionBy(group_col)
    cumulative_window = group_window.orderBy(F.desc("threshold"))

    def rate(count: Column, total_col: str) -> Column:
        return F.try_divide(count, F.sum(total_col).over(group_window))

    true_pos = F.sum("positives").over(cumulative_window)
    trapezoid_area = rate(F.col("negatives"), "negatives") * rate(
        true_pos - F.col("positives") / 2, "positives"
    )
    points = counts.select(
        group_col,
        "threshold",
        rate(true_pos, "positives").alias("true_pos_rate"),
        rate(F.sum("negatives").over(cumulative_window), "negatives").alias(
            "false_pos_rate"
        ),
        trapezoid_area.alias("area"),
    )
    return points.withColumn("area", F.sum("area").over(group_window))


def accuracy(
    df: DataFrame, group_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    num_correct = F.count_if(F.col(label_col) == F.col(prediction_col))
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"), (num_correct / F.count("*")).alias("accuracy")
    )


def per_class_metrics(
    df: DataFrame, group_col: str, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute one-vs-rest precision, recall and F1 for each class."""
    exploded = df.withColumn(
        "class_name", F.explode(F.array_distinct(F.array(label_col, prediction_col)))
    )
    predicted_pos, actual_pos = (
        F.col(name).eqNullSafe(F.col("class_name"))
        for name in (prediction_col, label_col)
    )
    counts = (
        exploded.dropna(subset=["class_name"])
        .groupBy(group_col, "class_name")
        .agg(
            F.count_if(predicted_pos & actual_pos).alias("true_pos"),
            F.count_if(predicted_pos & ~actual_pos).alias("false_pos"),
            F.count_if(~predicted_pos & actual_pos).alias("false_neg"),
        )
    )
    return counts.withColumns(_precision_recall_f1())


def regression_metrics(
    df: DataFrame, group_col: str, label_col: str, prediction_cols: Sequence[str]
) -> DataFrame:
    """Compute RMSE and R squared for each prediction column."""
    long_df = df.select(
        group_col,
        label_col,
        unpivot("model", {name: {"predicted": name} for name in prediction_cols}),
    )
    mse = F.avg((F.col("predicted") - F.col(label_col)) ** 2)
    return long_df.groupBy("model", group_col).agg(
        F.count("*").alias("row_count"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop(label_col))).alias("r_squared"),
    )
