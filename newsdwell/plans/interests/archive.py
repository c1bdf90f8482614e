"""Cleaning and descriptive statistics for the archive of monthly interest scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.columns import sum_columns, flag
from newsdwell.functions.events import has_device
from newsdwell.operators.quantiles import exact_quantiles
from newsdwell.operators.reshape import unpivot
from newsdwell.plans.entities import with_master_columns
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

SCORES = ("mean_score", "product_score", "rms_score")
DEVICE_MONTH_KEYS = ("device_id", "score_month")

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
DEVICE_QUANTILES = {"q40": 0.4, "q70": 0.7, "q90": 0.9}
# The rank error of an approximate quantile over n values is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def deduplicate_archived_scores(category_scores: DataFrame) -> DataFrame:
    """Deduplicate scores by device, month and category, since the archive contains duplicate loads."""
    valid_scores = category_scores.filter(has_device() & F.col("category").isNotNull())
    return valid_scores.groupBy(*DEVICE_MONTH_KEYS, "category").agg(
        *(F.max(score).alias(score) for score in SCORES)
    )


def unpivot_scores(scores: DataFrame, *keys: str) -> DataFrame:
    return scores.select(
        *keys, unpivot("score_name", {score: {"value": score} for score in SCORES})
    )


def impute_with_device_means(scores: DataFrame) -> DataFrame:
    """Impute null scores with the mean across months for the same device and category."""
    window = Window.partitionBy("device_id", "category")
    imputed_columns = {
        score: F.coalesce(score, F.avg(score).over(window)) for score in SCORES
    }
    filled_count = sum_columns(
        flag(F.col(score).isNull() & imputed_columns[score].isNotNull())
        for score in SCORES
    )
    return scores.withColumns({**imputed_columns, "filled_count": filled_count})


def top_categories(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, places: int = 2
) -> DataFrame:
    """Return the top-ranked categories per device and month. Ties share a rank and are all kept."""
    scores = deduplicate_archived_scores(
        Tables(spark, data_dir).category_scores.dropna(subset=["mean_score"])
    )
    rank = F.rank().over(
        Window.partitionBy(*DEVICE_MONTH_KEYS).orderBy(F.desc("mean_score"))
    )
    ranked = scores.select(
        *DEVICE_MONTH_KEYS, "category", "mean_score", rank.alias("score_rank")
    )
    return ranked.filter(F.col("score_rank") <= places)


def imputed_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Prepare archived scores for modelling: impute nulls per device and encode the power user flag as 0 or 1."""
    tables = Tables(spark, data_dir)
    scores = with_master_columns(
        deduplicate_archived_scores(tables.category_scores),
        tables.devices,
        "power_user_flg",
    )
    is_power_user = flag(F.col("power_user_flg") == "power").alias("is_power")
    return impute_with_device_means(scores).select(
        *DEVICE_MONTH_KEYS, "category", *SCORES, "filled_count", is_power_user
    )


def interest_score_summary(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute summary statistics and exact quartiles of each score per category, for choosing thresholds."""
    keys = ["category", "score_name"]
    scores = materialize(
        deduplicate_archived_scores(Tables(spark, data_dir).category_scores).select(
            "category", *SCORES
        )
    )
    unpivoted_scores = unpivot_scores(scores, "category")
    summary_stats = unpivoted_scores.groupBy(*keys).agg(
        F.count("value").alias("value_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return summary_stats.join(
        exact_quantiles(unpivoted_scores, keys, "value", QUARTILES), keys, "left"
    ).select(
        *keys,
        "value_count",
        "null_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute the approximate 40th, 70th and 90th percentiles of each score per device."""
    probabilities = list(DEVICE_QUANTILES.values())
    device_stats = (
        deduplicate_archived_scores(Tables(spark, data_dir).category_scores)
        .groupBy("device_id")
        .agg(
            *(F.count(score).alias(f"{score}_count") for score in SCORES),
            *(
                F.percentile_approx(score, probabilities, QUANTILE_ACCURACY).alias(
                    score
                )
                for score in SCORES
            ),
        )
    )
    columns_by_score = {
        score: {
            "value_count": f"{score}_count",
            **{
                name: F.col(score)[index] for index, name in enumerate(DEVICE_QUANTILES)
            },
        }
        for score in SCORES
    }
    return device_stats.select(
        "device_id", unpivot("score_name", columns_by_score)
    ).filter(F.col("value_count") > 0)
