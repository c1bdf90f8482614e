"""Notification weights from interest ranks, and what fans of one category give the others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES, is_core
from newsdwell.functions.columns import sum_where
from newsdwell.operators.reshape import unpivot
from newsdwell.plans.interests.archive import DEVICE_MONTH_KEYS
from newsdwell.plans.interests.ranks import TOP_RANK, monthly_ranks
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

# Weight per rank for devices with and without a strong interest. Unlisted ranks default to 0.
RANK_WEIGHTS_WITH_STRONG_INTEREST = {10: 0.5, 9: 0.3, 8: 0.1, 7: 0.05, 6: 0.05}
RANK_WEIGHTS_WITHOUT_STRONG_INTEREST = {
    6: 0.5,
    5: 0.15,
    4: 0.15,
    3: 0.1,
    2: 0.05,
    1: 0.05,
}
STRONG_RANK = 7

NO_ANCHOR = "not_interested"
_FLOAT_TOLERANCE = 1e-12


def _rank_weight(weights_by_rank: Mapping[int, float]) -> Column:
    return F.lit([weights_by_rank.get(rank, 0.0) for rank in range(TOP_RANK + 1)])[
        F.col("interest_rank")
    ]


def compute_interest_weights(
    ranks: DataFrame, strong_rank: int = STRONG_RANK
) -> DataFrame:
    """Compute core category weights that sum to 1 per device and month.

    Tied categories split their rank's weight, and any remainder is distributed evenly across categories.
    """
    window = Window.partitionBy(*DEVICE_MONTH_KEYS).orderBy("interest_rank")
    full_window = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_rank_window = window.rangeBetween(Window.currentRow, Window.currentRow)

    has_strong_interest = F.max("interest_rank").over(full_window) >= strong_rank
    rank_weight = F.when(
        has_strong_interest, _rank_weight(RANK_WEIGHTS_WITH_STRONG_INTEREST)
    ).otherwise(_rank_weight(RANK_WEIGHTS_WITHOUT_STRONG_INTEREST))
    base_weights = ranks.filter(is_core()).select(
        *DEVICE_MONTH_KEYS,
        "category",
        "interest_rank",
        (rank_weight / F.count("*").over(same_rank_window)).alias("base_weight"),
    )
    remainder_share = (1 - F.sum("base_weight").over(full_window)) / F.count("*").over(
        full_window
    )
    weight = F.col("base_weight") + remainder_share
    return base_weights.withColumn(
        "weight", F.when(F.abs(weight) > _FLOAT_TOLERANCE, weight).otherwise(0.0)
    )


def affinity_by_anchor(weights: DataFrame) -> DataFrame:
    """Compute the device count and mean category weights per month and top-ranked ("anchor") category."""
    category = F.col("category")
    device_weights = weights.groupBy(*DEVICE_MONTH_KEYS).agg(
        F.collect_list(F.when(F.col("interest_rank") == TOP_RANK, category)).alias(
            "anchors"
        ),
        *(
            F.zeroifnull(sum_where(category == name, "weight")).alias(name)
            for name in CORE_CATEGORIES
        ),
    )
    exploded = device_weights.withColumn("anchor", F.explode_outer("anchors")).fillna(
        NO_ANCHOR, ["anchor"]
    )
    return exploded.groupBy("score_month", "anchor").agg(
        F.count("*").alias("anchor_devices"),
        *(F.avg(name).alias(name) for name in CORE_CATEGORIES),
    )


def interest_weights(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    strong_rank: int = STRONG_RANK,
) -> DataFrame:
    """Convert each device's monthly ranks to notification weights and write them to Parquet."""
    weights = compute_interest_weights(
        monthly_ranks(Tables(spark, data_dir).category_scores), strong_rank
    )
    return Outputs(spark, run).parquet("interest_weights", weights)


def category_affinity_matrix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write one CSV matrix per month of mean category weights, grouped by devices' top-ranked categories."""
    weights = compute_interest_weights(
        monthly_ranks(Tables(spark, data_dir).category_scores)
    )
    matrix = materialize(affinity_by_anchor(weights))
    Outputs(spark, run).matrices(
        "category_affinity", matrix, one_per="score_month", row_label="anchor"
    )
    unpivot_cols = {
        name: {"anchor_devices": "anchor_devices", "mean_weight": name}
        for name in CORE_CATEGORIES
    }
    return matrix.select("score_month", "anchor", unpivot("category", unpivot_cols))
