"""Monthly interest ranks on a scale of 1 to 10."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES, is_core
from newsdwell.functions.columns import sum_columns, flag
from newsdwell.operators.reshape import unpivot, spread
from newsdwell.plans.interests.archive import (
    DEVICE_MONTH_KEYS,
    SCORES,
    deduplicate_archived_scores,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

TOP_RANK = 10
# Ranks that mark a category as a favorite or as disliked; 0 means never seen.
RANKS_BY_KIND = {"favorite": (9, 10), "dislike": (0, 1, 2)}


def rank_interests(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Bucket each group's categories into deciles by each score, then by the sum of those deciles.

    Expects one row per group and category. Ties are broken by category name, and rows with a
    missing score are dropped.
    """

    def decile(order_col: str) -> Column:
        return F.ntile(TOP_RANK).over(
            Window.partitionBy(*group_cols).orderBy(order_col, "category")
        )

    deciles = {score.replace("_score", "_tile"): decile(score) for score in SCORES}
    return (
        scores.dropna(subset=SCORES)
        .withColumns(deciles)
        .select(
            *group_cols, "category", *deciles, sum_columns(deciles).alias("tile_sum")
        )
        .withColumn("interest_rank", decile("tile_sum"))
    )


def monthly_ranks(category_scores: DataFrame) -> DataFrame:
    return rank_interests(
        deduplicate_archived_scores(category_scores), DEVICE_MONTH_KEYS
    )


def pivot_ranks(ranks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ranks into one column per core category, filling missing ranks with 0."""
    return spread(
        ranks.filter(is_core()), keys, "category", CORE_CATEGORIES, "interest_rank"
    )


def build_monthly_panel(category_scores: DataFrame) -> DataFrame:
    """Return pivoted ranks per device and month, dated the first day of the following month."""
    matrix = pivot_ranks(monthly_ranks(category_scores), DEVICE_MONTH_KEYS)
    grouping_date = F.date_add(F.last_day("score_month"), 1).alias("grouping_date")
    return matrix.select("device_id", grouping_date, *CORE_CATEGORIES)


def count_favorites(panel: DataFrame) -> DataFrame:
    """Compute monthly histograms of the number of favorite and disliked categories per device."""
    counts = {
        kind: {
            "category_count": sum_columns(
                flag(F.col(category).isin(*ranks)) for category in CORE_CATEGORIES
            )
        }
        for kind, ranks in RANKS_BY_KIND.items()
    }
    histogram = (
        panel.select("grouping_date", unpivot("count_kind", counts))
        .groupBy("grouping_date", "count_kind", "category_count")
        .agg(F.count("*").alias("device_count"))
    )
    window = Window.partitionBy("grouping_date", "count_kind")
    return histogram.withColumns(
        {
            "device_share": F.col("device_count") / F.sum("device_count").over(window),
            "is_mode": F.row_number().over(
                window.orderBy(F.desc("device_count"), "category_count")
            )
            == 1,
        }
    )


def interest_ranks(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank each device's categories from 1 to 10 in every archived month."""
    return monthly_ranks(Tables(spark, data_dir).category_scores)


def monthly_interest_matrix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Publish all monthly ranks as one table with a column per core category."""
    panel = build_monthly_panel(Tables(spark, data_dir).category_scores)
    return Outputs(spark, run).table("monthly_interest_matrix", panel)


def device_category_flags(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """One-hot encode the ranked core categories for each device and month."""
    # Every category with no missing scores gets a rank, so there is no need to compute the ranks.
    ranked = (
        deduplicate_archived_scores(Tables(spark, data_dir).category_scores)
        .filter(is_core())
        .dropna(subset=SCORES)
    )
    return spread(
        ranked.withColumn("present", F.lit(1)),
        DEVICE_MONTH_KEYS,
        "category",
        CORE_CATEGORIES,
        "present",
    )


def favorite_count_histogram(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the monthly distribution of favorite and disliked category counts per device."""
    return count_favorites(build_monthly_panel(Tables(spark, data_dir).category_scores))


def interest_rank_lists(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each device's latest categories and ranks as parallel arrays, sorted by descending rank.

    ``favorites`` concatenates the top-ranked categories with ``_`` and serves as a device grouping key.
    """
    latest_scores = Tables(spark, data_dir).category_scores.filter(
        F.col("score_month") == run.score_month
    )
    rank = F.col("interest_rank")
    entries = F.sort_array(F.collect_list(F.struct(-rank, "category", rank)))
    favorites = F.filter(entries, lambda entry: entry.interest_rank == TOP_RANK)
    grouped_ranks = monthly_ranks(latest_scores).groupBy(*DEVICE_MONTH_KEYS)
    return grouped_ranks.agg(
        entries.category.alias("categories"),
        entries.interest_rank.alias("ranks"),
        F.array_join(favorites.category, "_").alias("favorites"),
    )
