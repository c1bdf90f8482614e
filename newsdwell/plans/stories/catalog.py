"""The stories eligible for modeling, and their age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.time import (
    midnight,
    strictly_between,
    to_epoch_ms,
    whole_hours_until,
)
from newsdwell.plans.entities import eligible_story_ids, with_story_id
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sources.tables import Tables


def story_ages(articles: DataFrame, run: Run) -> DataFrame:
    """Return each story's edition count, earliest creation time and hours since its latest edition."""
    return (
        with_story_id(articles)
        .groupBy("story_id")
        .agg(
            F.count("*").alias("editions"),
            to_epoch_ms(F.min("created_at")).alias("first_created_ms"),
            whole_hours_until(F.max("created_at"), run.time).alias("hr_since_publish"),
        )
    )


def eligible_stories(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the English home-market stories created since the start of the history period, with their age."""
    articles = Tables(spark, data_dir).articles
    in_window = articles.filter(
        strictly_between("created_at", midnight(run.history.first), run.time)
    )
    return story_ages(articles, run).join(
        eligible_story_ids(in_window), "story_id", "left_semi"
    )
