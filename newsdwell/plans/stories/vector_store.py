"""Validation, incremental loading and dimensionality reduction of stored story embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdwell.functions.vectors import is_valid_vector
from newsdwell.operators.projection import principal_axes
from newsdwell.plans.entities import (
    latest_story_vectors_with_date,
    eligible_story_ids,
    story_vectors,
)
from newsdwell.plans.serving import StoryVectorStore, current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs, sort_for_partitioned_write
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.csv import read_wide_vectors, to_wide_vectors
from newsdwell.sources.tables import Tables


def validate_vectors(article_vectors: DataFrame, dimensions: int) -> DataFrame:
    """Deduplicate to one row per story and day, adding ``copies``, a validation ``verdict`` and ``is_current``."""
    validation_status = (
        F.when(F.col("embedding").isNull(), "missing")
        .when(F.size("embedding") != dimensions, "wrong_length")
        .when(is_valid_vector("embedding", dimensions), "valid")
        .otherwise("bad_element")
    )
    valid_date = F.when(F.col("verdict") == "valid", F.col("embed_date"))
    is_current = F.col("embed_date").eqNullSafe(
        F.max(valid_date).over(Window.partitionBy("story_id"))
    )
    return (
        article_vectors.groupBy("story_id", "embed_date")
        .agg(F.count("*").alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("verdict", validation_status)
        .withColumn("is_current", is_current)
    )


def vector_store_load(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate the stored embeddings, round-trip the valid ones through wide CSV and quarantine the rest."""
    outputs = Outputs(spark, run)
    validated = materialize(
        validate_vectors(Tables(spark, data_dir).article_vectors, run.dimensions)
    )
    is_valid = F.col("verdict") == "valid"
    valid_vectors = validated.filter(is_valid).select(
        "story_id", "embed_date", "embedding"
    )
    wide_vectors = to_wide_vectors(
        sort_for_partitioned_write(valid_vectors, "embed_date", "story_id"),
        run.dimensions,
    )
    run_concurrently(
        spark,
        lambda: outputs.csv("story_vectors_wide", wide_vectors, ["embed_date"]),
        lambda: outputs.write_parquet(
            "story_vectors_rejected", validated.filter(~is_valid)
        ),
    )
    csv_path = outputs.path("story_vectors_wide")
    reloaded = read_wide_vectors(
        spark, csv_path, "story_id", run.dimensions, "embed_date date"
    )
    return validated.drop("embedding").join(
        reloaded, ["story_id", "embed_date"], "left"
    )


def vector_store_append(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Append vectors for eligible stories missing from the store and return the store's contents.

    Runs one append per cutoff date, using the vectors embedded before that date. Defaults to a
    single append that considers all vectors.
    """
    tables = Tables(spark, data_dir)
    store = StoryVectorStore(Outputs(spark, run))
    eligible_ids = eligible_story_ids(tables.articles)
    for cutoff in cutoffs or [date.max]:
        candidates = tables.article_vectors.filter(F.col("embed_date") < cutoff)
        store.append_new(
            latest_story_vectors_with_date(candidates, run.dimensions).join(
                eligible_ids, "story_id", "left_semi"
            )
        )
    return store.read().select("story_id", "run_no", "embed_date", "embedding")


def whitened_story_vectors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, directions: int = 16
) -> DataFrame:
    """Whiten story vectors and keep the top principal components to make cosine similarity more discriminative."""
    vectors = materialize(
        story_vectors(
            current_tables(spark, data_dir, run).article_vectors, run.dimensions
        )
    )
    axes = principal_axes(vectors, run.dimensions, directions)
    whitened = materialize(vectors.withColumn("embedding", axes.whitened()))
    Outputs(spark, run).csv(
        "whitened_story_vectors", to_wide_vectors(whitened, directions)
    )
    return whitened
