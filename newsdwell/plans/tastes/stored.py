"""Jobs that read and update the device vectors in the serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import truncated_div
from newsdwell.functions.events import is_english_row
from newsdwell.functions.vectors import dot, is_valid_vector, norm
from newsdwell.operators.ordering import number_all_rows
from newsdwell.operators.projection import principal_axes
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    english_story_events,
    aggregate_views_to_reads,
    stored_device_vectors,
    story_vectors,
    with_device_and_story_vectors,
)
from newsdwell.plans.serving import current_tables, get_or_create_device_store
from newsdwell.plans.tastes.rarity import notification_vectors
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs


def assign_shards(df: DataFrame, sort_key: str, num_shards: int) -> DataFrame:
    """Add ``shard_no``, splitting the rows into contiguous key ranges whose sizes differ by at most one."""
    shard = truncated_div((F.col("row_no") - 1) * num_shards, F.col("group_size"))
    return number_all_rows(df, [sort_key]).select(
        *df.columns, shard.cast("int").alias("shard_no")
    )


def score_affinity(
    reads: DataFrame, device_vectors: DataFrame, vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute the dot product and cosine similarity of each read's device and story vectors.

    Norms are computed once per vector, not per read.
    """
    l2_norm = norm("embedding")
    paired = with_device_and_story_vectors(
        reads,
        device_vectors.withColumn("device_length", l2_norm),
        vectors.withColumn("story_length", l2_norm),
    ).withColumn("dot_product", dot("device_embedding", "story_embedding", dimensions))
    cosine = F.try_divide("dot_product", F.col("device_length") * F.col("story_length"))
    return paired.select(
        *DEVICE_STORY_KEYS, "dot_product", cosine.alias("cosine"), "seconds"
    )


def device_vector_upsert(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert new notification vectors into the serving store and return each device with its ``change_kind``."""
    tables = current_tables(spark, data_dir, run)
    store, new_vectors = run_concurrently(
        spark,
        lambda: get_or_create_device_store(tables, Outputs(spark, run)),
        lambda: notification_vectors(tables, run),
    )
    existing_devices = store.read().select(
        "device_id", F.lit("updated").alias("change_kind")
    )
    upserted_ids = store.upsert(new_vectors.select("device_id", "embedding")).select(
        "device_id"
    )
    changes = upserted_ids.join(existing_devices, "device_id", "left").fillna(
        "inserted", ["change_kind"]
    )
    valid_embedding = F.when(
        is_valid_vector("embedding", run.dimensions), F.col("embedding")
    )
    return (
        store.read()
        .join(changes, "device_id", "left")
        .fillna("kept", ["change_kind"])
        .select(
            "device_id",
            "change_kind",
            valid_embedding.alias("embedding"),
            "cluster_id",
            "created_ms",
        )
    )


def device_vector_shards(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, shards: int = 20
) -> DataFrame:
    """Write the vectors of devices active in the training period, partitioned into evenly sized shards."""
    tables = current_tables(spark, data_dir, run)
    active_ids = (
        tables.front_events.filter(run.train.holds() & is_english_row())
        .select("device_id")
        .distinct()
    )
    vectors = stored_device_vectors(tables.device_store, run.dimensions).join(
        active_ids, "device_id", "left_semi"
    )
    sharded = assign_shards(vectors, "device_id", shards).select(
        "device_id", "shard_no", "embedding"
    )
    return Outputs(spark, run).parquet("device_vector_shards", sharded, ["shard_no"])


def device_vector_components(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, components: int = 10
) -> DataFrame:
    """Reduce the stored device vectors to their leading principal components."""
    vectors = stored_device_vectors(
        current_tables(spark, data_dir, run).device_store, run.dimensions
    )
    axes = principal_axes(vectors, run.dimensions, components)
    return vectors.select("device_id", axes.components().alias("components"))


def device_story_affinity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the vector similarity and dwell time for every story that a device viewed."""
    tables = current_tables(spark, data_dir, run)
    return score_affinity(
        aggregate_views_to_reads(english_story_events(tables.front_events)),
        stored_device_vectors(tables.device_store, run.dimensions),
        story_vectors(tables.article_vectors, run.dimensions),
        run.dimensions,
    )
