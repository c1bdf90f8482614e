"""Embedding generation for new stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.vectors import is_valid_vector
from newsdwell.operators.ordering import first_per_group
from newsdwell.operators.text_encoding import (
    MODEL_FILES,
    encode_from_examples,
    encode_with_model,
)
from newsdwell.plans.entities import eligible_articles, story_vectors
from newsdwell.plans.serving import StoryVectorStore, current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import shuffle_partitions
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

WINDOW_TOKENS = 64


def build_story_texts(articles: DataFrame) -> DataFrame:
    """Concatenate the title and body of each story's first eligible article into ``encode_text``."""
    texts = eligible_articles(articles).select(
        "story_id",
        "hash_id",
        F.concat_ws("", "title", F.lit("."), "content").alias("encode_text"),
        F.to_date("created_at").alias("publish_date"),
    )
    return first_per_group(texts, ["story_id"], ["hash_id"])


def encoding_backlog(
    articles: DataFrame, article_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Return the texts of stories without a valid vector, with a ``reason`` of ``absent`` or ``invalid``."""
    valid_counts = article_vectors.groupBy("story_id").agg(
        F.count_if(is_valid_vector("embedding", dimensions)).alias("valid_vectors")
    )
    reason = F.when(F.col("valid_vectors").isNull(), "absent").otherwise("invalid")
    pending = (
        build_story_texts(articles)
        .join(valid_counts, "story_id", "left")
        .filter(F.zeroifnull("valid_vectors") == 0)
    )
    return pending.select(
        "story_id", "hash_id", "encode_text", reason.alias("reason"), "publish_date"
    )


def story_encoding_backlog(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the eligible stories that have no valid embedding yet, with the text to encode."""
    tables = current_tables(spark, data_dir, run)
    return encoding_backlog(tables.articles, tables.article_vectors, run.dimensions)


def _backlog_texts(tables: Tables, run: Run) -> DataFrame:
    backlog = encoding_backlog(tables.articles, tables.article_vectors, run.dimensions)
    return backlog.select("story_id", F.col("encode_text").alias("text"))


def _read_model_files(tables: Tables, model_dir: str | None) -> DataFrame:
    if model_dir is None:
        return tables.text_encoder
    model_files = tables.spark.read.format("binaryFile").load(
        [f"{model_dir}/{name}" for name in MODEL_FILES]
    )
    return model_files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def story_text_encoding(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    model_dir: str | None = None,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Encode the backlog's full texts with a pretrained model, append the vectors to the store and return them.

    The model is loaded from ``model_dir`` if given, otherwise from the ``text_encoder`` table. It
    processes ``window_tokens`` tokens at a time.
    """
    tables = current_tables(spark, data_dir, run)
    store = StoryVectorStore(Outputs(spark, run))
    texts = materialize(_backlog_texts(tables, run))
    if texts.isEmpty():
        return store.read().drop("run_no").limit(0)
    repartitioned = texts.repartition(shuffle_partitions(spark), "story_id")
    encoded = encode_with_model(
        repartitioned,
        _read_model_files(tables, model_dir),
        run.dimensions,
        window_tokens,
    )
    return store.append_new(encoded.withColumn("embed_date", F.lit(run.day))).drop(
        "run_no"
    )


def imitated_story_vectors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Approximate the backlog's vectors from the words of encoded stories, as a fallback when no model is available.

    Fallback vectors are flagged and written to a separate folder, so they never block a model-generated vector.
    """
    tables = current_tables(spark, data_dir, run)
    encoded_stories = build_story_texts(tables.articles).join(
        story_vectors(tables.article_vectors, run.dimensions), "story_id"
    )
    examples = encoded_stories.select(F.col("encode_text").alias("text"), "embedding")
    fallback_vectors = encode_from_examples(
        _backlog_texts(tables, run), "story_id", examples, run.dimensions
    )
    return Outputs(spark, run).parquet("imitated_story_vectors", fallback_vectors)
