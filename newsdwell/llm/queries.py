"""Queries that run each operator with its production settings on the full tables of a corpus directory.

Large outputs are reported as digests so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.llm import bpe, katz
from newsdwell.llm.corpus import in_fold, read_table
from newsdwell.llm.decontamination import mark_contamination
from newsdwell.llm.jaccard_join import cluster_near_duplicates
from newsdwell.llm.quality import fit_quality, score_quality
from newsdwell.llm.suffix_dedup import remove_duplicate_substrings
from newsdwell.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

# Held-out folds, as (fold index, number of folds).
CLASSIFIER_FOLD = 0, 5
LANGUAGE_MODEL_FOLD = 2, 7


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~in_fold(*CLASSIFIER_FOLD))


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's ``packed_ids``, token count, and digests of the token ids and the decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = bpe.load_tokenizer(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoded = bpe.encode(documents.select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and both digests."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("packed_ids")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, and report per-document statistics."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Katz back-off model on six of seven folds, and score every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(*LANGUAGE_MODEL_FOLD)
    model = katz.fit(documents.filter(~held_out))
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    scored = katz.score(documents, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on four of five label folds, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_quality(documents, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        in_fold(*CLASSIFIER_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and near-duplicate count at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the benchmark items it matches."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain over the two labelled categories: spam, then toxicity."""
    documents = read_table(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir).withColumn("spam", 1 - F.col("quality"))
    return score_toxicity(
        documents, fit_toxicity(documents, labels, ["spam", "toxic"])
    ).select(
        "doc_id",
        in_fold(*CLASSIFIER_FOLD).alias("held_out"),
        "toxic_score",
        (F.col("toxic_score") >= MIN_TOXICITY).alias("toxic"),
        "spam_score",
    )
