"""Corpus preprocessing: quality filtering, near-duplicate and substring deduplication, decontamination, tokenisation.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve the columns of ``docs``, including extra ones. Null text is
treated as an empty string, long text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.llm.corpus import read_table, stored
from newsdwell.llm.decontamination import mark_contamination
from newsdwell.llm.jaccard_join import drop_near_duplicates
from newsdwell.llm.quality import fit_quality, score_quality
from newsdwell.llm.queries import MIN_QUALITY, encode_and_decode, training_labels
from newsdwell.llm.suffix_dedup import remove_duplicate_substrings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Each row is scored on its text alone, regardless of id."""
    model = fit_quality(docs, training_labels(spark, sf_dir))
    return _unpack_row(
        score_quality(_pack_row(docs), model).filter(F.col("score") >= MIN_QUALITY)
    )


def keep_first_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Identical rows are deduplicated; null-id rows are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove characters covered by 50-byte substrings seen in an earlier document, and drop fully removed documents.

    ``n_chars`` is recomputed. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    deduplicated_df = remove_duplicate_substrings(
        _pack_row(docs), whole_characters=True
    )
    remaining_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    text = F.col("kept").cast("string")
    return _unpack_row(
        remaining_df.withColumn("text", text), n_chars=F.length(text).cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a window of benchmark text. Each row is checked on its text alone, regardless of id."""
    flagged_df = mark_contamination(
        _pack_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_row(flagged_df.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row with its id, packed token ids, and digests of the token ids and decoded text."""
    return encode_and_decode(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_first_of_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialised as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_row(packed_df: DataFrame, **overrides: Column) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")
