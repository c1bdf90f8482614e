"""A word-level Katz back-off language model with distributed training and scoring.

    P(w | h) = discounted count(h w) / count(h)        if h w was seen,
               backoff(h) * P(w | h without its first word)   otherwise.

Small counts use Good-Turing discounting. ``backoff(h)`` redistributes exactly the discounted mass to the
words not seen after ``h``, and the discounted unigram mass goes to the unknown word. A history
with no discounted mass gets a pseudocount of one (``spare``), so no probability is zero.

The model is stored as one partitioned table per order. See ``ngram_tables`` for tokenization and lookups.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.llm.blocks import BLOCK_BYTES, Block, Blocks
from newsdwell.llm.corpus import stored
from newsdwell.llm.ngram_tables import (
    count_ngrams,
    id_columns,
    look_up_ngrams,
    iter_lookup_results,
    tokenize,
)
from newsdwell.llm.parcels import Records
from newsdwell.operators.skew import skew_join

_RESULT_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class ModelSummary(NamedTuple):
    """Global model statistics. ``discounts[n - 1][r]`` is the discount factor for count ``r`` at order ``n``."""

    tokens: int
    words: int
    freed: float
    discounts: list[list[float]]
    shards: int


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``tables[n - 1]`` holds the n-grams as word ids ``w1`` to ``wn`` with their ``count``.

    All tables except the last also have ``spare`` and ``log_backoff``. The unigram table stores each
    ``word`` as bytes, with the empty word representing the end token.
    """

    tables: list[DataFrame]
    summary: ModelSummary

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        for order, table in enumerate(self.tables, 1):
            table.write.parquet(f"{path}/order={order}")
        schema = "tokens long, words long, freed double, discounts array<array<double>>, shards long"
        self.tables[0].sparkSession.createDataFrame(
            [tuple(self.summary)], schema
        ).write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = ModelSummary(*spark.read.parquet(f"{path}/summary").first())
        return cls(
            [
                spark.read.parquet(f"{path}/order={n + 1}")
                for n in range(len(summary.discounts))
            ],
            summary,
        )


def fit(
    documents: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES // 2,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order``, discounting counts up to ``max_discounted``.

    Null texts are treated as empty, and duplicate rows are counted each time. A model fitted on an
    empty corpus assigns probability 1 to the unknown word.
    """
    if order < 2:
        raise ValueError("a back-off model needs order 2 or more")
    tables, shards = count_ngrams(documents, order, block_bytes)
    summary = _summarise(tables, max_discounted, shards)
    history_tables = []
    for n in range(1, order):
        history_tables.append(stored(_with_backoff(n, tables, history_tables, summary)))
    return KatzModel([*history_tables, tables[-1]], summary)


def score(
    documents: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES // 2
) -> DataFrame:
    """Replace ``text`` with its log10 probability ``score``, ``n_tokens`` and the in-vocabulary count ``n_known``.

    ``base_score`` is a unigram baseline with add-one smoothing. A null or empty text is a single end token,
    and long texts are not truncated. Each input row produces one output row, regardless of its ``doc_id``.
    """
    blocks = Blocks(documents, block_bytes)
    summary = model.summary._replace(shards=max(blocks.count, model.summary.shards))
    return blocks.finish(
        partial(_score_block, summary),
        _RESULT_SCHEMA,
        *look_up_ngrams(blocks, model.tables, summary.shards),
    )


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute the Katz discount factor for each count up to ``max_discounted + 1`` from the n-gram count of counts.

    The last factor is 1 and applies to all larger counts. Factors outside (0, 1] also fall back to 1.
    """
    factors = [1.0] * (max_discounted + 2)
    singletons = count_of_counts.get(1, 0)
    cutoff_mass = (max_discounted + 1) * count_of_counts.get(max_discounted + 1, 0)
    for count in range(1, max_discounted + 1):
        if singletons > cutoff_mass and count in count_of_counts:
            good_turing_ratio = (
                (count + 1)
                * count_of_counts.get(count + 1, 0)
                / (count * count_of_counts[count])
            )
            factor = (good_turing_ratio - cutoff_mass / singletons) / (
                1 - cutoff_mass / singletons
            )
            factors[count] = factor if 0 < factor <= 1 else 1.0
    return factors


def _summarise(
    tables: list[DataFrame], max_discounted: int, shards: int
) -> ModelSummary:
    counts = reduce(
        DataFrame.union,
        (table.select(F.lit(n).alias("n"), "count") for n, table in enumerate(tables)),
    )
    histogram = counts.groupBy("n", F.least("count", F.lit(max_discounted + 2))).agg(
        F.count("*"), F.sum("count")
    )
    count_of_counts = [{} for _ in tables]
    num_tokens = 0
    for n, count, num_ngrams, total in zip(*histogram.toArrow().to_pydict().values()):
        count_of_counts[n][count] = num_ngrams
        num_tokens += total if n == 0 else 0
    discounts = [
        good_turing_discounts(order_counts, max_discounted)
        for order_counts in count_of_counts
    ]
    discounted_mass = sum(
        (1 - factor) * count * count_of_counts[0].get(count, 0)
        for count, factor in enumerate(discounts[0])
    )
    return ModelSummary(
        num_tokens, sum(count_of_counts[0].values()), discounted_mass, discounts, shards
    )


def _discounted_mass(count: Column, factors: list[float]) -> Column:
    return count * F.get(
        F.lit([1 - factor for factor in factors]),
        F.least(count, F.lit(len(factors) - 1)).cast("int"),
    )


def _with_backoff(
    n: int,
    tables: list[DataFrame],
    lower_order_tables: list[DataFrame],
    summary: ModelSummary,
) -> DataFrame:
    """Return the table of order ``n`` with each n-gram's back-off weight for use as a history."""
    history_cols = id_columns(n)
    ngram_cols = id_columns(n + 1)

    def shift_id_columns(
        table: DataFrame, id_cols: list[str], value: Column
    ) -> DataFrame:
        return table.select(
            *(
                F.col(name).alias(shifted_name)
                for name, shifted_name in zip(id_cols, ngram_cols[1:])
            ),
            value,
        )

    suffix_counts = shift_id_columns(
        tables[n - 1], history_cols, F.col("count").alias("lower")
    )
    masses = (
        skew_join(tables[n], suffix_counts, ngram_cols[1:])
        .groupBy(*history_cols)
        .agg(
            F.sum(_discounted_mass(F.col("count"), summary.discounts[n])).alias(
                "freed"
            ),
            F.sum("lower").alias("lower_seen"),
            F.sum(_discounted_mass(F.col("lower"), summary.discounts[n - 1])).alias(
                "lower_freed"
            ),
        )
    )
    if n == 1:
        masses = masses.withColumn(
            "lower_total", F.lit(summary.tokens + (summary.freed == 0))
        )
    else:
        totals = shift_id_columns(
            lower_order_tables[-1],
            history_cols[:-1],
            (F.col("count") + F.col("spare")).alias("lower_total"),
        )
        masses = skew_join(masses, totals, history_cols[1:])

    pseudocount = (F.col("freed") == 0).cast("tinyint")
    leftover_mass = (F.col("freed") + pseudocount) / (F.col("count") + pseudocount)
    lower_leftover_mass = (
        F.col("lower_total") - F.col("lower_seen") + F.col("lower_freed")
    ) / F.col("lower_total")
    with_masses = tables[n - 1].join(masses, history_cols, "left")
    backoff_cols = pseudocount.alias("spare"), F.log10(
        leftover_mass / lower_leftover_mass
    ).alias("log_backoff")
    return with_masses.select(*tables[n - 1].columns, *backoff_cols).fillna(
        0, ["spare", "log_backoff"]
    )


def _score_block(summary: ModelSummary, block: Block, inbox: pa.Table) -> Records:
    def apply_discount(n: int, counts: np.ndarray) -> np.ndarray:
        return counts * np.take(summary.discounts[n - 1], counts, mode="clip")

    tokens = tokenize(block.texts)
    lookup_results = iter_lookup_results(
        tokens, len(summary.discounts), summary.shards, inbox
    )
    unigrams, _, _ = next(lookup_results)
    mass = np.where(
        unigrams["count"] > 0, apply_discount(1, unigrams["count"]), summary.freed or 1
    )
    scores = np.log10(mass / (summary.tokens + (summary.freed == 0)))[tokens.numbers]

    # Vectorize the back-off recursion over all tokens, from the shortest history to the longest.
    histories = unigrams
    history_idx_by_token = tokens.numbers
    for n, (ngrams, end_positions, ngram_indices) in enumerate(lookup_results, 2):
        counts, history_indices = (
            ngrams["count"][ngram_indices],
            history_idx_by_token[end_positions - 1],
        )
        scores[end_positions] += histories["log_backoff"][history_indices]
        is_seen = counts > 0
        totals = histories["count"] + histories["spare"]
        scores[end_positions[is_seen]] = np.log10(
            apply_discount(n, counts[is_seen]) / totals[history_indices[is_seen]]
        )
        histories = ngrams
        history_idx_by_token = np.zeros_like(tokens.numbers)
        history_idx_by_token[end_positions] = ngram_indices

    baseline_scores = np.log10(
        (unigrams["count"] + 1) / (summary.tokens + summary.words + 1)
    )
    doc_starts = tokens.offsets[:-1]
    return {
        "n_tokens": np.diff(tokens.offsets),
        "n_known": np.add.reduceat(
            (unigrams["count"] > 0)[tokens.numbers], doc_starts, dtype=np.int64
        ),
        "base_score": np.add.reduceat(baseline_scores[tokens.numbers], doc_starts),
        "score": np.add.reduceat(scores, doc_starts),
    }
