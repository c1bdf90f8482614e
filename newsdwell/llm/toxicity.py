"""Multi-label toxicity classification with a chain of linear models over hashed words and word stems.

There is no built-in word list. Spark computes the document frequency of every word and stem in the
labelled sample, and those most strongly associated with a category become the features (markers).
Stems cover inflected forms not seen in training. Feature values are length-normalised term
frequencies, so document length alone does not raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.llm import arrays
from newsdwell.llm.chains import SparseRows, fit_chain, predict_chain
from newsdwell.llm.corpus import (
    sample_labelled_documents,
    stored,
    sanitized_text,
    with_struct_fields,
)
from newsdwell.llm.texts import (
    ALPHANUMERIC,
    LEADING_BYTE_MASKS,
    Words,
    uint64_windows,
    map_text_chunks,
    text_chunk_slices,
)
from newsdwell.operators.bounded import collect_bounded

_SLOT_BITS = 22
_STEM_BYTES = range(3, 9)
# Minimum log-likelihood ratio for a term's association with a category to count as significant.
_MIN_EVIDENCE = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted chain: ``categories`` in chain order, the hash slots used as features, and each classifier's weights."""

    categories: list[str]
    markers: np.ndarray
    links: list[np.ndarray]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 30_000,
    markers_per_category: int = 512,
    num_folds: int = 5,
    l2: float = 0.05,
) -> ToxicityModel:
    """Train a chain for the binary label columns ``categories``, in order, on at most ``max_examples`` documents.

    Features are collected to the driver; the texts are not. Identical texts are assigned to the same
    fold. Label rows containing a null are ignored and duplicate ids count once. With no training
    examples, every score is 0.5.
    """
    categories = list(categories)
    sample = stored(
        sample_labelled_documents(documents, labels, categories, max_examples)
    )
    markers = _find_markers(sample, len(categories), markers_per_category)

    def build_sparse_entries(texts: pa.Array) -> pa.Array:
        matrix = _extract_features(markers, texts)
        return arrays.group_into_lists(
            matrix.rows,
            arrays.struct_array(column=matrix.columns, value=matrix.values),
            len(texts),
        )

    features_df = sample.select(
        "doc_id",
        "labels",
        F.pmod(F.xxhash64("text"), F.lit(num_folds)).alias("fold"),
        map_text_chunks(
            build_sparse_entries,
            "array<struct<column: int, value: float>>",
            F.col("text"),
        ).alias("entries"),
    )
    examples = collect_bounded(features_df, max_examples, "examples").sort_by("doc_id")
    entries = examples["entries"].combine_chunks()
    coo_arrays = (
        array.to_numpy()
        for array in (entries.value_parent_indices(), *entries.flatten().flatten())
    )
    features = SparseRows((len(examples), len(markers)), *coo_arrays)
    targets = arrays.as_matrix(examples["labels"], len(categories))
    return ToxicityModel(
        categories,
        markers,
        fit_chain(features, targets, examples["fold"].to_numpy(), l2),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``<category>_score`` probability column per category, computed from each row's full text.

    Duplicate rows are kept. Null or empty text gets the same scores as any text without markers.
    """
    score_cols = [f"{category}_score" for category in model.categories]

    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            predict_chain(_extract_features(model.markers, texts), model.links),
            score_cols,
        )

    return with_struct_fields(
        documents,
        map_text_chunks(
            predict_scores,
            ", ".join(f"`{name}` double" for name in score_cols),
            sanitized_text(),
        ),
    )


def _slots(words: Words) -> Iterator[np.ndarray]:
    """Yield the hash slots of the whole words, then those for each stem length, with -1 where a word is too short."""
    yield (words.hashes() >> (64 - _SLOT_BITS)).view(np.int64)
    prefixes = uint64_windows(words.data)[words.starts]
    sizes = words.ends - words.starts
    for stem_size, multiplier in zip(
        _STEM_BYTES, arrays.hash_multipliers(len(_STEM_BYTES))
    ):
        slots = ((prefixes & LEADING_BYTE_MASKS[stem_size]) * multiplier) >> (
            64 - _SLOT_BITS
        )
        yield np.where(sizes >= stem_size, slots.view(np.int64), -1)


def _term_frequencies(
    texts: pa.Array, slot_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, slots and term frequencies for the slots in ``slot_mask``, smoothed to damp short texts."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    row_indices, pairs = words.owners(), []
    for slots in _slots(words):
        selected = np.flatnonzero(slot_mask[slots])
        pairs.append((row_indices[selected] << _SLOT_BITS) | slots[selected])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    rows, slots = np.divmod(pairs, 1 << _SLOT_BITS)
    return rows, slots, counts / (words.counts()[rows] + 50)


def _slot_mask(selected: np.ndarray | slice) -> np.ndarray:
    """Return a mask of the selected slots, with a trailing False so that slot -1 is never selected."""
    mask = np.zeros((1 << _SLOT_BITS) + 1, bool)
    mask[:-1][selected] = True
    return mask


def _extract_features(markers: np.ndarray, texts: pa.Array) -> SparseRows:
    rows, slots, frequencies = _term_frequencies(texts, _slot_mask(markers))
    columns = np.searchsorted(markers, slots).astype(np.int32)
    values = np.sqrt(100 * frequencies, dtype=np.float32)
    return SparseRows((len(texts), len(markers)), rows, columns, values)


def _count_slots(
    categories: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    all_slots_mask = _slot_mask(slice(None))
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            rows, slots, _ = _term_frequencies(batch["text"][chunk], all_slots_mask)
            first_indices, inverse = arrays.distinct(slots)
            labels = arrays.as_matrix(batch["labels"][chunk], categories)
            positive_counts = {
                f"in_{i}": arrays.sum_by_group(
                    inverse, labels[rows, i], len(first_indices)
                )
                for i in range(categories)
            }
            yield pa.record_batch(
                {
                    "slot": slots[first_indices],
                    "documents": np.bincount(inverse),
                    **positive_counts,
                }
            )


def _find_markers(sample: DataFrame, categories: int, per_category: int) -> np.ndarray:
    """Return the hash slots most significantly overrepresented in any category's documents, in ascending order."""
    base_rates = sample.agg(
        *(F.avg(F.col("labels")[i]) for i in range(categories))
    ).first()
    count_cols = ["documents", *(f"in_{i}" for i in range(categories))]
    schema = ", ".join(f"{name} long" for name in ["slot", *count_cols])
    partial_counts = sample.mapInArrow(partial(_count_slots, categories), schema)
    totals = partial_counts.groupBy("slot").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0)

    def log_likelihood_ratio(category_index: int, rate: float) -> Column:
        positives = F.col(f"in_{category_index}")
        total = F.col("documents")
        ratio = log_likelihood_term(positives, total * rate) + log_likelihood_term(
            total - positives, total * (1 - rate)
        )
        return F.when(
            (positives > total * rate) & (ratio >= _MIN_EVIDENCE), ratio
        ).alias(f"evidence_{category_index}")

    ratio_cols = [
        log_likelihood_ratio(i, rate)
        for i, rate in enumerate(base_rates)
        if rate not in (None, 0, 1)
    ]
    if not ratio_cols:
        return np.empty(0, np.int64)
    scored = stored(totals.select("slot", *ratio_cols).dropna(thresh=2))
    top_slots = (
        scored.dropna(subset=name).orderBy(F.desc(name), "slot").limit(per_category)
        for name in scored.columns[1:]
    )
    return np.unique(
        collect_bounded(
            reduce(DataFrame.union, top_slots), categories * per_category, "markers"
        )["slot"]
    )
