"""Quality classifier using gradient-boosted trees on document-level features, for any whitespace-delimited language."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdwell.llm import arrays
from newsdwell.llm.boosting import Boosting, Forest
from newsdwell.llm.corpus import sample_labelled_documents, sanitized_text
from newsdwell.llm.texts import (
    Words,
    byte_class,
    flatten_strings,
    in_byte_class,
    map_text_chunks,
)
from newsdwell.operators.bounded import collect_bounded

# The fraction of a text's bytes in each class is a feature. A byte belongs to the first class that matches.
_BYTE_KINDS = {
    "lower_case": rb"[a-z]",
    "upper_case": rb"[A-Z]",
    "digits": rb"[0-9]",
    "line_breaks": rb"\n",
    "spaces": rb"\s",
    "sentence_ends": rb"[.!?]",
    "punctuation": rb"""[,;:'"()-]""",
    "beyond_ascii": rb"[\x80-\xFF]",
    "symbols": rb".",
}
FEATURE_NAMES = (
    *_BYTE_KINDS,
    "bytes",
    "words",
    "mean_word_bytes",
    "word_bytes_variance",
    "one_byte_words",
    "short_words",
    "long_words",
    "stuttered_words",
    "distinct_words",
    "commonest_word",
    "distinct_word_pairs",
    "commonest_word_pair",
    "words_per_line",
    "finished_lines",
    "distinct_lines",
    "commonest_line",
)

_KIND_OF_BYTE = bytes(
    next(
        kind
        for kind, pattern in enumerate(_BYTE_KINDS.values())
        if re.fullmatch(pattern, bytes([value]))
    )
    for value in range(256)
)
_NOT_LINE_BREAK = byte_class(rb"[^\n]")
_SENTENCE_END = byte_class(_BYTE_KINDS["sentence_ends"])


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: Boosting = Boosting(),
) -> Forest:
    """Train a classifier for ``labels.quality`` (0 or 1) on at most ``max_examples`` labelled documents.

    Features are collected to the driver; the texts are not. Null labels are ignored and duplicate ids
    count once. With no training examples, the model predicts 0.5.
    """
    sample = sample_labelled_documents(documents, labels, ["quality"], max_examples)
    features = map_text_chunks(
        lambda texts: arrays.matrix_to_list_array(extract_text_features(texts)),
        "array<double>",
        F.col("text"),
    )
    features_df = sample.select("doc_id", "labels", features.alias("statistics"))
    examples = collect_bounded(features_df, max_examples, "examples").sort_by("doc_id")
    feature_matrix = arrays.as_matrix(examples["statistics"], len(FEATURE_NAMES))
    return boosting.fit(feature_matrix, arrays.as_matrix(examples["labels"], 1)[:, 0])


def score_quality(
    documents: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each row's full text is high quality. Keep duplicates and treat null text as empty."""
    score = map_text_chunks(
        lambda texts: pa.array(model.predict(extract_text_features(texts))),
        "double",
        sanitized_text(),
    )
    return documents.withColumn(output_col, score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and ``FEATURE_NAMES`` as columns. Ratios with a zero denominator are 0."""
    data, offsets = flatten_strings(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_KINDS), np.diff(offsets))
        + byte_kinds
    )
    kind_counts = np.bincount(
        flat_indices, minlength=len(texts) * len(_BYTE_KINDS)
    ).reshape(len(texts), len(_BYTE_KINDS))
    features = dict(zip(_BYTE_KINDS, kind_counts.T / np.maximum(np.diff(offsets), 1)))

    words = Words(pc.ascii_lower(texts))
    lines = Words(texts, _NOT_LINE_BREAK)
    row_indices = words.owners()
    sizes = words.ends - words.starts
    hashes = words.hashes()
    bigram_ends = np.flatnonzero(row_indices[1:] == row_indices[:-1]) + 1

    def mean_by_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)) / np.maximum(
            np.diff(np.searchsorted(rows, range(len(texts) + 1))), 1
        )

    features |= {
        "bytes": np.diff(offsets),
        "words": words.counts(),
        "mean_word_bytes": mean_by_text(row_indices, sizes),
        "word_bytes_variance": mean_by_text(row_indices, sizes**2)
        - mean_by_text(row_indices, sizes) ** 2,
        "one_byte_words": mean_by_text(row_indices, sizes == 1),
        "short_words": mean_by_text(row_indices, (sizes == 2) | (sizes == 3)),
        "long_words": mean_by_text(row_indices, sizes > 15),
        "stuttered_words": mean_by_text(
            row_indices[bigram_ends], hashes[bigram_ends] == hashes[bigram_ends - 1]
        ),
        "words_per_line": words.counts() / np.maximum(lines.counts(), 1),
        "finished_lines": mean_by_text(
            lines.owners(), in_byte_class(lines.data[lines.ends - 1], _SENTENCE_END)
        ),
    }
    bigram_hashes = hashes[bigram_ends - 1] * arrays.GOLDEN_GAMMA + hashes[bigram_ends]
    features["distinct_words"], features["commonest_word"] = _diversity_ratios(
        row_indices, hashes, len(texts)
    )
    features["distinct_word_pairs"], features["commonest_word_pair"] = (
        _diversity_ratios(row_indices[bigram_ends], bigram_hashes, len(texts))
    )
    features["distinct_lines"], features["commonest_line"] = _diversity_ratios(
        lines.owners(), lines.hashes(), len(texts)
    )
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _diversity_ratios(
    row_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and highest hash frequency, as fractions of its total hash count."""
    bounds = arrays.run_offsets(
        np.sort((row_indices.astype(np.uint64) << 40) | (hashes >> 24))
    )
    max_counts = np.zeros(num_texts, np.int64)
    totals = np.maximum(np.bincount(row_indices, minlength=num_texts), 1)
    np.maximum.at(max_counts, row_indices[bounds[:-1]], np.diff(bounds))
    return (
        np.bincount(row_indices[bounds[:-1]], minlength=num_texts) / totals,
        max_counts / totals,
    )
