"""Encode a ``text`` column as a unit-length ``embedding``, using a transformer or averaged word vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.text import words
from newsdwell.functions.vectors import (
    subtract_vectors,
    divide_vector,
    norm,
    unit_vector,
)
from newsdwell.operators.bounded import collect_bounded
from newsdwell.operators.kernels import to_vectors, unit_rows
from newsdwell.operators.skew import skew_join
from newsdwell.operators.vector_sums import count_and_total, sum_vectors

MODEL_FILES = ("tokenizer.json", "model.onnx")
MAX_FILE_BYTES = 1 << 30
WINDOWS_PER_CALL = 64
# Smoothing pseudo-count: shrinks a word vector toward the mean as if this many extra average texts contained it.
WORD_PRIOR_TEXTS = 10


def encode_with_model(
    texts: DataFrame, model_files: DataFrame, dimensions: int, window_tokens: int
) -> DataFrame:
    """Encode texts with a pretrained transformer, using mean pooling over all tokens and L2 normalization.

    ``model_files`` holds the ``file_name`` and ``file_bytes`` of ``tokenizer.json`` and ``model.onnx``. The
    model's first output must be one hidden state per token. Texts are split into windows of ``window_tokens``
    to avoid truncation, and windows of similar length are run together in padded batches. Each task loads
    the model once. Executors need ``onnxruntime`` and ``tokenizers``.
    """
    broadcast_files = texts.sparkSession.sparkContext.broadcast(
        _load_model_files(model_files)
    )

    @F.arrow_udf("array<double>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(broadcast_files.value["tokenizer.json"].decode())
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = window_tokens - tokenizer.num_special_tokens_to_add(
            is_pair=False
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            broadcast_files.value["model.onnx"], options
        )

        def tokenize_windows(text: str | None) -> Iterator[list[int]]:
            encoding = tokenizer.encode(text or "", add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            return (
                tokenizer.post_process(window).ids
                for window in [encoding, *encoding.overflowing]
                if len(window)
            )

        def sum_hidden_states(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array(list(map(len, windows)))
            mask = np.arange(lengths.max()) < lengths[:, np.newaxis]
            ids = np.zeros(mask.shape, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            hidden_states = model.run(
                None,
                {tensor.name: inputs[tensor.name] for tensor in model.get_inputs()},
            )[0]
            if hidden_states.shape[-1] != dimensions:
                raise ValueError(
                    f"the model gives {hidden_states.shape[-1]} dimensions, not {dimensions}"
                )
            return hidden_states.sum(axis=1, where=mask[..., np.newaxis])

        for batch in batches:
            windows = [
                (row, ids)
                for row, text in enumerate(batch.to_pylist())
                for ids in tokenize_windows(text)
            ]
            windows.sort(key=lambda window: len(window[1]))
            totals = np.zeros((len(batch), dimensions))
            for start in range(0, len(windows), WINDOWS_PER_CALL):
                rows, ids = zip(*windows[start : start + WINDOWS_PER_CALL])
                np.add.at(totals, list(rows), sum_hidden_states(ids))
            yield to_vectors(unit_rows(totals))

    return texts.withColumn("embedding", encode("text")).drop("text")


def _load_model_files(model_files: DataFrame) -> dict[str, bytes]:
    valid_files = model_files.filter(
        F.col("file_name").isin(*MODEL_FILES)
        & (F.length("file_bytes") <= MAX_FILE_BYTES)
    )
    file_table = collect_bounded(
        valid_files.select("file_name", "file_bytes"), len(MODEL_FILES), "model files"
    )
    contents = dict(zip(*file_table.to_pydict().values()))
    if len(contents) < len(MODEL_FILES):
        raise ValueError(
            f"the model needs {' and '.join(MODEL_FILES)}, each of at most {MAX_FILE_BYTES:,} bytes"
        )
    return contents


def encode_from_examples(
    texts: DataFrame, key: str, examples: DataFrame, dimensions: int
) -> DataFrame:
    """Encode texts by approximating the model that produced the ``embedding`` of each example ``text``.

    A word's vector is the smoothed average offset from the corpus mean of the examples containing it.
    A text is encoded as that mean plus the average of its word vectors, weighted by squared norm to
    downweight common words. The results share the examples' embedding space and need no model files.
    The ``encoder`` column is ``word_average``, or ``corpus_mean`` if a text has no in-vocabulary words.
    """
    count, total = count_and_total(examples, dimensions)
    mean = F.lit((total / max(count, 1)).tolist())

    offsets = examples.select(
        "text", subtract_vectors("embedding", mean).alias("embedding")
    )
    smoothed = divide_vector("embedding", F.col("vector_count") + WORD_PRIOR_TEXTS)
    vocabulary = sum_vectors(_distinct_words(offsets), ["word"], dimensions).select(
        "word", smoothed.alias("embedding")
    )
    weighted = skew_join(
        _distinct_words(texts),
        vocabulary.withColumn("weight", norm("embedding") ** 2),
        "word",
    )

    sums = sum_vectors(weighted, [key], dimensions, "weight").filter(
        F.col("total_weight") > 0
    )
    embedding = F.zip_with(
        "embedding",
        mean,
        lambda offset, mean_value: mean_value + offset / F.col("total_weight"),
    )
    encoded = texts.drop("text").join(
        sums.select(key, embedding.alias("embedding")), key, "left"
    )
    encoder = F.when(F.col("embedding").isNull(), "corpus_mean").otherwise(
        "word_average"
    )
    return encoded.withColumns(
        {"embedding": unit_vector(F.coalesce("embedding", mean)), "encoder": encoder}
    )


def _distinct_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("word", F.explode(F.array_distinct(words("text")))).drop(
        "text"
    )
