"""Vectorised byte-level tokenization, hashing and shingling inside tasks, without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.llm.arrays import (
    GOLDEN_GAMMA,
    Intervals,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    chunk_slices,
    concat_ranges,
    sum_by_group,
)

# Intermediate arrays are several times larger than their input, so tasks process texts in chunks of this size.
_CHUNK_BYTES = 1 << 20

LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def in_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array, which must not contain nulls."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def without(texts: pa.Array, spans: Intervals) -> pa.BinaryArray:
    """Remove ``spans`` from the texts. Spans index into the flat byte buffer and are grouped by text."""
    data, offsets = flatten_strings(texts)
    run_lengths = np.diff(
        np.column_stack([spans.start, spans.end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return binary_array(
        data[keep_mask],
        offsets
        - sizes_to_offsets(
            sum_by_group(spans.group, spans.end - spans.start, len(texts))
        ),
    )


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, _CHUNK_BYTES)


def map_text_chunks(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``function`` to a text column in chunks through an Arrow UDF, producing one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimiser does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(text)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each range."""
    limbs, sizes = uint64_windows(data), ends - starts
    hashes = (limbs[starts] & LEADING_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * GOLDEN_GAMMA
    long_ranges = np.flatnonzero(sizes > 8)
    extra_counts = (sizes[long_ranges] - 1) // 8
    limb_indices = concat_ranges(1, extra_counts)
    positions = np.repeat(starts[long_ranges], extra_counts) + 8 * limb_indices
    extra_limbs = (
        limbs[positions]
        & LEADING_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_ranges], extra_counts) - positions, 8)
        ]
    )
    hashes[long_ranges] += np.add.reduceat(
        mix64(extra_limbs + limb_indices.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_counts)[:-1],
    )
    return mix64(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    return hash_ranges(data, offsets[:-1], offsets[1:])


class Words:
    """Texts tokenized into maximal runs of ``word_bytes``. ``offsets`` delimits the words of each text."""

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self.data, text_offsets = flatten_strings(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        self._edges = np.flatnonzero(
            np.diff(in_byte_class(self.data, word_bytes), prepend=False)
        )
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self) -> pa.BinaryArray:
        words_and_separators = binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of each text's word shingles as a ragged array.

    A text with fewer than ``shingle_size`` words, even an empty one, yields a single padded shingle.
    """
    hashes, counts = [], []
    for chunk in text_chunk_slices(texts):
        words = Words(pc.utf8_lower(texts[chunk]))
        pad_counts = np.maximum(shingle_size - words.counts(), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
        shingles = padded.copy()
        for step in range(1, shingle_size):
            shingles[:-step] = shingles[:-step] * GOLDEN_GAMMA + padded[step:]
        padded_sizes = words.counts() + pad_counts
        counts.append(padded_sizes - shingle_size + 1)
        hashes.append(
            mix64(
                shingles[concat_ranges(sizes_to_offsets(padded_sizes)[:-1], counts[-1])]
            )
        )
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts))
