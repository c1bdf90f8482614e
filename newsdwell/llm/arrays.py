"""Whole-array building blocks for tasks: hashing, ragged ranges, intervals and sliding minima.

A ragged array is a flat array and its ``offsets``: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
_WINDOWS_PER_STEP = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Fixed odd numbers. Multiplying by one of them permutes the 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each hash, from its high half only, so that the low half tells a shard's hashes apart."""
    return (((hashes >> 32) * np.uint64(shards)) >> 32).astype(
        np.min_scalar_type(shards)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element of a ragged array, the item that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive integers from ``starts[i]``, for one ``i`` after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_by_group(owners: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(owners, values, count).astype(np.int64)


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive portions that exceed ``limit`` by less than their last item; one at least."""
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise(bounds)] or [slice(0, 0)]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first occurs, by ascending key, and for every element the number of its key."""
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = offsets_to_row_indices(bounds)
    return np.minimum.reduceat(order, bounds[:-1]), numbers


class Intervals(NamedTuple):
    """Disjoint half-open intervals by group and start. ``merged_into`` gives each original its interval."""

    group: np.ndarray
    start: np.ndarray
    end: np.ndarray
    merged_into: np.ndarray


def merge_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Intervals:
    """Unite the intervals of one group that overlap or touch."""
    base = groups.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(base + starts, kind="stable")
    reach = np.maximum.accumulate((base + ends)[order])
    opens = np.ones(len(order), bool)
    opens[1:] = (base + starts)[order[1:]] > reach[:-1]
    merged_into = np.empty(len(order), np.int64)
    merged_into[order] = np.cumsum(opens) - 1
    heads = order[opens]
    return Intervals(
        groups[heads],
        starts[heads],
        reach[np.roll(opens, -1)] - base[heads],
        merged_into,
    )


class Minimizers(NamedTuple):
    """Places whose hash is the smallest of ``count`` consecutive windows, the first starting at ``first``."""

    position: np.ndarray
    value: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> Minimizers:
        return Minimizers(*(column[chosen] for column in self))


def minimizers(
    hashes_at: Callable[[int, int], np.ndarray],
    offsets: np.ndarray,
    span: int,
    choices: int,
) -> Minimizers:
    """For every ``span`` consecutive elements of an item, the smallest hash at their first ``choices`` places.

    Hashes compare by their high half and the leftmost wins a tie, so equal windows choose alike.
    ``hashes_at(start, stop)`` is asked for stretches that fit the processor's cache.
    """
    windows = int(offsets[-1]) - span + 1
    steps = [
        Minimizers(
            *(np.empty(0, kind) for kind in (np.int64, np.uint64, np.int64, np.int64))
        )
    ]
    for start in range(0, windows, _WINDOWS_PER_STEP):
        hashes = hashes_at(start, min(start + _WINDOWS_PER_STEP, windows) + choices - 1)
        smallest = (hashes & HIGH_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < choices:
            gap = min(covered, choices - covered)
            smallest = np.minimum(smallest[:-gap], smallest[gap:])
            covered = covered + gap
        bounds = run_offsets(smallest)
        places = (smallest[bounds[:-1]] & ~HIGH_32_MASK).astype(np.int64)
        steps.append(
            Minimizers(
                start + places, hashes[places], start + bounds[:-1], np.diff(bounds)
            )
        )

    found = Minimizers(*map(np.concatenate, zip(*steps)))
    items = find_row_indices(offsets, found.position)
    first = np.maximum(found.first, offsets[items])
    count = np.minimum(found.first + found.count, offsets[items + 1] - span + 1) - first
    return Minimizers(found.position, found.value, first, count).take(count > 0)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(owners: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """One list for each of ``count`` owners, from values in the order of their owners."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(lists), width)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)
