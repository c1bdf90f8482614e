"""Sorted runs of short strings: front coding, and k-way merging with a longest common prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from newsdwell.llm.arrays import sizes_to_offsets, chunk_slices
from newsdwell.llm.texts import binary_array, flatten_strings

_CHUNK_BYTES = 1 << 20


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)


def substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    """Extract short, possibly overlapping byte ranges of ``data`` as a binary array."""
    width = int(sizes.max(initial=1))
    windows = _sliding_windows(data, width)
    buffers = [
        windows[starts[chunk]][np.arange(width) < sizes[chunk, None]]
        for chunk in chunk_slices(sizes + 1, _CHUNK_BYTES)
    ]
    return binary_array(np.concatenate(buffers), sizes_to_offsets(sizes))


def common_prefix_lengths(strings: pa.BinaryArray) -> np.ndarray:
    """Return the LCP length, in bytes, of each short string and its predecessor."""
    data, offsets = flatten_strings(strings)
    sizes = np.diff(offsets)
    windows = _sliding_windows(data, int(sizes.max(initial=0)) + 1)
    lcps = np.zeros(len(sizes), np.int64)
    for chunk in chunk_slices(sizes[1:] + 1, _CHUNK_BYTES):
        mismatches = windows[offsets[:-2][chunk]] != windows[offsets[1:-1][chunk]]
        mismatches[:, -1] = True
        lcps[1:][chunk] = mismatches.argmax(axis=1)
    return np.minimum(lcps, np.minimum(sizes, np.roll(sizes, 1)))


def front_code(
    strings: pa.BinaryArray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Front-code sorted runs. Return each string's LCP length with its predecessor in the run, and its remaining bytes."""
    data, offsets = flatten_strings(strings)
    lcps = common_prefix_lengths(strings)
    lcps[bounds[:-1]] = 0
    return lcps, substrings(data, offsets[:-1] + lcps, np.diff(offsets) - lcps)


def merge_runs(
    bounds: list[int], lcps: list[int], tails: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, which must be non-empty. Return the sort indices and the LCP lengths in that order.

    Each node stores the loser of its comparison and the loser's LCP length with the winner. Once that
    winner is emitted, the candidate with the longer LCP with it sorts first, so most comparisons read
    no bytes. Ties resume from the known LCP length, which is never before the start of either tail,
    so no string is decoded and no known prefix is compared again.
    """
    num_runs = len(bounds) - 1
    sentinel = -1
    exhausted_lcp = -1
    unset_lcp = sys.maxsize
    losers = [sentinel] * num_runs
    loser_lcps = [unset_lcp] * num_runs
    run_indices = np.repeat(np.arange(num_runs), np.diff(bounds)).tolist()

    def sift_up(run: int, winner: int, lcp: int) -> tuple[int, int]:
        node = (run + num_runs) >> 1
        while node:
            node_lcp = loser_lcps[node]
            if node_lcp > lcp:
                losers[node], loser_lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    losers[node],
                    node_lcp,
                )
            elif node_lcp == lcp and winner != sentinel:
                loser = losers[node]
                winner_tail = tails[winner][lcp - lcps[winner] :]
                loser_tail = tails[loser][lcp - lcps[loser] :]
                size = min(len(winner_tail), len(loser_tail))
                mismatch = int.from_bytes(winner_tail[:size]) ^ int.from_bytes(
                    loser_tail[:size]
                )
                size -= (mismatch.bit_length() + 7) >> 3
                loser_lcps[node] = lcp + size
                if winner_tail[size:] > loser_tail[size:]:
                    losers[node], winner = winner, loser
            node >>= 1
        return winner, lcp

    order, merged_lcps, winner, lcp = [], [], sentinel, 0
    for run in range(num_runs):
        winner, lcp = sift_up(run, bounds[run], 0)
    while winner != sentinel:
        order.append(winner)
        merged_lcps.append(lcp)
        run, successor = run_indices[winner], winner + 1
        if successor < bounds[run + 1]:
            winner, lcp = sift_up(run, successor, lcps[successor])
        else:
            winner, lcp = sift_up(run, sentinel, exhausted_lcp)
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
