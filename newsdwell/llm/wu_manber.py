"""Wu and Manber's multi-pattern search (1994) over sequences of integer symbols."""

from __future__ import annotations

import numpy as np

from newsdwell.llm.arrays import GOLDEN_GAMMA, concat_ranges

_BLOCK_SIZE = 2
_LANE_SIZE = 256
_SLOTS_PER_BLOCK = 4


class WuManber:
    """Find all occurrences of equal-length patterns, given as the rows of a matrix.

    The block of symbols at the end of the search window determines how far the window can shift
    without missing a match. When the shift is zero, the hashes of the window's last and first blocks
    select a bucket of candidate patterns, which are verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, self.length)
        self._bits = min((patterns.size * _SLOTS_PER_BLOCK).bit_length(), 26)
        symbols = patterns.ravel()
        starts = np.arange(0, patterns.size, self.length)

        self._shifts = np.full(
            1 << self._bits,
            self.length - self._block + 1,
            np.min_scalar_type(self.length),
        )
        for offset in range(self._block - 1, self.length):
            self._shifts[self._slots(symbols, starts + offset)] = (
                self.length - 1 - offset
            )
        buckets = self._buckets(symbols, starts)
        self._by_bucket = np.argsort(buckets)
        self._sorted_buckets = buckets[self._by_bucket]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        starts = self.unskipped(symbols)
        buckets = self._buckets(symbols, starts)
        low, high = (
            np.searchsorted(self._sorted_buckets, buckets, side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts, high - low)
        pattern_indices = self._by_bucket[concat_ranges(low, high - low)]
        for offset in range(self.length):
            is_match = (
                symbols[starts + offset] == self.patterns[pattern_indices, offset]
            )
            starts = starts[is_match]
            pattern_indices = pattern_indices[is_match]
        return starts, pattern_indices

    def unskipped(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate starts that the shift table cannot rule out. Each step advances one window per lane."""
        ends = np.arange(self.length - 1, len(symbols), _LANE_SIZE)
        lane_stops = np.minimum(ends + _LANE_SIZE, len(symbols))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(symbols, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, lane_stops = ends[ends < lane_stops], lane_stops[ends < lane_stops]
        return np.concatenate(candidate_ends) - self.length + 1

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * GOLDEN_GAMMA
        return (hashes >> (64 - self._bits)).astype(np.int64)

    def _buckets(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffixes, prefixes = (
            self._slots(symbols, starts + size - 1)
            for size in (self.length, self._block)
        )
        return (suffixes << self._bits) | prefixes
