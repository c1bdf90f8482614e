"""One-permutation MinHash document fingerprints, computed with built-in expressions and no shuffle.

Each shingle is hashed once. The leading bits of the hash select a bin, and each bin keeps its minimum
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own probe sequence
(optimal densification; Shrivastava, 2017). Only a few low-order bits are stored per bin, and the
similarity estimate is corrected for random collisions (b-bit MinHash; Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName, evaluate_once

_NUM_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from shingles of ``shingle_words`` lowercased words.

    A shorter text produces a single shingle, so null, empty and blank texts share the same fingerprint.
    Long texts are not truncated. Fingerprints are only comparable if computed with the same settings.
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two that fill 64 bits or more, with 32 bits at most"
            )

    def apply(
        self,
        documents: DataFrame,
        text_col: str = "text",
        output_col: str = "fingerprint",
    ) -> DataFrame:
        """Add each text's fingerprint as an array of 64-bit integers. Duplicate rows are kept."""
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text_col, F.lit(""))), F.lit(r"\S+"), 0
        )
        result = words
        for step in (
            self._sorted_hashes,
            self._bin_minima,
            self._densified,
            self._packed,
        ):
            result = evaluate_once(result, step)
        return documents.withColumn(output_col, result)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts from their fingerprints. Null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))
        low_bit_mask = int.from_bytes(low_bit_mask.to_bytes(8), signed=True)

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            difference = left_word.bitwiseXOR(right_word)
            for level in range(self.bits.bit_length() - 1):
                difference = difference.bitwiseOR(
                    F.shiftrightunsigned(difference, 1 << level)
                )
            return F.bit_count(difference.bitwiseAND(F.lit(low_bit_mask).cast("long")))

        n_mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        similarity = 1 - n_mismatches / (self.bins * (1 - 2.0**-self.bits))
        return evaluate_once(
            similarity, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    @property
    def _bin_shift(self) -> int:
        return 65 - self.bins.bit_length()

    def _bin_of(self, shingle_hash: Column) -> Column:
        return F.shiftright(shingle_hash, self._bin_shift)

    def _bin_end(self, bin_id: Column) -> Column:
        return F.shiftleft(bin_id.cast("long"), self._bin_shift) + (
            (1 << self._bin_shift) - 1
        )

    def _sorted_hashes(self, words: Column) -> Column:
        """Return the sorted shingle hashes, with each bin's maximum possible value added as a sentinel."""
        hashes = F.transform(
            F.sequence(
                F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            ),
            lambda start: F.xxhash64(
                *(F.get(words, start + offset) for offset in range(self.shingle_words))
            ),
        )
        bin_ids = F.sequence(F.lit(-self.bins // 2), F.lit(self.bins // 2 - 1))
        return F.sort_array(
            F.concat(hashes, F.transform(bin_ids, lambda bin_id: self._bin_end(bin_id)))
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin."""
        minima = F.filter(
            hashes,
            lambda x, i: ~self._bin_of(x).eqNullSafe(
                self._bin_of(F.get(hashes, i - 1))
            ),
        )
        return F.transform(
            minima, lambda x: F.when(x != self._bin_end(self._bin_of(x)), x)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill empty bins and keep each bin's low bits. Probing falls back to a full scan, so it always succeeds."""

        def densify_bin(
            non_empty: Column, bin_min: Column, bin_index: Column
        ) -> Column:
            probes = (
                F.pmod(F.hash(bin_index, F.lit(attempt)), F.lit(self.bins))
                for attempt in range(_NUM_PROBES)
            )
            fallbacks = F.transform(
                non_empty,
                lambda x: F.struct(
                    F.xxhash64(bin_index, self._bin_of(x)), x.alias("lent")
                ),
            )
            value = F.coalesce(
                bin_min,
                *(F.get(minima, probe) for probe in probes),
                F.array_min(fallbacks)["lent"],
            )
            # Salt with the bin index so that collisions stay independent across bins filled from the same hash.
            return F.xxhash64(value, bin_index).bitwiseAND((1 << self.bits) - 1)

        return evaluate_once(
            F.array_compact(minima),
            lambda non_empty: F.transform(
                minima, lambda x, i: densify_bin(non_empty, x, i)
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_word = 64 // self.bits
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_word)),
            lambda start: F.aggregate(
                F.slice(values, start, bins_per_word),
                F.lit(0).cast("long"),
                lambda acc, x: F.shiftleft(acc, self.bits).bitwiseOR(x),
            ),
        )


def as_hex(fingerprint: ColumnOrName) -> Column:
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
