"""Detect benchmark contamination in documents using word-level Wu-Manber search.

The benchmark patterns are shipped to every task, so documents are scanned without a shuffle.
A benchmark that exceeds the size limit is split into batches, with one pass over the documents per batch.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdwell.llm import arrays
from newsdwell.llm.arrays import find_row_indices, concat_ranges
from newsdwell.llm.corpus import stored, sanitized_text
from newsdwell.llm.texts import ALPHANUMERIC, Words, map_text_chunks
from newsdwell.llm.wu_manber import WuManber

_MATCH_SCHEMA = (
    "n_words long, hits array<struct<start: long, end: long>>, items array<string>"
)
_BYTES_PER_ITEM = 32


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    portion_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row with the spans where its text matches ``ngram_size`` consecutive words of a benchmark item.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with only A-Z lowercased. An item
    shorter than ``ngram_size`` is a single n-gram, and an item with no words never matches. Adds the
    columns ``n_words``, ``hits`` (matched word ranges), ``n_hit`` (number of words they cover),
    ``items`` (sorted ids of the matched items) and the ``contaminated`` flag.

    Null texts have no words, and long texts are searched in full. Duplicate documents are each annotated.
    Item ids are cast to strings and deduplicated, with null treated as the empty string.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat("item_id", "text")) + _BYTES_PER_ITEM)
        ).first()[0]
        or 1
    )
    n_batches = math.ceil(total_bytes / portion_bytes)

    # The ``hits`` column temporarily accumulates the full result of each pass.
    df = documents.withColumn("hits", F.array().cast(f"array<struct<{_MATCH_SCHEMA}>>"))
    for batch_index in range(n_batches):
        batch_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_batches)) == batch_index
        )
        matcher = _Matcher(batch_items.toArrow(), ngram_size)
        df = stored(df) if batch_index else df
        df = df.withColumn(
            "hits",
            F.array_append(
                "hits", map_text_chunks(matcher.search, _MATCH_SCHEMA, sanitized_text())
            ),
        )

    annotated = df.withColumns(
        {
            "n_words": F.col("hits")[0]["n_words"],
            "hits": F.sort_array(F.flatten("hits.hits")),
            "items": F.sort_array(F.array_distinct(F.flatten("hits.items"))),
        }
    )
    return annotated.withColumns(
        {"n_hit": _covered_length(F.col("hits")), "contaminated": F.size("hits") > 0}
    )


def _covered_length(hits: Column) -> Column:
    """Return the length of the union of the intervals, which must be sorted by start."""

    def add_interval(acc: Column, hit: Column) -> Column:
        max_end = F.greatest(acc["reach"], hit["end"])
        length = acc["length"] + max_end - F.greatest(acc["reach"], hit["start"])
        return F.struct(length.alias("length"), max_end.alias("reach"))

    initial = F.struct(F.lit(0), F.lit(0)).cast("struct<length: long, reach: long>")
    return F.aggregate(hits, initial, add_interval)["length"]


class _Matcher:
    """Matches benchmark n-grams, using one searcher per length so that short items do not slow down the rest."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = Words(pc.ascii_lower(items["text"].combine_chunks()), ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._searches = []
        lengths = np.minimum(words.counts(), ngram_size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.offsets[selected], words.counts()[selected] - length + 1
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(
                encoded.indices.to_numpy(), length
            )[starts]
            order = np.lexsort(ngrams.T)
            offsets = arrays.run_offsets(*ngrams[order].T)
            postings = find_row_indices(words.offsets, starts[order])
            self._searches.append(
                (WuManber(ngrams[order[offsets[:-1]]]), postings, offsets)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words(pc.ascii_lower(texts), ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        spans = [np.empty((3, 0), np.int64)]
        item_matches = [np.empty((2, 0), np.int64)]
        for searcher, postings, offsets in self._searches:
            starts, patterns = searcher.search(word_ids)
            rows = find_row_indices(words.offsets, starts)
            in_bounds = starts + searcher.length <= words.offsets[rows + 1]
            starts = starts - words.offsets[rows]
            spans.append(
                np.stack([rows, starts, starts + searcher.length])[:, in_bounds]
            )
            rows, patterns = np.unique(np.stack([rows, patterns])[:, in_bounds], axis=1)
            sizes = offsets[patterns + 1] - offsets[patterns]
            item_matches.append(
                np.stack(
                    [
                        np.repeat(rows, sizes),
                        postings[concat_ranges(offsets[patterns], sizes)],
                    ]
                )
            )

        hits = arrays.merge_intervals(*np.hstack(spans))
        rows, items = np.unique(np.hstack(item_matches), axis=1)
        return arrays.struct_array(
            n_words=words.counts(),
            hits=arrays.group_into_lists(
                hits.group,
                arrays.struct_array(start=hits.start, end=hits.end),
                len(texts),
            ),
            items=arrays.group_into_lists(rows, self._item_ids.take(items), len(texts)),
        )
