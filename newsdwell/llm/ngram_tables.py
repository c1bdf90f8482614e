"""Build partitioned word n-gram count tables and look up a corpus's n-grams in them.

Texts are ASCII-lowercased and split on ASCII whitespace. An end token, represented by the empty word,
follows each text and also precedes its first word. Words are assigned small integer ids, most frequent
first, and each n-gram is stored as a row of ids.

Tables are hash-partitioned on the whole n-gram, and each block sends one count or lookup request per
distinct n-gram. This prevents frequent words and phrases from becoming hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdwell.llm import arrays
from newsdwell.llm.arrays import assign_shards
from newsdwell.llm.blocks import Block, Blocks
from newsdwell.llm.corpus import stored
from newsdwell.llm.parcels import MESSAGE_SCHEMA, RecordLayout, Records, apply_per_shard
from newsdwell.llm.texts import Words, hash_strings, text_chunk_slices

# Lookup fields for an n-gram that can be a history. For an unseen n-gram, these fields and its id are 0.
_HISTORY_FIELDS = {"count": np.int64, "spare": np.int8, "log_backoff": np.float64}

WORD_COUNTS = RecordLayout("word counts", word=bytes, count=np.int64)
WORD_REQUESTS = RecordLayout("word questions", word=bytes)
WORD_IDS = RecordLayout("word ids", w1=np.int64)
WORD_RESPONSES = RecordLayout("word answers", w1=np.int64, **_HISTORY_FIELDS)


def id_columns(n: int) -> list[str]:
    return [f"w{position}" for position in range(1, n + 1)]


def count_ngrams(
    documents: DataFrame, order: int, block_bytes: int
) -> tuple[list[DataFrame], int]:
    """Return one materialized table of ids and ``count`` per order (plus ``word`` for unigrams), and the partition count."""
    blocks = Blocks(documents.select("doc_id", "text"), block_bytes)
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_words, blocks.count, block_bytes), MESSAGE_SCHEMA
    )
    schema = "word binary, w1 long, count long"
    tables = [
        stored(
            apply_per_shard(
                blocks.count,
                partial(_assign_word_ids, blocks.count),
                partial_counts,
                schema=schema,
            )
        )
    ]

    (word_ids,) = _look_up_words(blocks, tables[0], blocks.count, [WORD_IDS])
    for n in range(2, order + 1):
        partial_counts = blocks.respond(partial(_count_ngrams, n), word_ids)
        schema = ", ".join(f"{name} long" for name in [*id_columns(n), "count"])
        tables.append(
            stored(
                apply_per_shard(
                    blocks.count, partial(_sum_ngrams, n), partial_counts, schema=schema
                )
            )
        )
    return tables, blocks.count


def look_up_ngrams(
    blocks: Blocks, tables: list[DataFrame], shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lookup responses for each block's words and n-grams. Decode them with ``iter_lookup_results``."""
    order = len(tables)
    word_ids, word_responses = _look_up_words(
        blocks, tables[0], shards, [WORD_IDS, WORD_RESPONSES]
    )
    requests = blocks.respond(partial(_request_ngrams, order, shards), word_ids)
    entries = [
        tables[n - 1].mapInArrow(
            partial(_send_ngrams, n, order, shards), MESSAGE_SCHEMA
        )
        for n in range(2, order + 1)
    ]
    return word_responses, apply_per_shard(
        shards, partial(_serve_ngram_requests, order), requests, *entries
    )


class Tokens(NamedTuple):
    """Dictionary-encoded texts. ``numbers`` is a ragged array of indices into ``words``, after one leading end token."""

    words: pa.BinaryArray
    numbers: np.ndarray
    offsets: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    strings, counts = [pa.array([b""])], []
    for chunk_slice in text_chunk_slices(texts):
        words = Words(pc.ascii_lower(texts[chunk_slice]))
        strings.append(words.strings())
        counts.append(words.counts())
    encoded = pa.concat_arrays(strings).dictionary_encode()
    counts = np.concatenate(counts)
    word_indices = np.insert(encoded.indices.to_numpy(), 1 + np.cumsum(counts), 0)
    return Tokens(
        encoded.dictionary, word_indices, 1 + arrays.sizes_to_offsets(counts + 1)
    )


def iter_lookup_results(
    tokens: Tokens, order: int, shards: int, inbox: pa.Table
) -> Iterator[tuple[Records, np.ndarray, np.ndarray]]:
    """For each order, yield a block's distinct n-gram entries and each occurrence's end position and entry index."""
    words = _read_word_responses(WORD_RESPONSES, tokens, shards, inbox)
    yield words, np.arange(len(tokens.numbers)), tokens.numbers
    for n in range(2, order + 1):
        ids, end_positions, ngram_indices = _distinct_ngrams(tokens, words, n)
        yield _build_ngram_layouts(n, order).answers.answers(
            inbox, _assign_ngram_shards(ids, shards)
        ), end_positions, ngram_indices


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = 16 << 20
) -> Iterator[pa.RecordBatch]:
    """Coalesce Spark's batches to about ``target_bytes`` each, so that each message holds more records."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _count_words(
    shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches, block_bytes):
        for chunk_slice in arrays.chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), 2 * block_bytes
        ):
            words, word_indices, _ = tokenize(batch["text"][chunk_slice])
            targets = assign_shards(hash_strings(words), shards)
            yield from WORD_COUNTS.pack(
                0, targets, word=words, count=np.bincount(word_indices[1:])
            ).to_batches()


def _assign_word_ids(shards: int, shard: int, inbox: pa.Table) -> pa.Table:
    partial_counts = WORD_COUNTS.unpack(inbox)
    encoded = partial_counts["word"].dictionary_encode()
    counts = arrays.sum_by_group(
        encoded.indices.to_numpy(), partial_counts["count"], len(encoded.dictionary)
    )
    table = pa.table({"word": encoded.dictionary, "count": counts})
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return table.add_column(
        1, "w1", pa.array(np.arange(len(table)) * shards + shard + 1)
    )


def _look_up_words(
    blocks: Blocks,
    vocabulary: DataFrame,
    shards: int,
    response_layouts: list[RecordLayout],
) -> list[DataFrame]:
    """Look up each block's words and return one DataFrame of messages per response layout. All share one shuffle."""
    response_fields = {
        name: dtype
        for layout in response_layouts
        for name, dtype in layout.fields.items()
    }
    vocab_layout = RecordLayout("vocabulary", word=bytes, **response_fields)

    def send_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            targets = assign_shards(hash_strings(batch["word"]), shards)
            yield from vocab_layout.pack(
                0, targets, **{name: batch[name] for name in vocab_layout.fields}
            ).to_batches()

    def request_words(block: Block) -> pa.Table:
        words = tokenize(block.texts).words
        return WORD_REQUESTS.pack(
            block.number, assign_shards(hash_strings(words), shards), word=words
        )

    def serve_word_requests(
        layout: RecordLayout, shard: int, inbox: pa.Table
    ) -> pa.Table:
        entries = vocab_layout.unpack(inbox)
        requests = WORD_REQUESTS.unpack(inbox)
        match_indices = (
            pc.index_in(requests["word"], entries["word"]).fill_null(-1).to_numpy()
        )
        return _build_responses(layout, shard, requests, entries, match_indices)

    messages = vocabulary.select(*vocab_layout.fields).mapInArrow(
        send_vocabulary, MESSAGE_SCHEMA
    ), blocks.send(request_words)
    return [
        apply_per_shard(shards, partial(serve_word_requests, layout), *messages)
        for layout in response_layouts
    ]


def _build_responses(
    layout: RecordLayout,
    shard: int,
    requests: Records,
    entries: Records,
    match_indices: np.ndarray,
) -> pa.Table:
    """Respond to each request with its matching entry, or with zeros if its match index is -1."""
    return layout.pack(
        shard,
        requests["source"],
        **{name: np.append(entries[name], 0)[match_indices] for name in layout.fields},
    )


def _read_word_responses(
    layout: RecordLayout, tokens: Tokens, shards: int, inbox: pa.Table
) -> Records:
    return layout.answers(inbox, assign_shards(hash_strings(tokens.words), shards))


class _NgramLayouts(NamedTuple):
    entries: RecordLayout
    questions: RecordLayout
    answers: RecordLayout


def _build_ngram_layouts(n: int, order: int) -> _NgramLayouts:
    id_fields = dict.fromkeys(id_columns(n), np.int64)
    value_fields = _HISTORY_FIELDS if n < order else {"count": np.int64}
    return _NgramLayouts(
        RecordLayout(f"{n}-grams", **id_fields, **value_fields),
        RecordLayout(f"{n}-gram questions", **id_fields),
        RecordLayout(f"{n}-gram answers", **value_fields),
    )


def _row_keys(columns: list[np.ndarray]) -> np.ndarray:
    """Encode each row of ids as a single order-preserving integer key."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix > np.iinfo(np.int64).max:
            _, keys = arrays.distinct(keys)
        keys = keys * radix + column
    return keys


def _assign_ngram_shards(ids: Records, shards: int) -> np.ndarray:
    hash_terms = (
        column.view(np.uint64) * multiplier
        for column, multiplier in zip(ids.values(), arrays.hash_multipliers(len(ids)))
    )
    return assign_shards(sum(hash_terms), shards)


def _distinct_ngrams(
    tokens: Tokens, words: Records, n: int
) -> tuple[Records, np.ndarray, np.ndarray]:
    """Return the id columns of the distinct n-grams, and each occurrence's end position and n-gram index."""
    ids = words["w1"][tokens.numbers]
    end_positions = arrays.concat_ranges(
        tokens.offsets[:-1] + n - 2, np.maximum(np.diff(tokens.offsets) - (n - 2), 0)
    )
    first_indices, ngram_indices = arrays.distinct(
        _row_keys([ids[end_positions - lag] for lag in reversed(range(n))])
    )
    return (
        {
            name: ids[end_positions[first_indices] - n + position]
            for position, name in enumerate(id_columns(n), 1)
        },
        end_positions,
        ngram_indices,
    )


def _count_ngrams(n: int, block: Block, inbox: pa.Table) -> pa.Table:
    tokens = tokenize(block.texts)
    ids, _, ngram_indices = _distinct_ngrams(
        tokens, _read_word_responses(WORD_IDS, tokens, block.count, inbox), n
    )
    return _build_ngram_layouts(n, n).entries.pack(
        block.number,
        _assign_ngram_shards(ids, block.count),
        **ids,
        count=np.bincount(ngram_indices),
    )


def _sum_ngrams(n: int, _shard: int, inbox: pa.Table) -> pa.Table:
    partial_counts = _build_ngram_layouts(n, n).entries.unpack(inbox)
    first_indices, ngram_indices = arrays.distinct(
        _row_keys([partial_counts[name] for name in id_columns(n)])
    )
    ids = {name: partial_counts[name][first_indices] for name in id_columns(n)}
    return pa.table(
        ids
        | {
            "count": arrays.sum_by_group(
                ngram_indices, partial_counts["count"], len(first_indices)
            )
        }
    )


def _send_ngrams(
    n: int, order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        columns = {name: batch[name].to_numpy() for name in batch.column_names}
        targets = _assign_ngram_shards(
            {name: columns[name] for name in id_columns(n)}, shards
        )
        yield from _build_ngram_layouts(n, order).entries.pack(
            0, targets, **columns
        ).to_batches()


def _request_ngrams(order: int, shards: int, block: Block, inbox: pa.Table) -> pa.Table:
    tokens, messages = tokenize(block.texts), []
    words = _read_word_responses(WORD_IDS, tokens, shards, inbox)
    for n in range(2, order + 1):
        ids = _distinct_ngrams(tokens, words, n)[0]
        messages.append(
            _build_ngram_layouts(n, order).questions.pack(
                block.number, _assign_ngram_shards(ids, shards), **ids
            )
        )
    return pa.concat_tables(messages)


def _serve_ngram_requests(order: int, shard: int, inbox: pa.Table) -> pa.Table:
    messages = []
    for n in range(2, order + 1):
        layouts = _build_ngram_layouts(n, order)
        entries, requests = layouts.entries.unpack(inbox), layouts.questions.unpack(
            inbox
        )
        keys = _row_keys(
            [np.concatenate([entries[name], requests[name]]) for name in id_columns(n)]
        )
        entry_keys, request_keys = map(
            pa.array, np.split(keys, [len(entries["count"])])
        )
        match_indices = pc.index_in(request_keys, entry_keys).fill_null(-1).to_numpy()
        messages.append(
            _build_responses(layouts.answers, shard, requests, entries, match_indices)
        )
    return pa.concat_tables(messages)
