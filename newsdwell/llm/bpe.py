"""Byte-pair encoding (BPE) over deduplicated words, and decoding via a join with the vocabulary.

Words repeat heavily in a corpus, so the BPE merges are applied only once per distinct word:

1. Each block splits its texts into words and hash-partitions the distinct words across shards.
2. Each shard deduplicates the words it receives, encodes them, and returns their token ids.
3. Each block joins the token ids back to the original word positions.

A word is shuffled at most once per block, regardless of its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from newsdwell.llm.arrays import chunk_slices, assign_shards
from newsdwell.llm.blocks import BLOCK_BYTES, Block, Blocks
from newsdwell.llm.corpus import sanitized_text
from newsdwell.llm.memory import release_memory, releasing
from newsdwell.llm.parcels import RecordLayout, Records, apply_per_shard
from newsdwell.llm.texts import (
    binary_array,
    byte_class,
    flatten_strings,
    hash_strings,
    in_byte_class,
)

WORDS = RecordLayout("words", word=bytes)
TOKEN_IDS = RecordLayout("word ids", packed_ids=bytes)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BYTES_PER_CALL = 1 << 15
_TOKENS_PER_ROW = 8
_WHITESPACE = byte_class(rb"[ \t\n\r]")
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = byte_class(rb"[\x80\x81\x9A\xC2]")


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Raise ``ValueError`` if tokens can span words."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    sample_text = "  ".join(
        ["It's one of the  best,\n\nin\t2024.\n", *added_tokens, "end "]
    )
    words, _ = split_words(pa.array([sample_text]))
    per_word_ids = np.frombuffer(
        b"".join(_encode_words(tokenizer, words).to_pylist()), _TOKEN_ID_DTYPE
    )
    if (
        per_word_ids.tolist()
        != tokenizer.encode(sample_text, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not encode a text word by word")
    return tokenizer


def encode(
    documents: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and ``packed_ids``, the same ids as little-endian 32-bit integers.

    No BOS or EOS token is added. Null or empty texts produce no ids, and long texts are not truncated.
    Returns one row per input row, even if ``doc_id`` is duplicated or null.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    blocks = Blocks(documents.withColumn("text", sanitized_text()), block_bytes)
    responses = apply_per_shard(
        blocks.count,
        partial(_encode_shard, broadcast_tokenizer),
        blocks.send(_request_token_ids),
    )
    return blocks.finish(
        _assemble_token_ids, "ids array<int>, packed_ids binary", responses
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string. The
    fixed-size vocabulary is broadcast, so the join preserves token order and avoids a shuffle.
    """
    token_to_id = tokenizer.get_vocab()
    vocab_table = pa.table(
        {"id": pa.array(token_to_id.values(), pa.int32()), "piece": list(token_to_id)}
    )
    vocabulary = F.broadcast(encoded.sparkSession.createDataFrame(vocab_table))

    # Keep several consecutive tokens per row and join once for each, since rows cost more than lookups.
    passthrough = F.struct("*").withField("text", F.lit(False)).dropFields("ids")
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(_TOKENS_PER_ROW)
    )
    joined = encoded.select(passthrough.alias("others"), "ids").withColumn(
        "start", F.explode(starts)
    )
    piece_cols = [f"piece_{offset}" for offset in range(_TOKENS_PER_ROW)]
    for offset, piece_col in enumerate(piece_cols):
        tokens = joined.withColumn("id", F.get("ids", F.col("start") + offset))
        joined = tokens.join(vocabulary, "id", "left").withColumnRenamed(
            "piece", piece_col
        )
    # Only a document's first row carries the passthrough columns, which also marks the document boundary.
    first_row_passthrough = F.when(F.col("start") == 0, F.col("others"))
    joined = joined.select(
        first_row_passthrough.alias("others"), F.array(*piece_cols).alias("pieces")
    )
    schema = StructType([joined.schema["others"], StructField("text", StringType())])
    decoded = joined.mapInArrow(partial(_decode_batches, tokenizer.decoder), schema)
    return decoded.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts before each whitespace run. Return the words, with leading whitespace, and per-text offsets."""
    data, offsets = flatten_strings(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_byte_class(data[1:], _WHITESPACE) & (data[:-1] > ord(" "))
    is_boundary[2:-1] &= ~in_byte_class(data[:-2], _MULTIBYTE_SPACE_BYTES)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_array(data, starts), np.searchsorted(starts, offsets)


def _encode_words(tokenizer: Tokenizer, words: pa.BinaryArray) -> pa.BinaryArray:
    packed = []
    for chunk in chunk_slices(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL):
        strings = words[chunk].view(pa.string()).to_pylist()
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(strings) + 1))
        packed.append(
            binary_array(
                np.array(encoding.ids, _TOKEN_ID_DTYPE),
                offsets * _TOKEN_ID_DTYPE.itemsize,
            )
        )
    return pa.concat_arrays(packed)


def _build_word_table(block: Block) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Dictionary-encode a block into distinct words (sorted for compression), word indices and per-text offsets."""
    words, offsets = split_words(block.texts)
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return (
        encoded.dictionary.take(order),
        np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()],
        offsets,
    )


@releasing
def _request_token_ids(block: Block) -> pa.Table:
    words, _, _ = _build_word_table(block)
    return WORDS.pack(
        block.number, assign_shards(hash_strings(words), block.count), word=words
    )


@releasing
def _encode_shard(tokenizer: Broadcast, shard: int, inbox: pa.Table) -> pa.Table:
    requests = WORDS.unpack(inbox)
    encoded = requests["word"].dictionary_encode()
    packed_ids = _encode_words(tokenizer.value, encoded.dictionary)
    return TOKEN_IDS.pack(
        shard, requests["source"], packed_ids=packed_ids.take(encoded.indices)
    )


@releasing
def _assemble_token_ids(block: Block, inbox: pa.Table) -> Records:
    words, word_indices, word_offsets = _build_word_table(block)
    responses = TOKEN_IDS.answers(
        inbox, assign_shards(hash_strings(words), block.count)
    )
    data, offsets = flatten_strings(responses["packed_ids"].take(word_indices))
    offsets = offsets[word_offsets]
    ids = pa.ListArray.from_arrays(
        pa.array(offsets // _TOKEN_ID_DTYPE.itemsize, pa.int32()), data.view("<i4")
    )
    return {"ids": ids, "packed_ids": binary_array(data, offsets)}


def _decode_batches(
    decoder: Decoder | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_document(batches):
        doc_starts = (
            pc.indices_nonzero(batch["others"].is_valid()).to_numpy().astype(np.int64)
        )
        flat_pieces = batch["pieces"].flatten()
        offsets = np.append(doc_starts, len(batch)) * _TOKENS_PER_ROW
        offsets -= np.searchsorted(
            pc.indices_nonzero(flat_pieces.is_null()).to_numpy(), offsets
        )
        pieces = pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_pieces.drop_null()
        )
        texts = (
            pc.binary_join(pieces, " ")
            if decoder is None
            else pa.array(map(decoder.decode, pieces.to_pylist()))
        )
        yield pa.record_batch(
            {"others": batch["others"].take(doc_starts), "text": texts}
        )
    release_memory()


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches on document boundaries so that no document spans two batches."""
    pending = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["others"].is_valid())
        if pending and len(doc_starts):
            split_index = doc_starts[-1].as_py()
            yield pa.concat_batches([*pending, batch[:split_index]])
            pending, batch = [], batch[split_index:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
