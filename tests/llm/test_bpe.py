import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from newsdwell.llm import bpe
from newsdwell.llm.queries import token_digests
from tests.llm.made_up import (
    documents,
    collect_sorted_by_place,
    make_edge_case_documents,
    generate_text,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　́aΣ1.'s",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def tokenizer(request, tokenizer_dir) -> Tokenizer:
    return bpe.load_tokenizer(f"{tokenizer_dir}/{request.param}")


def test_encode_and_decode_match_tokenizers_library(spark, tokenizer):
    rows = (
        [(n, generate_text(40, n)) for n in range(30)]
        + make_edge_case_documents()
        + [(31, "It's  <|endoftext|>A\n\n<|ENDOFTEXT|> 42")]
    )
    encoded_df = bpe.encode(documents(spark, rows), tokenizer, block_bytes=30_000)
    actual = collect_sorted_by_place(
        bpe.decode(encoded_df.withColumn("own_ids", encoded_df["ids"]), tokenizer)
    )
    for (doc_id, text), row in zip(rows, actual, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row["doc_id"], row["own_ids"], row["a.b"]) == (doc_id, ids, "extra")
        assert row["packed_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)


@settings(
    deadline=None,
    max_examples=300,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_tokens_do_not_span_word_boundaries(tokenizer, text):
    words, _ = bpe.split_words(pa.array([text]))
    per_word_ids = [
        token
        for word in words.to_pylist()
        for token in tokenizer.encode(word.decode()).ids
    ]
    assert per_word_ids == tokenizer.encode(text).ids


def test_decode_skips_unknown_ids_without_shuffle(spark, tokenizer):
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [10**6, 320, None, 321])], "place long, ids array<int>"
    )
    decoded_df = bpe.decode(ids_df.coalesce(1), tokenizer)
    assert [row["text"] for row in collect_sorted_by_place(decoded_df)] == [
        "",
        "",
        tokenizer.decode([320, 321]),
    ]
    assert (
        "hashpartitioning"
        not in decoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark, tokenizer_dir):
    tokenizer = bpe.load_tokenizer(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tokenizer_dir, tmp_path):
    modified_tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILES[1]}")
    modified_tokenizer.normalizer = normalizers.Prepend("_")
    modified_tokenizer.save(str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="word by word"):
        bpe.load_tokenizer(str(tmp_path / "changed.json"))


def test_token_digests_on_sample_corpus(spark, samples, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILES[0]}")
    expected = set()
    for row in pq.read_table(samples / "sf0.001" / "documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert (
        set(map(tuple, token_digests(spark, str(samples / "sf0.001")).collect()))
        == expected
    )
