import random
import re

import numpy as np
import pytest

from newsdwell.llm.decontamination import mark_contamination
from newsdwell.llm.queries import benchmark_contamination
from newsdwell.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    ascii_lower,
    documents,
    collect_sorted_by_place,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_contamination(text, items):
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_normalized_words(item)) for item_id, item in items
    ):
        ngram_size = min(len(item), 10)
        ngrams = {
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "items": sorted(matched_ids),
        "contaminated": bool(matched_positions),
    }


@pytest.mark.parametrize("portion_bytes", [1 << 20, 500])
def test_contamination_matches_brute_force(spark, portion_bytes):
    rng = random.Random(3)
    question = generate_text(30, 2)
    items = [
        (10, question),
        (9, question),
        (9, question),
        (2, "Ka, lo!"),
        (2, "漢字"),
        (None, "mi mi mi"),
    ]
    items += [
        (4, None),
        (5, "?"),
        (6, generate_text(12_000, 9004)[-150:]),
        (7, " ".join(rng.choices("ab", k=40))),
    ]
    excerpts = [
        " ".join(question.split()[start:stop])
        for start, stop in [(0, 9), (9, 19), (20, 30), (0, 5), (5, 10)]
    ]
    texts = [*excerpts, "--".join(question.split()).title(), "mi mi mi mi"]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_df = mark_contamination(
        documents(spark, rows), benchmark_df, portion_bytes=portion_bytes
    )
    for (doc_id, text), row in zip(
        rows, collect_sorted_by_place(result_df), strict=True
    ):
        expected = brute_force_contamination(text, items) | {
            "doc_id": doc_id,
            "text": text,
        }
        assert {name: row[name] for name in expected} == expected


def test_empty_tables(spark):
    (row,) = mark_contamination(
        documents(spark, [(1, "two words")]), spark.createDataFrame([], ITEMS_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert (
        mark_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_shift_table_prunes_most_positions():
    symbols = np.random.default_rng(0).integers(1000, size=100_000)
    matcher = WuManber(
        np.stack([symbols[start : start + 10] for start in (0, 250, 99_990)])
    )
    assert sorted(zip(*matcher.search(symbols))) == [(0, 0), (250, 1), (99_990, 2)]
    assert len(matcher.unskipped(symbols)) < 1000


def test_sample_corpus_matches_reference_query(spark, samples):
    expected = run_duckdb_query("benchmark_contamination", samples / "sf0.001")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, str(samples / "sf0.001")), expected)
