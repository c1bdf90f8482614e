import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsdwell.llm.arrays import sizes_to_offsets
from newsdwell.llm.queries import repeated_bytes
from newsdwell.llm.string_runs import front_code, merge_runs
from newsdwell.llm.suffix_dedup import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    collect_sorted_by_place,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
)

SHORT_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


def brute_force_dedup(rows, length):
    texts = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if first_doc_ids[data[start : start + length]] < doc_id:
                is_duplicate[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield {
            "n_bytes": len(data),
            "n_removed": is_duplicate.sum(),
            "spans": [{"start": start, "end": end} for start, end in spans],
            "kept": np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
        }


def make_overlapping_documents():
    """Build documents with overlapping excerpts, periodic and two-character patterns, and shared boilerplate."""
    rng = random.Random(1)
    source = generate_text(400, 1)

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([7, 30, 45, 47, 49, 50, 51, 120])]

    texts = [
        "".join(sample_substring() for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choices("a\0", [9, 1], k=rng.randint(40, 200))) for _ in range(60)
    ]
    texts += [
        f"{generate_text(2, n % 7)} a line that many pages have {generate_text(9, n % 5)}"
        * (1 + n % 3)
        for n in range(60)
    ]
    texts += [
        "ab" * 300,
        "x" * 400_000,
        "b" + "ab" * 40,
        generate_text(12_000, 9004)[30_000:40_000],
    ]
    return (
        list(zip(rng.sample(range(20_000), len(texts)), texts))
        + make_edge_case_documents()
    )


@pytest.mark.parametrize(("length", "hot_anchor"), [(50, 10_000), (50, 3), (9, 20)])
def test_dedup_matches_brute_force(spark, length, hot_anchor):
    rows = make_overlapping_documents()
    actual = collect_sorted_by_place(
        remove_duplicate_substrings(
            documents(spark, rows), length, hot_anchor=hot_anchor, block_bytes=110_000
        )
    )
    for (doc_id, _), row, expected in zip(
        rows, actual, brute_force_dedup(rows, length), strict=True
    ):
        assert {name: row[name] for name in expected} == expected
        assert (row["doc_id"], row["block"]) == (doc_id, "extra")


def test_dedup_respects_character_and_document_boundaries(spark):
    shared = "0123456789" * 5
    rows = [
        (1, f"é{shared}é"),
        (2, f"aĩ{shared}èb"),
        (3, "p" * 30),
        (4, "q" * 30),
        (5, "p" * 30 + "q" * 30),
    ]
    actual = collect_sorted_by_place(
        remove_duplicate_substrings(documents(spark, rows), whole_characters=True)
    )
    assert [row["kept"].decode() for row in actual] == [
        rows[0][1],
        "ab",
        *(text for _, text in rows[2:]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    assert [
        row["n_removed"]
        for row in collect_sorted_by_place(
            remove_duplicate_substrings(documents(spark, rows))
        )
    ] == [0] * len(rows)


@settings(deadline=None, database=None, suppress_health_check=list(HealthCheck))
@given(
    runs=st.lists(
        st.lists(SHORT_STRINGS, min_size=1, max_size=8).map(sorted), max_size=9
    )
)
def test_loser_tree_merges_front_coded_runs(runs):
    strings = [string for run in runs for string in run]
    run_offsets = sizes_to_offsets(list(map(len, runs)))
    prefix_lengths, suffixes = front_code(pa.array(strings, pa.binary()), run_offsets)
    order, lcp_lengths = merge_runs(
        run_offsets.tolist(), prefix_lengths.tolist(), suffixes.to_pylist()
    )
    merged = [strings[index] for index in order]
    assert merged == sorted(strings)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_repeated_bytes_matches_duckdb_on_sample_corpus(spark, samples):
    expected = run_duckdb_query("repeated_bytes", samples / "sf0.001")
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_bytes(spark, str(samples / "sf0.001")), expected)
