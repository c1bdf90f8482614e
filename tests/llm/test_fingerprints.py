import numpy as np
import pytest
from pyspark.sql import functions as F

from newsdwell.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.made_up import (
    documents,
    collect_sorted_by_place,
    jaccard,
    make_edge_case_documents,
    generate_text,
    get_shingles,
)


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "place long, one string, other string",
    )
    fingerprints_df = fingerprinter.apply(
        fingerprinter.apply(pairs_df, "one", "one"), "other", "other"
    )
    similarity_df = fingerprints_df.withColumn(
        "near", fingerprinter.likeness("one", "other")
    )
    return np.array([row["near"] for row in collect_sorted_by_place(similarity_df)])


@pytest.mark.parametrize(
    ("fingerprinter", "spread"),
    [(Fingerprinter(), 0.06), (Fingerprinter(256, 1), 0.07)],
)
def test_jaccard_estimate_is_unbiased(spark, fingerprinter, spread):
    # Short texts leave nearly all bins empty, which exercises densification.
    sizes = [12] * 150 + [400] * 150
    pairs = [
        [
            f"{generate_text(n, seed)} {generate_text(n // 4, seed + offset)}"
            for offset in (1000, 2000)
        ]
        for seed, n in enumerate(sizes)
    ]
    exact = [jaccard(*(set(get_shingles(text)) for text in pair)) for pair in pairs]
    errors = estimate_similarities(spark, fingerprinter, pairs) - exact
    for group_errors in errors.reshape(2, -1):
        assert abs(group_errors.mean()) < 0.015
        assert group_errors.std() < spread


def test_unrelated_short_texts_have_low_similarity(spark):
    pairs = [(f"a{n}", f"b{n}") for n in range(600)] + [("Same  words", "same\nwords")]
    similarities = estimate_similarities(spark, Fingerprinter(), pairs)
    assert (
        similarities[:-1].max() < 0.06
        and similarities.min() == 0
        and similarities[-1] == 1
    )


def test_handles_edge_cases(spark):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(12_000, 9004) + " " + generate_text(3000, 1)),
    ]
    fingerprints_df = (
        Fingerprinter()
        .apply(documents(spark, rows))
        .withColumn("hex", as_hex("fingerprint"))
    )
    null_similarity = Fingerprinter().likeness(
        "fingerprint", F.lit(None).cast("array<long>")
    )
    actual = collect_sorted_by_place(
        fingerprints_df.withColumn("missing", null_similarity)
    )
    assert all(len(row["hex"]) == 256 and row["missing"] is None for row in actual)
    shingle_sets = [frozenset(get_shingles(text)) for _, text in rows]
    assert (
        len(set(zip(shingle_sets, (row["hex"] for row in actual))))
        == len(set(shingle_sets))
        == len({row["hex"] for row in actual})
    )
    assert Fingerprinter().apply(documents(spark, [])).collect() == []


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
