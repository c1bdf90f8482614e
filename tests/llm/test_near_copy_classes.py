"""Test that near-duplicate clustering without edge counts matches a brute-force join at subquadratic cost."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsdwell.llm import jaccard_join
from newsdwell.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.llm.made_up import documents, replace_words, generate_text, get_shingles


@pytest.fixture
def texts_sent(monkeypatch) -> list[int]:
    """Record the number of texts shuffled to tiles in each pass."""
    shuffle_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(assignments_df, *args):
        shuffle_counts.append(
            assignments_df.agg(
                F.sum(F.col("last_met") - F.col("first_met") + 1)
            ).first()[0]
        )
        return original_tiles(assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return shuffle_counts


def brute_force_classes(rows) -> dict[int, int]:
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [(doc_id, set(get_shingles(text))) for doc_id, text in rows], 2
    ):
        if clusters[left_id] != clusters[right_id] and len(
            left_set & right_set
        ) >= 0.8 * len(left_set | right_set):
            min_root, max_root = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in clusters.items()
            }
    return clusters


def test_finds_edges_between_distant_sub_buckets(spark, texts_sent):
    base_text = generate_text(400, 1)
    dense_cluster = [replace_words(base_text, [5 + 9 * n]) for n in range(40)]
    # Each outlier matches only its bridge into the cluster; texts in an isolated pair match only each other.
    bridges = [replace_words(base_text, range(10 + 6 * n, 250, 60)) for n in range(8)]
    outliers = [
        f"{bridge} {generate_text(80, 100 + n)}" for n, bridge in enumerate(bridges)
    ]
    isolated_pairs = [
        f"{base_text} {generate_text(120, 200 + n // 2)} twin{n}" for n in range(16)
    ]
    rows = list(
        enumerate(
            [*outliers[:4], *isolated_pairs, *dense_cluster, *bridges, *outliers[4:]]
        )
    )
    expected = brute_force_classes(rows)
    assert len(set(expected.values())) == 9

    clusters_df = cluster_near_duplicates(
        documents(spark, rows), tile_rows=3, count_links=False
    )
    assert dict(clusters_df.collect()) == expected
    assert len(texts_sent) == 2


def test_dense_cluster_replicates_each_text_to_few_tiles(spark, texts_sent):
    rows = [(n, f"{generate_text(300, 1)} copy{n}") for n in range(600)]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), tile_rows=20, count_links=False
    )
    assert dict(clusters_df.collect()) == dict.fromkeys(range(600), 0)

    # Clustering compares each text with 3 of its bucket's 30 sub-buckets; counting edges requires all 30.
    cluster_near_duplicates(documents(spark, rows), tile_rows=20)
    shuffled_without_counts, shuffled_with_counts = texts_sent
    assert shuffled_without_counts / shuffled_with_counts == pytest.approx(
        3 / 30, rel=0.1
    )


def test_deduplicates_rows_with_map_column(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (2, "A b"), (None, "c")])
    with_map_df = docs_df.select(
        "doc_id", "text", F.create_map(F.lit("k"), "text").alias("row")
    )
    assert sorted(drop_near_duplicates(with_map_df).collect(), key=str) == [
        (1, "a b", {"k": "a b"}),
        (None, "c", {"k": "c"}),
    ]
