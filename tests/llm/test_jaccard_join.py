import random
from itertools import combinations

import pytest

from newsdwell.llm.components import connected_components
from newsdwell.llm.jaccard_join import LshBanding, cluster_near_duplicates
from newsdwell.llm.queries import near_duplicate_classes
from tests.llm.made_up import (
    documents,
    replace_words,
    jaccard,
    make_edge_case_documents,
    generate_text,
    get_shingles,
)


def brute_force_jaccard_join(texts_by_id):
    shingle_sets = {
        doc_id: set(get_shingles(text)) for doc_id, text in texts_by_id.items()
    }
    degrees, clusters = dict.fromkeys(shingle_sets, 0), {
        doc_id: {doc_id} for doc_id in shingle_sets
    }
    for left_id, right_id in combinations(shingle_sets, 2):
        if jaccard(shingle_sets[left_id], shingle_sets[right_id]) >= 0.8:
            degrees[left_id], degrees[right_id] = (
                degrees[left_id] + 1,
                degrees[right_id] + 1,
            )
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return {(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets}


@pytest.mark.parametrize("tile_rows", [1024, 7])
def test_clusters_and_edge_counts_match_brute_force(spark, tile_rows):
    rng = random.Random(2)
    near_duplicates = [
        replace_words(
            generate_text(200, 2), rng.sample(range(200), rng.randint(1, 4)), f"c{n}"
        )
        for n in range(50)
    ]
    chain = [
        replace_words(generate_text(200, 3), range(0, 20 * step, 7))
        for step in range(10)
    ]
    at_threshold = [
        " ".join(generate_text(104, 4).split()[:num_words])
        for num_words in (104, 84, 67)
    ]
    texts = [
        *near_duplicates,
        *near_duplicates[:5] * 3,
        *chain,
        *at_threshold,
        "Few words",
        "few  words",
    ]
    texts += [generate_text(50, n) for n in range(5, 30)]
    rows = [
        *zip(rng.sample(range(5000), len(texts)), texts),
        *make_edge_case_documents(2000),
    ]
    rows += [
        (7000, near_duplicates[9]),
        (-9, near_duplicates[9]),
        (-9, near_duplicates[9]),
    ]

    actual = cluster_near_duplicates(
        documents(spark, rows), tile_rows=tile_rows
    ).collect()
    expected = brute_force_jaccard_join(
        {doc_id: text for doc_id, text in rows if doc_id is not None}
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = brute_force_jaccard_join(
        dict(
            spark.read.parquet(f"{data_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    assert any(degree for _, _, degree in expected)
    assert (
        set(map(tuple, near_duplicate_classes(spark, data_dir).collect())) == expected
    )


def test_chooses_most_selective_banding_for_target_recall():
    assert LshBanding.for_recall(0.8, 0.999, 160) == LshBanding(bands=23, rows=6)
    assert (
        max(LshBanding(22, 6).recall(0.8), LshBanding(160 // 7, 7).recall(0.8))
        < 0.999
        <= LshBanding(23, 6).recall(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.999, 8)


def test_each_long_chain_forms_one_connected_component(spark):
    ids = random.Random(0).sample(range(1000), 60)
    edges = [
        (max(pair), min(pair))
        for chain in (ids[:40], ids[40:])
        for pair in zip(chain, chain[1:])
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, root long")
        ).collect()
    )
    assert actual == {
        node: min(chain)
        for chain in (ids[:40], ids[40:])
        for node in chain
        if node != min(chain)
    }
