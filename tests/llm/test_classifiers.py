"""Tests for the quality and toxicity classifiers. All spam text and "offensive" words are synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from newsdwell.llm.boosting import Boosting
from newsdwell.llm.chains import (
    SparseRows,
    fit_chain,
    predict_out_of_fold,
    predict_chain,
)
from newsdwell.llm.corpus import sample_labelled_documents
from newsdwell.llm.quality import (
    FEATURE_NAMES,
    fit_quality,
    score_quality,
    extract_text_features,
)
from newsdwell.llm.queries import quality_scores, toxicity_scores, training_labels
from newsdwell.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.made_up import (
    documents,
    collect_sorted_by_place,
    make_edge_case_documents,
    generate_text,
)


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(matrix.shape, rows, columns, matrix[rows, columns])


def get_labeled_holdout(scores_df, data_dir):
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    return scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet"),
        on="doc_id",
        suffixes=("", "_label"),
    )


def test_text_features_match_known_values():
    features, empty_features = (
        dict(zip(FEATURE_NAMES, row))
        for row in extract_text_features(pa.array(["Go go go.\n| 42", ""]))
    )
    assert set(empty_features.values()) == {0}
    expected = {
        "bytes": 14,
        "words": 5,
        "symbols": 1 / 14,
        "mean_word_bytes": 2,
        "stuttered_words": 1 / 4,
    }
    expected |= {
        "distinct_words": 4 / 5,
        "commonest_word": 2 / 5,
        "finished_lines": 1 / 2,
        "one_byte_words": 1 / 5,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_boosting_learns_circular_boundary_and_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.1).astype(int)
    model = Boosting().fit(features[:2000], labels[:2000])
    assert ((model.predict(features[2000:]) > 0.5) == labels[2000:]).mean() > 0.96

    def get_leaf_value(row, root, node=0):
        if node >= 2**model.depth - 1:
            return model.values[root + node]
        goes_right = row[model.features[root + node]] > model.thresholds[root + node]
        return get_leaf_value(row, root, 2 * node + 1 + goes_right)

    roots = range(0, len(model.values), 31)
    margins = [
        model.bias + sum(get_leaf_value(row, root) for root in roots)
        for row in features[:20]
    ]
    assert model.predict(features[:20]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_quality_on_held_out_documents(spark, samples):
    holdout_pdf = get_labeled_holdout(
        quality_scores(spark, str(samples / "sf0.1")), samples / "sf0.1"
    )
    assert (holdout_pdf.predicted == (holdout_pdf.score >= 0.3)).all()
    assert (holdout_pdf.predicted == holdout_pdf.quality).groupby(
        holdout_pdf.quality
    ).mean().min() > 0.97


def test_toxicity_on_held_out_documents(spark, samples):
    holdout_pdf = get_labeled_holdout(
        toxicity_scores(spark, str(samples / "sf0.1")), samples / "sf0.1"
    )
    positive_rates = holdout_pdf.toxic.groupby(holdout_pdf.toxic_label).mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_training_labels_exclude_holdout_and_sample_size_is_capped(spark, samples):
    labels_df = training_labels(spark, str(samples / "sf0.01"))
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 for row in labels_df.collect())
    assert (
        sample_labelled_documents(
            documents(spark, [(n // 2, "a") for n in range(2000)]),
            labels_df,
            ["toxic"],
            25,
        ).count()
        == 25
    )


def test_quality_handles_edge_cases(spark):
    rows = [
        (n, generate_text(60, n) if n % 2 else f"spam{n}%% " * 40) for n in range(80)
    ] + make_edge_case_documents()
    label_rows = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (1, None),
        (3, 1),
        (9003, 1),
        (9003, 0),
        (9000, 0),
        (777, 1),
    ]
    labels_df = spark.createDataFrame(
        [(*label_row, "extra") for label_row in label_rows],
        "doc_id long, quality int, text string",
    )
    actual = collect_sorted_by_place(
        score_quality(
            documents(spark, rows), fit_quality(documents(spark, rows), labels_df)
        )
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    assert [round(row["score"]) for row in actual[:80]] == [n % 2 for n in range(80)]
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert len({(row["text"] or "", row["score"]) for row in actual}) == len(
        {text or "" for _, text in rows}
    )


def test_three_label_classifier_chain_handles_edge_cases(spark):
    rng = random.Random(0)
    rows = []
    label_rows = [(None, 1, 1, 1), (9003, None, 0, 0), (9000, 0, 0, 0), (9000, 0, 0, 0)]
    for n in range(400):
        is_insult, is_threat = rng.random() < 0.3, rng.random() < 0.3
        suffixes = (generate_text(1, 1000 + 4 * n + i) for i in range(4))
        toxic_words = [
            stem + suffix
            for stem, suffix in zip(
                ["Zorg"] * 2 * is_insult + ["blax"] * 2 * is_threat, suffixes
            )
        ]
        rows.append((n, " ".join([generate_text(50, n), *toxic_words])))
        label_rows.append(
            (n, int(is_insult), int(is_threat), int(is_insult and is_threat))
        )
    labels_df = spark.createDataFrame(
        label_rows[:304], "doc_id long, insult int, threat int, severe int"
    )
    docs_df = documents(spark, rows + make_edge_case_documents()).withColumnRenamed(
        "score", "threat_score"
    )
    actual = collect_sorted_by_place(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, labels_df, ["insult", "threat", "severe"])
        )
    )
    predicted = [
        tuple(round(row[f"{name}_score"]) for name in ("insult", "threat", "severe"))
        for row in actual
    ]
    assert predicted[300:] == [label_row[1:] for label_row in label_rows[304:]] + [
        (0, 0, 0)
    ] * len(make_edge_case_documents())


def test_models_handle_empty_training_data(spark):
    empty_df = documents(spark, [])
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality_model = fit_quality(empty_df, labels_df)
    toxicity_model = fit_toxicity(empty_df, labels_df, ["quality", "toxic"])
    assert (
        score_toxicity(score_quality(empty_df, quality_model), toxicity_model).collect()
        == []
    )
    (row,) = score_toxicity(
        score_quality(documents(spark, [(1, "text")]), quality_model), toxicity_model
    ).collect()
    assert (row.score, row.toxic_score) == (0.5, 0.5)


def test_out_of_fold_predictions_prevent_label_leakage():
    labels = np.arange(40) % 2
    folds = np.arange(40) // 10
    assert predict_out_of_fold(
        to_sparse_rows(np.eye(40)), labels, folds, 0.01
    ) == pytest.approx(0.5)
    first_weights, second_weights = fit_chain(
        to_sparse_rows(np.eye(40)), np.column_stack([labels, labels]), folds, 0.01
    )
    assert abs(first_weights[:40]).min() > 2 and abs(second_weights[-1]) < 0.01


def test_classifier_chain_learns_xor_from_earlier_predictions():
    features = np.random.default_rng(0).integers(2, size=(400, 2))
    labels = np.column_stack([features.min(axis=1), features.sum(axis=1) % 2])
    chain_weights = fit_chain(
        to_sparse_rows(features * 1.0), labels, np.arange(400) % 5, 0.05
    )
    assert (
        np.round(predict_chain(to_sparse_rows(features * 1.0), chain_weights)).T
        == labels
    ).all()
