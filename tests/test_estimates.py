"""Tests that samples, splits and sketches stay within their error bounds and are independent of input order."""

import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.plans.interests.archive import DEVICE_QUANTILES
from newsdwell.plans.models.open_examples import balance_labels
from newsdwell.plans.reading.reach import build_daily_reach_sketches, estimate_reach
from newsdwell.plans.segments.trials import assign_ab_groups, trial_interest_labels
from newsdwell.plans.tastes.stored import assign_shards
from tests.compare import assert_same_rows, run_spec

EXAMPLE_COLUMNS = ["period_name", "device_id", "story_id", "label"]


@pytest.fixture(scope="module")
def reordered(rough, tmp_path_factory) -> str:
    """Write each edge-case table in reverse row order as a directory of three Parquet files."""
    target = tmp_path_factory.mktemp("reordered")
    for path in Path(rough).glob("*.parquet"):
        table = pq.read_table(path)
        (target / path.name).mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows)[::-1], 3)
        ):
            pq.write_table(
                table.take(row_indices), target / path.name / f"{file_index}.parquet"
            )
    return str(target)


@pytest.mark.parametrize(
    "name",
    [
        "experiment_sample",
        "device_vector_shards",
        "open_balanced_sample",
        "open_random_split",
        "device_kmeans",
        "open_forest_model",
        "open_neural_model",
    ],
)
def test_results_are_independent_of_input_order(finished, reordered, name):
    assert_same_rows(finished(name, reordered).table, finished(name).table)


def test_trial_samples_half_of_pool_into_balanced_arms(finished, rough):
    pool = run_spec("trial_pool", rough).to_pandas()
    job = finished("experiment_sample")
    assert job.frame.device_id.is_unique
    assert len(job.frame) == len(job.frame.merge(pool)) == math.ceil(len(pool) / 2)
    arm_stats = job.frame.groupby("arm").days_active.agg(["size", "mean"])
    assert list(arm_stats.index) == ["a", "b"] and np.ptp(arm_stats["size"]) <= 1
    assert (
        (arm_stats["mean"] - pool.days_active.mean()).abs()
        < 5 * pool.days_active.std() / arm_stats["size"] ** 0.5
    ).all()
    assert {path.name for path in job.root.glob("trial_audience/arm=*")} == {
        "arm=a",
        "arm=b",
    }


@pytest.mark.parametrize(
    ("pool_size", "expected"), [(0, ""), (1, "a"), (5, "aab"), (1_000, "aaabbb")]
)
def test_audience_size_is_half_of_pool_up_to_limit(spark, pool_size, expected):
    audience_df = assign_ab_groups(
        spark.range(pool_size).toDF("device_id"), largest_audience=6, seed=1
    )
    assert "".join(sorted(row.arm for row in audience_df.collect())) == expected


def test_trial_labels_match_audience_interest_labels(
    spark, finished, rough, run, tmp_path
):
    labels = run_spec("interest_stability_labels", rough).to_pandas()
    label_matrix = labels.pivot(
        index="device_id", columns="category", values="stability_label"
    )[list(CORE_CATEGORIES)]
    expected = (
        finished("experiment_sample")
        .frame[["device_id", "arm"]]
        .merge(label_matrix.reset_index(), "left")
    )
    actual = finished("trial_interest_labels").frame
    assert sorted(actual.fillna(9).to_numpy().tolist()) == sorted(
        expected.fillna(9).to_numpy().tolist()
    )

    audience_path = tmp_path / "audience.json"
    audience_path.write_text(
        '{"device_id": "edge", "arm": "b"}\n' * 2
        + '{"device_id": "unscored", "arm": "a"}\n'
    )
    labeled_rows = sorted(
        trial_interest_labels(spark, rough, run, str(audience_path)).collect()
    )
    assert labeled_rows == [("edge", "b", *[-2] * 10), ("unscored", "a", *[None] * 10)]


def test_shards_contain_each_active_vector_once(finished, rough):
    views = run_spec("english_views", rough).to_pandas()
    active_device_ids = views[
        views.event_date.astype(str).between("2024-03-11", "2024-03-21")
    ].device_id
    vectors = run_spec("stored_device_vectors", rough)
    job = finished("device_vector_shards")
    is_active = vectors["device_id"].to_pandas().isin(active_device_ids).tolist()
    assert_same_rows(job.table.drop_columns("shard_no"), vectors.filter(is_active))
    sizes = np.bincount(job.frame.shard_no)
    assert (
        len(sizes) == len(list(job.root.glob("device_vector_shards/shard_no=*"))) == 20
        and np.ptp(sizes) <= 1
    )


@pytest.mark.parametrize("row_count", [3, 20, 1_019])
def test_shard_sizes_differ_by_at_most_one(spark, row_count):
    shards = (
        assign_shards(spark.range(row_count), "id", 20).toArrow()["shard_no"].to_numpy()
    )
    sizes = np.bincount(shards, minlength=20)
    assert len(sizes) == 20 and sizes.sum() == row_count and np.ptp(sizes) <= 1


def test_balanced_sample_is_subset_of_training_set(finished, rough):
    training = (
        run_spec("open_training_set", rough).to_pandas().query("period_name == 'train'")
    )
    sample = finished("open_balanced_sample").frame
    assert len(sample) == len(sample.drop_duplicates().merge(training)) < len(training)
    assert sample.label.sum() == training.label.sum()


@pytest.mark.parametrize(
    ("ignored", "opened", "one_in"),
    [(9_500, 1_000, 9), (30, 50, 1), (40, 0, 1), (0, 40, 1)],
)
def test_balance_labels_downsamples_negatives_and_sets_class_weights(
    spark, ignored, opened, one_in
):
    row_id = F.col("id")
    examples_df = spark.range(ignored + opened).select(
        (row_id % 50).alias("device_id"),
        row_id.alias("story_id"),
        (row_id < opened).cast("int").alias("label"),
    )
    sample = balance_labels(examples_df, seed=1).toArrow().to_pandas()
    tolerance = 5 * math.sqrt(ignored / one_in) if one_in > 1 else 0
    assert sample.label.sum() == opened
    assert abs((sample.label == 0).sum() - ignored / one_in) <= tolerance
    class_counts = sample.label.map({0: ignored, 1: opened})
    np.testing.assert_allclose(
        sample.class_weight,
        (ignored + opened) / (sample.label.nunique() * class_counts),
    )


def test_random_split_keeps_all_examples_in_expected_proportions(finished, samples):
    data_dir = str(samples / "sf0.1")
    job = finished("open_random_split", data_dir)
    assert_same_rows(
        job.table.select(EXAMPLE_COLUMNS),
        run_spec("open_training_set", data_dir).select(EXAMPLE_COLUMNS),
    )
    for _, rows in job.frame.groupby("label"):
        is_fit = rows.split_name == "fit"
        for mask, fraction in (
            (is_fit, 0.7),
            (rows.in_sample, 0.1),
            (is_fit & rows.in_sample, 0.07),
        ):
            assert abs(mask.mean() - fraction) < 4 * math.sqrt(
                fraction * (1 - fraction) / len(rows)
            )


def test_device_quantiles_are_within_rank_error(finished, rough):
    values = run_spec("archived_score_values", rough).to_pandas().dropna()
    sorted_scores = values.groupby(["device_id", "score_name"]).score.agg(sorted)
    actual = finished("approx_score_quantiles").table.to_pylist()
    assert len(actual) == len(sorted_scores)
    for row in actual:
        scores = sorted_scores[row["device_id"], row["score_name"]]
        assert row["value_count"] == len(scores)
        for name, probability in DEVICE_QUANTILES.items():
            allowed_scores = [
                score
                for rank, score in enumerate(scores, 1)
                if abs(rank - probability * len(scores)) <= 1
            ]
            assert row[name] in allowed_scores


def test_reach_is_exact_for_small_audiences(finished, rough):
    assert_same_rows(
        finished("approx_story_reach").table, run_spec("exact_story_reach", rough)
    )


def test_reach_for_large_audience_is_within_tolerance_and_ignores_duplicates(spark):
    views_df = spark.range(300_000).selectExpr(
        "'viral' AS story_id",
        "date_add(DATE '2024-03-01', int(id % 7)) AS event_date",
        "string(id % 100000) AS device_id",
    )
    duplicated_df = views_df.union(views_df).repartition(5)
    original_row, duplicated_row = (
        estimate_reach(build_daily_reach_sketches(df)).first()
        for df in (views_df, duplicated_df)
    )
    assert (
        original_row.reach == duplicated_row.reach == pytest.approx(100_000, rel=0.04)
    )
    assert (original_row.views, original_row.day_count) == (300_000, 7)
