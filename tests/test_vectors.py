"""Tests for projections, nearest neighbors and clustering against brute-force NumPy implementations."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from newsdwell import Run, Tables
from newsdwell.operators import neighbors
from newsdwell.operators.neighbors import nearest_neighbors
from newsdwell.operators.projection import principal_axes
from newsdwell.operators.vector_sums import count_and_total, sum_vectors
from newsdwell.plans.clusters import refresh
from newsdwell.plans.serving import get_or_create_device_store
from newsdwell.sinks.outputs import Outputs
from tests.compare import assert_same_rows, run_spec


def to_matrix(table: pa.Table, column: str = "embedding") -> np.ndarray:
    return np.array(table.sort_by(table.column_names[0])[column].to_pylist())


def create_embeddings_df(spark, matrix: np.ndarray):
    ids = [f"v{index:05d}" for index in range(len(matrix))]
    return spark.createDataFrame(
        pa.table({"id": ids, "embedding": matrix.tolist()})
    ).repartition(5)


def compute_truncated_svd(
    matrix: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    sign_normalized = [
        component * np.sign(max(component, key=abs))
        for component in components[:num_components]
    ]
    return np.array(sign_normalized).T, singular_values[:num_components]


def compute_cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimensions", [3, 131])
def test_weighted_sums_of_low_and_high_dimensional_vectors(spark, dimensions):
    matrix = np.random.default_rng(6).normal(size=(30, dimensions))
    df = create_embeddings_df(spark, matrix).selectExpr(
        "*", "int(right(id, 2)) % 2 AS side", "embedding[0] AS weight"
    )
    for side, count, total_weight, vector_sum in sum_vectors(
        df, ["side"], dimensions, "weight"
    ).collect():
        group_vectors = matrix[side::2]
        assert (count, total_weight) == (15, pytest.approx(group_vectors[:, 0].sum()))
        np.testing.assert_allclose(vector_sum, group_vectors[:, 0] @ group_vectors)
    count, vector_sum = count_and_total(df.where("side > 1"), dimensions)
    assert (count, vector_sum.tolist()) == (0, [0] * dimensions)


def test_whitened_story_vectors_match_numpy_svd(finished, rough):
    vectors = to_matrix(run_spec("story_vectors", rough))
    components, singular_values = compute_truncated_svd(vectors, 16)
    whitened = (vectors - vectors.mean(axis=0)) @ components / singular_values
    job = finished("whitened_story_vectors")
    expected = whitened / np.linalg.norm(whitened, axis=1, keepdims=True)
    np.testing.assert_allclose(to_matrix(job.table), expected, atol=1e-9)
    csv_vectors = (
        job.read_csv("whitened_story_vectors").set_index("story_id").sort_index()
    )
    np.testing.assert_allclose(csv_vectors, to_matrix(job.table))


def test_device_components_match_numpy_svd(finished, rough):
    vectors = to_matrix(run_spec("stored_device_vectors", rough))
    actual = to_matrix(finished("device_vector_components").table, "components")
    np.testing.assert_allclose(
        actual, vectors @ compute_truncated_svd(vectors, 10)[0], atol=1e-9
    )


def whiten(spark, matrix: np.ndarray) -> np.ndarray:
    vectors_df = create_embeddings_df(spark, matrix)
    return to_matrix(
        vectors_df.withColumn(
            "embedding", principal_axes(vectors_df, 3, 2).whitened()
        ).toArrow()
    )


def test_whitening_is_invariant_to_large_offset(spark):
    matrix = np.random.default_rng(1).normal(size=(200, 3)) * [3, 2, 1]
    np.testing.assert_allclose(
        whiten(spark, matrix + 1e7), whiten(spark, matrix), atol=1e-6
    )


def test_whitening_maps_zero_variance_components_to_zero(spark):
    assert whiten(spark, np.array([[1.0, 2, 3]])).tolist() == [[0, 0]]
    assert whiten(spark, np.array([[0.1, 0.2, 0.3]] * 3)).tolist() == [[0, 0]] * 3
    assert whiten(spark, np.array([[1.0, 2, 3], [1, 5, 4]])).tolist() == [
        [-1, 0],
        [1, 0],
    ]


@pytest.mark.parametrize("cell_size", [1_000, 8])
def test_exact_neighbors_across_tiles_with_duplicates_and_ties(spark, cell_size):
    rng = np.random.default_rng(2)
    distinct = rng.normal(size=(150, 6))
    matrix = rng.permutation(
        np.vstack(
            [distinct, [distinct[0]] * 90, distinct[1] * np.arange(2, 9)[:, np.newaxis]]
        )
    )
    similarities = compute_cosine_similarities(matrix)
    np.fill_diagonal(similarities, -2)
    expected = np.argsort(-similarities.round(9), axis=1, kind="stable")[:, :4]
    neighbors_df = nearest_neighbors(
        create_embeddings_df(spark, matrix), 4, cell_size=cell_size, tile_side=25
    )
    actual = neighbors_df.toArrow().to_pandas().sort_values(["id", "neighbor_rank"])
    assert actual.other_id.str[1:].astype(int).tolist() == expected.ravel().tolist()
    np.testing.assert_allclose(
        actual.cosine, np.take_along_axis(similarities, expected, axis=1).ravel()
    )


def validate_and_compute_recall(
    actual: pd.DataFrame, ids: list[str], matrix: np.ndarray
) -> float:
    """Validate the similarities, uniqueness and ranking of a nearest neighbor result, and return recall@10."""
    similarities = compute_cosine_similarities(matrix)
    np.fill_diagonal(similarities, -2)
    query_indices, neighbor_indices = (
        pd.Index(ids).get_indexer(actual[column]) for column in ("id", "other_id")
    )
    np.testing.assert_allclose(
        actual.cosine, similarities[query_indices, neighbor_indices], atol=1e-12
    )
    assert not actual.duplicated(["id", "other_id"]).any()
    ranked = actual.sort_values("neighbor_rank").groupby("id")
    assert (ranked.cumcount() + 1).equals(
        ranked.obj.neighbor_rank.astype(int)
    ) and ranked.cosine.diff().max() <= 1e-9
    top_10_thresholds = np.sort(similarities, axis=1)[:, -10]
    return (actual.cosine >= top_10_thresholds[query_indices] - 1e-9).sum() / (
        10 * len(ids)
    )


def test_exact_search_prunes_distant_cells_for_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    query_dfs = []
    best_per_tile = neighbors._best_per_tile
    matrix = (
        np.repeat(rng.normal(size=(12, 20)), 50, axis=0)
        + rng.normal(size=(600, 20)) / 20
    )
    monkeypatch.setattr(
        neighbors,
        "_best_per_tile",
        lambda *args: query_dfs.append(args[0]) or best_per_tile(*args),
    )
    actual = (
        nearest_neighbors(create_embeddings_df(spark, matrix), 10, cell_size=50)
        .toArrow()
        .to_pandas()
    )
    assert validate_and_compute_recall(actual, sorted(actual.id.unique()), matrix) == 1
    assert sum(query_df.count() for query_df in query_dfs) < 600 * 12 / 3


def test_query_vector_is_shuffled_once_per_cell_group_regardless_of_cells_probed(
    spark, monkeypatch
):
    matrix = np.random.default_rng(7).normal(size=(900, 30))
    query_dfs = []
    best_per_tile = neighbors._best_per_tile
    monkeypatch.setattr(
        neighbors,
        "_best_per_tile",
        lambda *args: query_dfs.append(args[0]) or best_per_tile(*args),
    )
    actual = (
        nearest_neighbors(create_embeddings_df(spark, matrix), 10, cell_size=3)
        .toArrow()
        .to_pandas()
    )
    assert validate_and_compute_recall(actual, sorted(actual.id.unique()), matrix) == 1
    assert sum(query_df.count() for query_df in query_dfs) <= 900 * 17


def squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (matrix**2).sum(axis=1, keepdims=True)
        - 2 * matrix @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def converged_kmeans_cost(matrix: np.ndarray, num_clusters: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = matrix[rng.integers(len(matrix), size=1)]
    while len(centroids) < num_clusters:
        min_distances = squared_distances(matrix, centroids).min(axis=1)
        candidates = matrix[
            rng.choice(len(matrix), 5, p=min_distances / min_distances.sum())
        ]
        costs = np.minimum(
            squared_distances(matrix, candidates), min_distances[:, np.newaxis]
        ).sum(axis=0)
        centroids = np.vstack([centroids, candidates[costs.argmin()]])
    for _ in range(50):
        centroids = (
            pd.DataFrame(matrix)
            .groupby(squared_distances(matrix, centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(matrix, centroids).min(axis=1).sum()


def check_clustering(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Check the quality of the cluster labels, and return each vector's squared distance to its centroid."""
    num_clusters = min(math.ceil(len(matrix) / 10), 200)
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    assert (
        set(unique_labels) <= set(range(num_clusters))
        and len(unique_labels) >= num_clusters / 2
    )
    distances = squared_distances(
        matrix, pd.DataFrame(matrix).groupby(assignments).mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(matrix)), assignments]
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.9
    assert assigned_distances.sum() <= 1.25 * min(
        converged_kmeans_cost(matrix, num_clusters, seed) for seed in range(10)
    )
    return assigned_distances


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "rough"])
def test_kmeans_cost_is_near_best_of_ten_reference_runs(finished, samples, rough, size):
    data_dir = rough if size == "rough" else str(samples / size)
    job = finished("device_kmeans", data_dir)
    expected_distances = check_clustering(
        to_matrix(run_spec("stored_device_vectors", data_dir)),
        to_matrix(job.table, "cluster_id"),
    )
    np.testing.assert_allclose(
        to_matrix(job.table, "squared_distance"), expected_distances, atol=1e-12
    )


def test_refresh_clusters_new_vectors_with_stable_cluster_ids(
    finished, rough, tables_of
):
    job = finished("cluster_refresh_run")
    vectors = to_matrix(run_spec("notification_device_vectors", rough))
    check_clustering(vectors, to_matrix(job.table, "model_cluster_id"))

    current_assignments = pq.read_table(
        Path(rough, "device_store.parquet"), columns=["device_id", "cluster_id"]
    )
    new_assignments = job.table.select(
        ["device_id", "model_cluster_id"]
    ).rename_columns(["device_id", "fresh_cluster_id"])
    data_dir = tables_of(
        device_store=current_assignments.join(
            new_assignments, "device_id", join_type="full outer"
        ).to_pylist()
    )
    compared_columns = ["device_id", "cluster_id", "is_written"]
    expected = run_spec("cluster_membership_upsert", data_dir).join(
        new_assignments, "device_id", join_type="left semi"
    )
    assert_same_rows(
        job.table.select(compared_columns), expected.select(compared_columns)
    )


def test_resumed_refresh_matches_uninterrupted_run(
    spark, finished, rough, run, monkeypatch
):
    def fail_publish(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(refresh, "publish_open_rates", fail_publish)
        refresh.cluster_refresh_run(spark, rough, run)

    baseline_job = finished("cluster_refresh_run")
    assert_same_rows(refresh.cluster_refresh_run(spark, rough, run), baseline_job.table)
    resumed_df, expected_df = (
        get_or_create_device_store(
            Tables(spark, rough), Outputs(spark, Run(output_root=str(root)))
        ).read()
        for root in (run.output_root, baseline_job.root)
    )
    assert (
        resumed_df.exceptAll(expected_df).isEmpty()
        and resumed_df.count() == expected_df.count()
    )
    assert (
        refresh.cluster_refresh_run(spark, rough, run, max_clusters=2)
        .toPandas()
        .model_cluster_id.nunique()
        == 2
    )
