"""Tests that models beat their baselines on held-out data and handle insufficient training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from newsdwell import Run
from newsdwell.operators.learning import build_mlp_pipeline
from newsdwell.operators.metrics import per_class_metrics, roc_curve
from newsdwell.plans.models.levels import predict_levels
from newsdwell.plans.models.open_models import open_logistic_model, fit_and_score_opens
from newsdwell.plans.models.read_time import predict_seconds
from tests.compare import assert_same_rows, run_spec


@pytest.fixture(scope="module")
def large(samples) -> str:
    return str(samples / "sf0.1")


def area_under_curve(df: pd.DataFrame) -> float:
    opens = df.label.sum()
    return (df.open_score.rank()[df.label == 1].sum() - opens * (opens + 1) / 2) / (
        opens * (len(df) - opens)
    )


def rmse(actual, predicted) -> float:
    return np.sqrt(np.mean((actual - predicted) ** 2))


def assert_one_row_per_example(job, examples) -> None:
    common_columns = [
        name for name in job.table.column_names if name in examples.column_names
    ]
    assert_same_rows(job.table.select(common_columns), examples.select(common_columns))


@pytest.mark.parametrize(
    ("name", "least_area"),
    [
        ("open_logistic_model", 0.62),
        ("open_neural_model", 0.57),
        ("open_forest_model", 0.55),
    ],
)
def test_open_models_meet_minimum_auc_on_test_period(finished, large, name, least_area):
    job = finished(name, large)
    assert_one_row_per_example(job, run_spec("open_training_set", large))
    assert job.frame.open_score.between(0, 1).all()
    assert (job.frame.prediction == (job.frame.open_score > 0.5)).all()
    test_df = job.frame.query("period_name == 'test'")
    assert area_under_curve(test_df) >= least_area
    report = job.read_json(f"reports/{name}").set_index("period_name")
    assert report.true_pos["test"] == (test_df.label & test_df.prediction).sum()
    assert report.accuracy["test"] == pytest.approx(
        (test_df.label == test_df.prediction).mean()
    )


def test_class_weights_balance_labels_like_sampling(spark, large, run):
    scored_df = (
        open_logistic_model(spark, large, run, weigh_classes=True).toArrow().to_pandas()
    )
    mean_by_label = (
        scored_df.query("period_name == 'train'").groupby("label").open_score.mean()
    )
    assert mean_by_label.mean() == pytest.approx(0.5, abs=0.01)
    assert area_under_curve(scored_df.query("period_name == 'test'")) >= 0.62


def test_roc_auc_matches_model_scores(finished, large):
    scores = finished("open_logistic_model", large).frame
    for period, curve in finished("open_logistic_roc", large).frame.groupby(
        "period_name"
    ):
        assert curve.area.to_numpy() == pytest.approx(
            area_under_curve(scores[scores.period_name == period]), abs=1e-3
        )


def test_roc_points_and_auc_with_tied_scores(spark):
    scores = [("all", 1.0, 1), ("all", 0.6, 1), ("all", 0.5, 0), ("all", 0.1, 0)]
    roc_df = roc_curve(
        spark.createDataFrame(scores, "part string, score double, label int"),
        "part",
        "score",
        steps=2,
    )
    points = sorted(map(tuple, roc_df.drop("part").collect()))
    assert points == [(0, 1, 1, 0.875), (0.5, 1, 0.5, 0.875), (1, 0.5, 0, 0.875)]


@pytest.mark.parametrize("name", ["read_time_linear_models", "read_time_tree_models"])
def test_read_time_models_beat_training_mean_baseline(finished, large, name):
    job = finished(name, large)
    assert_one_row_per_example(job, run_spec("read_time_examples", large))
    report = job.read_json(f"reports/{name}").set_index(["model", "period_name"])
    training_mean = job.frame.query("period_name == 'train'").seconds.mean()
    for period, period_df in job.frame.groupby("period_name"):
        for model in period_df.columns[-2:]:
            model_rmse = rmse(period_df.seconds, period_df[model])
            assert model_rmse < rmse(period_df.seconds, training_mean)
            assert report.rmse[model, period] == pytest.approx(model_rmse)
            assert report.r_squared[model, period] == pytest.approx(
                1 - model_rmse**2 / period_df.seconds.var(ddof=0)
            )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_least_squares_is_optimal_with_collinear_features(finished, samples, size):
    train_df = (
        run_spec("read_time_examples", str(samples / size))
        .to_pandas()
        .query("period_name == 'train'")
    )
    design_matrix = np.column_stack(
        [np.vstack(train_df.features), np.ones(len(train_df))]
    )
    optimal_rmse = rmse(
        train_df.seconds,
        design_matrix @ np.linalg.lstsq(design_matrix, train_df.seconds)[0],
    )
    predictions_df = finished(
        "read_time_linear_models", str(samples / size)
    ).frame.query("period_name == 'train'")
    assert (
        rmse(predictions_df.seconds, predictions_df.plain_seconds)
        <= 1.01 * optimal_rmse + 0.01
    )


@pytest.mark.parametrize(
    ("name", "actual", "predicted", "least_gain"),
    [
        ("level_classifier", "interest_level", "predicted_level", 0.05),
        ("article_category_classifier", "category", "predicted_category", 0.3),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    finished, large, name, actual, predicted, least_gain
):
    predictions_df = finished(name, large).frame
    test_df = predictions_df.query("split_name == 'test'")
    majority_class = predictions_df.query("split_name == 'train'")[actual].mode()[0]
    assert (test_df[predicted] == test_df[actual]).mean() >= (
        test_df[actual] == majority_class
    ).mean() + least_gain


def test_levels_are_predicted_for_every_example(finished, large):
    assert_one_row_per_example(
        finished("level_classifier", large), run_spec("level_examples", large)
    )


def test_cross_validation_holds_out_each_training_read_once_per_network(
    finished, rough
):
    train_df = (
        run_spec("level_examples", rough).to_pandas().query("split_name == 'train'")
    )
    cv_results = finished("level_network_comparison").frame
    assert cv_results.groupby("network").row_count.sum().to_dict() == {
        "wide": len(train_df),
        "deep": len(train_df),
    }
    assert (
        len(cv_results) == 6
        and cv_results.accuracy.mean() > 1 / train_df.interest_level.nunique()
    )


def test_per_class_metrics(spark):
    rows = [("all", "a", "a"), ("all", "a", "b"), ("all", "b", None), ("all", "c", "b")]
    predictions_df = spark.createDataFrame(
        rows, "part string, real string, said string"
    )
    metrics_df = per_class_metrics(predictions_df, "part", "real", "said")
    assert sorted(map(tuple, metrics_df.drop("part").collect())) == [
        ("a", 1, 0, 1, 1.0, 0.5, 2 / 3),
        ("b", 0, 2, 1, 0.0, 0.0, 0.0),
        ("c", 0, 0, 1, None, 0.0, 0.0),
    ]


@pytest.fixture
def examples(spark):
    train_rows = [
        ("train", "d", str(x), 2.0 * x + 1, 1, "low", [float(x)]) for x in range(5)
    ]
    return spark.createDataFrame(
        [*train_rows, ("test", "d", "far", -50.0, 0, "high", [10.0])],
        """period_name string, device_id string, story_id string, seconds double, label int,
           interest_level string, features array<double>""",
    )


def test_held_out_rows_do_not_leak_into_training(examples):
    predictions_df = predict_seconds(examples, {"guess": LinearRegression()})
    assert predictions_df.where("period_name = 'test'").first().guess == pytest.approx(
        21
    )


@pytest.mark.parametrize(
    ("trained_on", "score", "level"),
    [("label = 1", 1, "low"), ("label = 0", 0, "high"), ("false", 0, None)],
)
def test_single_class_or_empty_training_set_yields_constant_predictions(
    examples, trained_on, score, level
):
    train_df = examples.where(trained_on)
    scored_df = fit_and_score_opens(examples, train_df, LogisticRegression())
    assert {(row.open_score, row.prediction) for row in scored_df.collect()} == {
        (score, score)
    }
    assert {
        row.predicted_level
        for row in predict_levels(examples, train_df, Run(), [4], 5).collect()
    } == {level}


def test_predicted_read_time_is_null_without_training_rows(examples):
    predictions_df = predict_seconds(
        examples.where("period_name = 'test'"), {"guess": LinearRegression()}
    )
    assert [row.guess for row in predictions_df.collect()] == [None]


@pytest.mark.parametrize(
    "classifier", [LogisticRegression, lambda: build_mlp_pipeline([1, 4, 2], 20, 0)]
)
def test_scoring_works_in_session_with_observed_metrics(examples, classifier):
    examples.observe(Observation(), F.count("*")).collect()
    assert all(
        row.prediction == row.label
        for row in fit_and_score_opens(examples, examples, classifier()).collect()
    )
