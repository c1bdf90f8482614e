"""Tests for jobs that depend on the output of previous runs under the same output root."""

import gzip
import json
from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsdwell import Run
from newsdwell.functions.time import Days
from newsdwell.operators.scorer import Scorer
from newsdwell.plans.clusters.scores import story_totals_upsert
from newsdwell.plans.exports.nightly import daily_export_run
from newsdwell.plans.ingest.deliveries import delivered_folder_reads
from newsdwell.plans.models.open_models import (
    LOGISTIC_MODEL_FOLDER,
    live_open_scores,
    open_logistic_roc,
)
from newsdwell.plans.reading.engagement import engaged_reads, saved_popularity_reads
from newsdwell.plans.reading.reach import approx_story_reach
from newsdwell.plans.segments.monthly_close import add_month_to_panel
from newsdwell.sinks.outputs import Outputs
from tests.compare import assert_same_rows, run_spec

DEVICE_STORY_KEY = ["device_id", "story_id"]
BASE_VIEW_EVENT = {
    "device_id": "d",
    "hash_id": "s-1",
    "app_name": "house",
    "tenant": "en",
}


def view(day: int, seconds: float | None, **overrides) -> dict:
    return {
        **BASE_VIEW_EVENT,
        "event_date": date(2024, 3, day),
        "time_spent": seconds,
        **overrides,
    }


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / (
        len(scores) - num_positives
    )


@pytest.mark.parametrize("job", [live_open_scores, saved_popularity_reads])
def test_job_raises_when_saved_input_is_missing(spark, rough, run, job):
    with pytest.raises(FileNotFoundError, match="saved"):
        job(spark, rough, run)


def test_backfill_does_not_overwrite_newer_story_totals(spark, tables_of, run):
    data_dir = tables_of(
        front_events=[view(15, 5), view(23, 9)],
        device_store=[{"device_id": "d", "cluster_id": 1}],
    )
    for days in (None, [date(2024, 3, 20)]):
        stored_rows = story_totals_upsert(spark, data_dir, run, days).collect()
        assert stored_rows == [("s", 1, 9, 1, date(2024, 3, 27), date(2024, 3, 27))]


def test_daily_export_defaults_to_one_day(spark, tables_of, run):
    assert {
        row.export_day for row in daily_export_run(spark, tables_of(), run).collect()
    } == {date(2024, 3, 27)}


def test_engagement_uses_only_saved_popularity_table(spark, tables_of, run, tmp_path):
    saved_df = spark.createDataFrame(
        [("s", 8.0, 2)], "story_id string, prior_seconds double, prior_count bigint"
    )
    saved_df.write.parquet(f"{tmp_path}/saved/as_of=2024-03-20")
    article = {"news_language": "english", "publish_groups": [{"country_code": "IN"}]}
    views = [
        view(19, 99),
        view(20, 10),
        view(21, 11, device_id="e"),
        view(21, None, device_id="f"),
    ]
    data_dir = tables_of(
        articles=[{**article, "hash_id": "s-1"}, {**article, "hash_id": "new-1"}],
        front_events=[
            *views,
            view(22, 18, hash_id="new-1"),
            view(22, 50, hash_id="ineligible-1"),
        ],
    )
    reads_df = saved_popularity_reads(
        spark, data_dir, run, f"{tmp_path}/saved", date(2024, 3, 20)
    )
    assert sorted(reads_df.drop("read_source").collect()) == [
        ("d", "new", 18, 7, 1, True),
        ("d", "s", 10, 8, 2, False),
        ("e", "s", 11, 8, 2, True),
        ("f", "s", None, 8, 2, False),
    ]


def test_delivered_folders_are_read_in_place_as_they_arrive(spark, run, tmp_path):
    for folder, seconds in (
        ("old/2024/02/29", 3.0),
        ("new/2024/03/01", 4.0),
        ("new/2024/03/17", 99.0),
    ):
        (tmp_path / folder / "front").mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([view(1, seconds)]),
            tmp_path / folder / "front/0.parquet",
        )
    # The feed records, including the malformed one, are synthetic.
    event = {
        "event": "timespent-front",
        "properties": {"deviceId": "d", "hashId": "s-2", "timeSpent": "7"},
    }
    assert delivered_folder_reads(spark, str(tmp_path), run).collect() == [
        ("d", "s", 2, 0, 4)
    ]
    hour_dir = tmp_path / "feed/2024/03/28/06"
    hour_dir.mkdir(parents=True)
    (hour_dir / "0.gz").write_bytes(
        gzip.compress(f"{{cut off\n{json.dumps({'batch': [event] * 3})}\n".encode())
    )
    assert delivered_folder_reads(spark, str(tmp_path), run).collect() == [
        ("d", "s", 2, 3, 7)
    ]


def test_reprocessing_a_month_overwrites_only_that_month(spark, run):
    def create_month_df(day, rank):
        return spark.createDataFrame(
            [("d", rank, day)], "device_id string, sports int, grouping_date date"
        )

    for archived_rank, rank in ((1, 5), (2, 6)):
        panel_df = add_month_to_panel(
            Outputs(spark, run),
            create_month_df(date(2024, 2, 1), archived_rank),
            create_month_df(run.day, rank),
            run,
        )
    assert sorted(panel_df.collect()) == [("d", 1, date(2024, 2, 1)), ("d", 6, run.day)]


def test_monthly_documents_contain_updated_labels(finished):
    job = finished("monthly_profile_run")
    documents = job.read_json("notification_profiles/documents")
    labels = job.frame.pivot(
        index="device_id", columns="category", values="stability_label"
    ).to_dict("index")
    assert dict(zip(documents["_id"], documents.categoryGroup)) == labels


def test_reach_builds_sketches_only_for_requested_days(spark, tables_of, run, tmp_path):
    data_dir = tables_of(
        front_events=[view(day, 1, device_id=f"d{day}") for day in (1, 2, 3)]
    )
    for day in (1, 3):
        reach_df = approx_story_reach(
            spark, data_dir, run, Days.ending(date(2024, 3, day), 1)
        )
        assert reach_df.collect() == [("s", 1, 1, 1)]
    partitions = {
        path.name
        for path in (tmp_path / "out/story_reach_sketches").glob("event_date=*")
    }
    assert partitions == {"event_date=2024-03-01", "event_date=2024-03-03"}


def test_engaged_reads_scans_view_events_once(spark, rough):
    reads_df = engaged_reads(spark, rough, Run())
    reads_df.collect()
    plan = reads_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert (
        sum("FileScan" in line and "time_spent" in line for line in plan.splitlines())
        == 1
    )


def test_scorer_loads_latest_saved_version(spark, tmp_path):
    for label in (0.0, 1.0):
        Scorer(None, label).save(spark, str(tmp_path))
    features_df = spark.range(1).withColumn("features", F.array(F.lit(0.0)))
    assert Scorer.load(spark, str(tmp_path)).score(features_df, "score").collect() == [
        (0, 1.0, 1)
    ]


def test_roc_job_uses_saved_model_without_replacing_it(spark, rough, run):
    path = Outputs(spark, run).path(LOGISTIC_MODEL_FOLDER)
    Scorer(None, 1.0).save(spark, path)
    assert {
        (row.threshold, row.area)
        for row in open_logistic_roc(spark, rough, run).collect()
    } == {(1, 0.5)}
    assert Scorer.load(spark, path) == Scorer(None, 1.0)


def test_rating_classifier_generalizes_to_test_split(finished, samples):
    data_dir = str(samples / "sf0.1")
    job = finished("rating_classifier", data_dir)
    assert_same_rows(
        job.table.select([*DEVICE_STORY_KEY, "rating"]),
        run_spec("rated_reads", data_dir).select([*DEVICE_STORY_KEY, "rating"]),
    )
    test_df = job.frame.query("split_name == 'test'")
    assert len(test_df) / job.table.num_rows == pytest.approx(0.3, abs=0.03)
    auc = area_under_roc(test_df.rating_score, test_df.rating == 1)
    assert auc >= 0.68
    reported_auc = (
        job.read_json("reports/rating_classifier").set_index("split_name").area
    )
    assert reported_auc["test"] == pytest.approx(auc, abs=0.002)
