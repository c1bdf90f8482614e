"""Tests that written outputs match the returned DataFrames and that reruns are idempotent."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsdwell import Run, Tables
from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.jobs import all_jobs
from newsdwell.plans.clusters.membership import cluster_membership_upsert
from newsdwell.plans.clusters.scores import cluster_time_scores
from newsdwell.plans.exports.nightly import export_days
from newsdwell.plans.reading.engagement import left_out_devices
from newsdwell.plans.serving import get_or_create_device_store
from newsdwell.plans.stories.vector_store import StoryVectorStore
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs


def make_run(job) -> Run:
    return Run(output_root=str(job.root))


def read_story_documents(spark, job, name: str) -> dict:
    schema = spark.read.parquet(str(job.root / name / "*-snapshot")).schema
    return {
        row.story_id: row
        for row in KeyedTable(spark, str(job.root / name), ["story_id"], schema)
        .read()
        .collect()
    }


def test_export_purges_week_old_snapshots_but_retains_events(finished):
    root = finished("daily_export_run").root
    folders = {str(path.parent.relative_to(root)) for path in root.rglob("*.json.gz")}
    assert folders == {
        "event/2024/03/20",
        "event/2024/03/27",
        "content/2024/03/27",
        "user/2024/03/27",
    }


def test_export_reports_but_retains_expired_snapshots_from_previous_runs(
    spark, run, tables_of, tmp_path
):
    expired_dir = tmp_path / "out/user/2024/03/20"
    expired_dir.mkdir(parents=True)
    outputs = Outputs(spark, run)
    assert export_days(Tables(spark, tables_of()), outputs, [date(2024, 3, 27)]) == [
        outputs.path("user/2024/03/20")
    ]
    assert expired_dir.exists()


def test_user_export_nests_relevancy_fields(finished):
    documents = (
        finished("daily_user_export")
        .read_json("user/2024/03/27")
        .set_index("device_id")
    )
    assert documents.relevancy["edge"] == {"yellow": [""], "green": ["tea", "a", "b"]}
    assert documents.district["edge"] == " D1 "


def test_profile_documents_match_returned_rows(finished):
    job = finished("notification_profile_export")
    documents = job.read_json("notification_profiles/documents")
    assert list(documents) == [
        "_id",
        "createdAt",
        "updatedAt",
        "status",
        "categoryGroup",
    ]
    labels = job.frame.set_index("device_id")[list(CORE_CATEGORIES)].to_dict("index")
    assert dict(zip(documents["_id"], documents.categoryGroup)) == labels
    error_device_ids = set(job.read_csv("notification_profiles/errors").device_id)
    assert "edge" in error_device_ids and error_device_ids == set(
        job.frame.query("all_negative").device_id
    )


def test_affinity_matrix_is_written_as_one_file_per_month(finished):
    job = finished("category_affinity_matrix")
    for month, month_df in job.frame.groupby("score_month"):
        [path] = (job.root / f"category_affinity/score_month={month}").glob("*.csv")
        expected = month_df.pivot(
            index="anchor", columns="category", values="mean_weight"
        )
        actual = pd.read_csv(path, index_col="anchor")
        pd.testing.assert_frame_equal(
            actual[list(expected)], expected, check_names=False
        )


def test_overlap_matrix_is_written_as_one_file_per_power_user_flag(finished):
    job = finished("category_overlap")
    for power_flag, flag_df in job.frame.groupby("power_user_flg"):
        [path] = (job.root / f"category_overlap/power_user_flg={power_flag}").glob(
            "*.csv"
        )
        expected = flag_df.pivot(
            index="category", columns="other_category", values="shared_devices"
        ).add_prefix("with_")
        actual = pd.read_csv(path, index_col="category", keep_default_na=False)
        pd.testing.assert_frame_equal(
            actual[list(expected)], expected, check_names=False
        )


def test_wide_format_vectors_match_embedding_arrays(finished):
    job = finished("notification_device_vectors")
    written_df = pd.read_parquet(job.root / "notification_device_vectors_wide")
    wide_df = written_df.set_index("device_id").loc[job.frame.device_id]
    assert (
        wide_df[list(map(str, range(50)))].to_numpy().tolist()
        == job.table["embedding"].to_pylist()
    )


def test_invalid_vectors_are_quarantined(finished):
    job = finished("vector_store_load")
    rejected_df = pd.read_parquet(job.root / "story_vectors_rejected")
    assert sorted(rejected_df.story_id) == sorted(
        job.frame.query("verdict != 'valid'").story_id
    )


def test_coverage_reports(finished):
    segmentation_job = finished("interest_rank_run")
    assert segmentation_job.read_json("reports/interest_rank_coverage").to_dict(
        "records"
    ) == [
        {
            "devices_with_features": finished(
                "personalisation_features"
            ).frame.device_id.nunique(),
            "devices_ranked": segmentation_job.table.num_rows,
        }
    ]
    training_set_job = finished("open_training_set")
    coverage = training_set_job.read_json("reports/open_training_coverage").set_index(
        "period_name"
    )
    assert (coverage.devices_without_vector > 0).all()
    retained_device_counts = training_set_job.frame.groupby(
        "period_name"
    ).device_id.nunique()
    assert (
        (coverage.devices - coverage.devices_without_vector)
        .ge(retained_device_counts)
        .all()
    )


@pytest.mark.parametrize(
    ("name", "store", "score"),
    [
        ("cluster_time_scores", "story_time_scores", "score"),
        ("cluster_open_rates", "story_open_rates", "open_rate"),
    ],
)
def test_every_story_has_a_document_with_its_non_null_scores(
    spark, finished, name, store, score
):
    job = finished(name)
    story_groups = job.frame.set_index("cluster_id").groupby("story_id")
    expected = {
        story: story_df[score].dropna().to_dict() for story, story_df in story_groups
    }
    assert {} in expected.values()
    assert {
        story: document.clusters
        for story, document in read_story_documents(spark, job, store).items()
    } == expected


def test_rerun_preserves_story_document_creation_time(spark, finished, rough):
    job = finished("cluster_time_scores")
    later_run = replace(make_run(job), time=datetime(2024, 3, 28, 15))
    cluster_time_scores(spark, rough, later_run)
    timestamps = {
        (row.created_ms, row.updated_ms)
        for row in read_story_documents(spark, job, "story_time_totals").values()
    }
    assert timestamps == {(Run().time_ms, later_run.time_ms)}


@pytest.mark.parametrize(
    ("name", "changed"),
    [
        ("notification_profile_upsert", ["category_group", "updated_ms"]),
        ("device_vector_upsert", ["embedding"]),
        ("cluster_membership_upsert", ["cluster_id", "updated_ms"]),
    ],
)
def test_upserts_update_only_target_columns_and_are_idempotent(
    spark, finished, rough, name, changed
):
    run = make_run(finished(name))
    tables = Tables(spark, rough)
    store = get_or_create_device_store(tables, Outputs(spark, run))
    first_run_df = store.read()
    assert (
        tables.device_store.drop(*changed)
        .exceptAll(first_run_df.drop(*changed))
        .isEmpty()
    )
    all_jobs()[name](spark, rough, run)
    assert store.read().exceptAll(first_run_df).isEmpty()
    assert store.read().count() == first_run_df.count()


def test_rerun_skips_unchanged_memberships(spark, finished, rough):
    job = finished("cluster_membership_upsert")
    assert job.frame.is_written.any()
    assert (
        cluster_membership_upsert(spark, rough, make_run(job))
        .where("is_written")
        .isEmpty()
    )
    input_count = (
        Tables(spark, rough).device_store.select(F.count("fresh_cluster_id")).first()[0]
    )
    assert job.read_json("reports/cluster_memberships").to_dict("records") == [
        {"offered": input_count, "written": 0}
    ]


def test_excluded_device_log_adds_daily_partitions_idempotently(spark, finished, rough):
    job = finished("left_out_devices")
    for day in (28, 29):
        left_out_devices(
            spark, rough, replace(make_run(job), time=datetime(2024, 3, day, 12))
        )
    assert sorted(
        job.read_csv("left_out_devices/left_out_date=2024_03_28").device_id
    ) == sorted(job.frame.device_id)
    assert len(job.read_csv("left_out_devices/left_out_date=2024_03_29")) > 0


def test_vector_store_and_catalog_table_have_no_duplicate_stories(spark, run):
    def create_vectors_df(*story_ids: str):
        rows = [
            (story_id, date(2024, 3, 1), [float(len(story_ids))])
            for story_id in story_ids
        ]
        return spark.createDataFrame(
            rows, "story_id string, embed_date date, embedding array<double>"
        )

    outputs = Outputs(spark, run)
    StoryVectorStore(outputs).append_new(create_vectors_df("a"))
    uncommitted_writer = create_vectors_df("b").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(outputs.path("story_vector_store/run_no=2"))

    restarted_store = StoryVectorStore(
        Outputs(spark, replace(run, database="fresh_catalog"))
    )
    assert [
        restarted_store.append_new(create_vectors_df("a", "b")).count()
        for _ in range(2)
    ] == [1, 0]
    for stored_df in (
        restarted_store.read(),
        spark.table("fresh_catalog.story_vector_store"),
    ):
        rows = stored_df.select("story_id", "run_no", "embedding").collect()
        assert sorted(map(tuple, rows)) == [("a", 1, [1]), ("b", 2, [2])]


def test_level_buckets_are_sorted_by_event_timestamp(finished):
    job = finished("level_training_set")
    timestamps = [
        pd.read_parquet(path).event_timestamp
        for path in job.root.glob("level_training_set/*/*.parquet")
    ]
    assert sum(map(len, timestamps)) == job.table.num_rows
    assert all(column.is_monotonic_increasing for column in timestamps)
    reported_counts = job.read_json("reports/rows_per_level").set_index(
        "interest_level"
    )["count"]
    assert (
        reported_counts.to_dict() == job.frame.interest_level.value_counts().to_dict()
    )
