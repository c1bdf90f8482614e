"""Tests that each deterministic job returns the same rows as its DuckDB reference query."""

import pytest

from newsdwell.jobs import all_jobs
from newsdwell.specs import spec_files
from tests.compare import assert_same_rows, run_spec

JOBS_WITH_SPEC = [name for name in all_jobs() if name in spec_files()]
JOBS_THAT_SPLIT_SKEWED_GROUPS = [
    "category_percentiles",
    "category_time_medians",
    "decayed_device_vectors",
    "event_features",
    "interest_score_summary",
    "session_depth_usage",
    "video_view_scores",
]


@pytest.mark.run_ahead
@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_reference_query(finished, rough, name):
    expected = run_spec(name, rough)
    assert expected.num_rows > 0
    assert_same_rows(finished(name).table, expected)


@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_SKEWED_GROUPS)
def test_splitting_skewed_groups_preserves_results(
    spark, rough, run, as_at_scale, name
):
    assert_same_rows(all_jobs()[name](spark, rough, run), run_spec(name, rough))


@pytest.mark.parametrize(
    ("name", "spec", "buckets"),
    [
        ("rating_training_frame", "rated_reads", 300),
        ("level_training_set", "level_examples", 400),
    ],
)
def test_bucketed_training_sets(finished, rough, name, spec, buckets):
    job = finished(name)
    assert_same_rows(job.table.drop_columns("bucket_no"), run_spec(spec, rough))

    device_buckets = job.frame[["device_id", "bucket_no"]].drop_duplicates()
    assert device_buckets.device_id.is_unique
    assert device_buckets.bucket_no.between(0, buckets - 1).all()
    assert device_buckets.bucket_no.value_counts().max() <= 5
    partitions = {path.name for path in (job.root / name).glob("bucket_no=*")}
    assert partitions == {
        f"bucket_no={bucket_no}" for bucket_no in device_buckets.bucket_no
    }
