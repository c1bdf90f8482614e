"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsdwell import Tables
from newsdwell.jobs import all_jobs
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.streaming.card_views import start_story_windows, story_windows_table
from newsdwell.streaming.live_feeds import open_rates_table, start_open_rates
from newsdwell.streaming.runner import StreamConfig, read_line_stream
from tests.compare import assert_same_rows, run_spec


@pytest.mark.parametrize(
    "name",
    ["stream_raw_views", "stream_notification_counts", "stream_cluster_open_rates"],
)
def test_feed_stream_is_exactly_once_when_failing_after_upsert(
    spark, rough, run, monkeypatch, name
):
    job = all_jobs()[name]
    original_upsert = KeyedTable.upsert
    upsert_results = []

    def fail_after_second_upsert(table, changes):
        upsert_results.append(original_upsert(table, changes))
        if len(upsert_results) == 2:
            raise RuntimeError("died before the batch was committed")
        return upsert_results[-1]

    monkeypatch.setattr(KeyedTable, "upsert", fail_after_second_upsert)
    with pytest.raises(StreamingQueryException, match="died"):
        job(spark, rough, run, files_per_batch=15)
    assert_same_rows(job(spark, rough, run, files_per_batch=15), run_spec(name, rough))


@pytest.mark.parametrize(
    "name",
    ["stream_raw_views", "stream_notification_counts", "stream_cluster_open_rates"],
)
def test_feed_stream_processes_lines_added_between_runs(
    spark, rough, run, tmp_path, name
):
    source_dir = tmp_path / "growing" / "raw_lines.parquet"
    source_dir.mkdir(parents=True)
    shutil.copy(Path(rough, "device_store.parquet"), source_dir.parent)
    lines = pq.read_table(Path(rough, "raw_lines.parquet"))
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(lines.num_rows), 2)
    ):
        pq.write_table(lines.take(row_indices), source_dir / f"{file_index}.parquet")
        result_df = all_jobs()[name](spark, str(source_dir.parent), run)
    assert_same_rows(result_df, run_spec(name, rough))


def make_notification_line(
    event: str, device_id: str | None = "a", hash_id: str | None = "s-1"
) -> str:
    """Build a synthetic notification event as a JSON line in the flat feed format."""
    return json.dumps(
        {
            "event_name": f"Notification {event}",
            "device_id": device_id,
            "hashId": hash_id,
        }
    )


@pytest.fixture
def feed_open_rates(spark, run, tmp_path):
    """Return a helper that writes any given lines to a new file and runs the open rate stream to termination."""
    landing_dir = tmp_path / "feed"
    outputs = Outputs(spark, run)
    landing_dir.mkdir()

    def run_stream(*lines, clusters=(("a", 1), ("b", 1))):
        if lines:
            (landing_dir / f"{len(list(landing_dir.iterdir()))}.txt").write_text(
                "\n".join(lines)
            )
        clusters_df = spark.createDataFrame(
            list(clusters), "device_id string, cluster_id bigint"
        )
        query = start_open_rates(
            read_line_stream(spark, str(landing_dir)),
            clusters_df,
            outputs,
            StreamConfig.under(outputs, "rates"),
        )
        query.awaitTermination()
        return query

    return run_stream


def read_open_rates(spark, run) -> list[tuple]:
    return sorted(map(tuple, open_rates_table(Outputs(spark, run)).read().collect()))


def test_open_rates_plan_has_single_scan_and_no_python_udfs(feed_open_rates, capsys):
    feed_open_rates(make_notification_line("Shown")).explain()
    plan = capsys.readouterr().out
    assert "Pandas" not in plan and "Python" not in plan
    assert plan.count("FileScan text") == 1


def test_open_rates_handle_invalid_lines_and_duplicate_devices(
    spark, run, feed_open_rates
):
    clusters = [("a", 1), ("twice", 2), ("twice", 2), (None, 3), ("", 3)]
    # Synthetic malformed and incomplete lines.
    invalid_lines = [
        "",
        "{broken",
        make_notification_line("Shown", None),
        make_notification_line("Shown", ""),
        make_notification_line("Opened", "a", None),
    ]
    feed_open_rates(make_notification_line("Shown", "unknown"), clusters=[])
    feed_open_rates(*invalid_lines, clusters=clusters)
    assert read_open_rates(spark, run) == []

    feed_open_rates(
        *invalid_lines,
        *[make_notification_line("OPENED")] * 2,
        make_notification_line("Shown", "twice"),
        clusters=clusters,
    )
    assert read_open_rates(spark, run) == [
        ("s", 1, 1, 2, 2, 1.0),
        ("s", 2, 2, 0, 2, 0.0),
    ]


@pytest.mark.parametrize("dies_before_publishing", [True, False])
def test_late_shown_events_are_counted_once_on_batch_replay(
    spark, run, feed_open_rates, monkeypatch, dies_before_publishing
):
    original_upsert = KeyedTable.upsert

    def fail_on_open_rates_upsert(table, changes):
        if "open_rate" not in changes.columns:
            return original_upsert(table, changes)
        if not dies_before_publishing:
            original_upsert(table, changes)
        raise RuntimeError("died before the batch was committed")

    feed_open_rates(*[make_notification_line("Opened")] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="died"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_open_rates_upsert)
        feed_open_rates(
            *[make_notification_line("Shown")] * 3, make_notification_line("Shown", "b")
        )
    feed_open_rates()
    assert read_open_rates(spark, run) == [("s", 1, 2, 2, 4, 0.5)]


@pytest.fixture
def arrivals(tmp_path) -> Path:
    source_dir = tmp_path / "arriving" / "front_events.parquet"
    source_dir.mkdir(parents=True)
    return source_dir


@pytest.mark.parametrize("name", ["stream_story_windows", "stream_export_folders"])
def test_view_stream_handles_out_of_order_events_across_runs(
    spark, rough, run, arrivals, name
):
    views = pq.read_table(Path(rough, "front_events.parquet")).sort_by(
        [("event_date", "descending")]
    )
    for file_index, row_indices in enumerate(
        np.array_split(np.arange(views.num_rows), 3)
    ):
        pq.write_table(views.take(row_indices), arrivals / f"{file_index}.parquet")
        if file_index:
            all_jobs()[name](spark, str(arrivals.parent), run, files_per_batch=1)
    assert_same_rows(
        all_jobs()[name](spark, str(arrivals.parent), run), run_spec(name, rough)
    )


def test_closed_windows_are_evicted_from_state_when_days_arrive_in_order(
    spark, rough, run, arrivals
):
    views = pq.read_table(Path(rough, "front_events.parquet")).sort_by("event_date")
    outputs = Outputs(spark, run)
    stream_config = replace(
        StreamConfig.under(outputs, "windows"), interval="100 milliseconds"
    )
    stream_df = Tables(spark, str(arrivals.parent)).stream(
        "front_events", files_per_batch=1
    )
    query = start_story_windows(
        stream_df, outputs, stream_config, arrives_in_day_order=True
    )
    try:
        for file_index, row_indices in enumerate(
            np.array_split(np.arange(views.num_rows), 3)
        ):
            pq.write_table(views.take(row_indices), arrivals / "_incoming")
            (arrivals / "_incoming").rename(arrivals / f"{file_index}.parquet")
            query.processAllAvailable()
        # The previous call may have returned based on a directory listing taken just before the last file appeared.
        query.processAllAvailable()
        state_row_count = query.lastProgress.stateOperators[0].numRowsTotal
    finally:
        query.stop()
    expected = run_spec("stream_story_windows", rough)
    assert_same_rows(story_windows_table(outputs).read(), expected)
    assert state_row_count < expected.num_rows / 4
