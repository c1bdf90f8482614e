"""Tests for sources, output sinks and keyed tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newsdwell import Tables
from newsdwell.functions.time import Days
from newsdwell.plans.ingest.stored_events import dated_view_scan
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import CHECKPOINT_SETTING, materialize, get_scratch_root
from newsdwell.sources import feeds
from newsdwell.sources.day_folders import days_to_scan, read_migrated_day_partitions
from newsdwell.sources.files import ManagedFolders, qualify_path
from tests.compare import assert_same_rows


def march_date(day: int) -> date:
    return date(2024, 3, day)


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def rows_of(spark):
    return lambda values, columns: spark.sql(
        f"SELECT * FROM VALUES {values} AS rows({columns})"
    )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path), ["id"], "id int, score int, created int", max_folders=3
    )


def test_upsert_preserves_omitted_and_insert_only_columns(table, rows_of):
    assert table.read().isEmpty()
    table.start_from(rows_of("(1, 10, NULL), (2, 20, 5)", "id, score, created"))
    table.upsert(
        rows_of("(1, 11, 6), (3, 30, 6)", "id, score, created"),
        only_on_insert=["created"],
    )
    table.upsert(rows_of("(3, NULL), (4, 40)", "id, score"))
    table.start_from(rows_of("(9, 9, 9)", "id, score, created"))
    assert collect_sorted_rows(table.read()) == [
        (1, 11, None),
        (2, 20, 5),
        (3, None, 6),
        (4, 40, None),
    ]
    incoming_df = rows_of("(1, 11), (2, NULL), (3, NULL), (5, NULL)", "id, score")
    assert collect_sorted_rows(table.differing(incoming_df)) == [(2, None), (5, None)]


def test_compaction_supersedes_old_folders_and_keeps_earlier_dataframes_valid(
    table, rows_of
):
    for step in range(6):
        table.upsert(
            rows_of(f"(0, {step}, 0), ({step + 1}, {step}, 0)", "id, score, created")
        )
        if step == 1:
            earlier_df = table.read()
    assert collect_sorted_rows(table.read()) == [
        (0, 5, 0),
        *((step + 1, step, 0) for step in range(6)),
    ]
    assert collect_sorted_rows(earlier_df) == [(0, 1, 0), (1, 0, 0), (2, 1, 0)]
    assert len(table.superseded_folders()) == 4


def test_small_upserts_do_not_rewrite_large_snapshot(spark, table, rows_of, tmp_path):
    table.start_from(
        spark.range(50_000).selectExpr(
            "int(id) AS id", "hash(id) AS score", "0 AS created"
        )
    )
    for step in range(6):
        table.upsert(
            rows_of(f"(0, {step}, 0), ({step + 1}, {step}, 0)", "id, score, created")
        )
    assert collect_sorted_rows(table.read().filter("id < 7")) == [
        (0, 5, 0),
        *((step + 1, step, 0) for step in range(6)),
    ]
    assert table.read().count() == 50_000
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert len(list(tmp_path.iterdir())) - len(table.superseded_folders()) <= 3


def test_empty_upserts_do_not_add_folders_or_trigger_compaction(
    table, rows_of, tmp_path
):
    df = rows_of("(1, 10, 0)", "id, score, created")
    table.upsert(df)
    for _ in range(4):
        assert table.upsert(df.filter("id < 0")).isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["0000000001-snapshot"]
    assert (
        collect_sorted_rows(table.upsert(df.withColumn("score", F.lit(11))))
        == collect_sorted_rows(table.read())
        == [(1, 11, 0)]
    )


def test_failed_or_uncommitted_upsert_leaves_table_unchanged(table, rows_of, tmp_path):
    table.upsert(rows_of("(1, 10, 0)", "id, score, created"))
    changes_df = rows_of("(1, 11, 0), (2, 20, 0)", "id, score, created")
    with pytest.raises(PySparkException, match="lost"):
        failing_expr = F.when(F.col("id") == 2, F.raise_error("lost")).otherwise(0)
        table.upsert(changes_df.repartition(2).withColumn("score", failing_expr))
    uncommitted_writer = changes_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.mode("append").parquet(str(tmp_path / "0000000002-changes"))
    assert collect_sorted_rows(table.read()) == [(1, 10, 0)]
    table.upsert(changes_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(changes_df)


def test_overwrites_only_requested_day_partitions_including_empty_days(
    spark, run, rows_of
):
    outputs = Outputs(spark, run)
    initial_df = rows_of(
        "(DATE '2024-03-01', 1), (DATE '2024-03-02', 2), (DATE '2024-03-03', 3)",
        "day, value",
    )
    outputs.days("daily", initial_df, "day", Days(march_date(1), march_date(3)))
    rewritten_df = outputs.days(
        "daily",
        rows_of("(DATE '2024-03-02', 20)", "day, value"),
        "day",
        [march_date(2), march_date(3)],
    )
    assert collect_sorted_rows(rewritten_df) == [(march_date(2), 20)]
    assert collect_sorted_rows(spark.read.parquet(outputs.path("daily"))) == [
        (1, march_date(1)),
        (20, march_date(2)),
    ]


def test_catalog_output_tables_can_be_read_as_input(spark, run, samples):
    devices_df = Tables(spark, str(samples / "sf0.001")).devices
    outputs = Outputs(spark, replace(run, database="warehouse"))
    outputs.table("devices", devices_df.limit(1))
    outputs.table("devices", devices_df)
    assert_same_rows(Tables(spark, "catalog:warehouse").devices, devices_df)


def test_managed_folders_removes_only_folders_it_created(spark, tmp_path):
    existing_dir = tmp_path / "found"
    new_dir = tmp_path / "made"
    existing_dir.mkdir()
    folders = ManagedFolders(spark)
    for folder in (existing_dir, new_dir):
        folders.create(str(folder))
    assert [folders.remove(str(folder)) for folder in (existing_dir, new_dir)] == [
        False,
        True,
    ]
    assert existing_dir.exists() and not new_dir.exists()


def test_materialize_writes_under_scratch_root(spark):
    root = Path(qualify_path(spark, get_scratch_root(spark)))
    assert all(
        Path(file).is_relative_to(root)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_root_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_padding_stops_before_today_and_skips_bad_days():
    requested = Days(march_date(1), march_date(3))
    assert days_to_scan(
        requested, march_date(6), 3, [march_date(2), march_date(4)]
    ) == [march_date(1), march_date(3), march_date(5)]
    assert days_to_scan(requested, march_date(2)) == list(requested)


def test_day_partitions_are_read_from_old_or_new_root_by_migration_date(
    spark, tmp_path, rows_of
):
    for root in ("old", "new"):
        for day in (2, 3, 4):
            rows_of(f"('{root}', {day})", "place, day").write.parquet(
                f"{tmp_path}/{root}/2024/03/0{day}/front"
            )
    roots = (f"{tmp_path}/old", f"{tmp_path}/new")
    days = [march_date(2), march_date(3), march_date(9)]
    events_df = read_migrated_day_partitions(
        spark, *roots, march_date(3), "front", "place string, day int", days
    )
    assert collect_sorted_rows(events_df) == [("new", 3), ("old", 2)]
    assert len(events_df.inputFiles()) == 2


def test_scan_reflects_corrected_data_and_writes_only_scanned_partitions(
    spark, tables_of, run
):
    view = {"app_name": "house", "platform": "IOS", "tenant": "en"}
    for days, expected in (
        ([1, 13, 14, 20], {13: 1, 14: 1, 20: 1}),
        ([1, 13, 13, 20], {13: 2, 20: 1}),
    ):
        data_dir = tables_of(
            front_events=[{**view, "event_date": march_date(day)} for day in days]
        )
        assert {
            row.event_date.day: row.views
            for row in dated_view_scan(spark, data_dir, run).collect()
        } == expected
    assert not Path(run.output_root, "views_by_day/event_date=2024-03-01").exists()


def test_reads_only_requested_hour_partitions(spark, tmp_path):
    rows = [
        (f"{day}/{hour}", march_date(day), hour)
        for day in (1, 2)
        for hour in (0, 1, 10)
    ]
    landing_dir = str(tmp_path / "landing")
    feeds.land_lines(
        spark.createDataFrame(
            rows, "raw_line string, folder_date date, folder_hour int"
        ),
        landing_dir,
    )
    lines_df = feeds.read_landed_lines(
        spark, landing_dir, [march_date(2)], [1, 1, 10, 23]
    )
    assert collect_sorted_rows(lines_df) == [
        ("2/1", march_date(2), 1),
        ("2/10", march_date(2), 10),
    ]
    assert [file.rpartition(".")[2] for file in lines_df.inputFiles()] == ["gz", "gz"]
    assert feeds.read_landed_lines(spark, landing_dir, hours=[5]).isEmpty()


def test_parse_lines_requires_single_complete_json_object(spark):
    # All lines, including the malformed ones, are synthetic test data.
    valid_lines = ["{}", ' {"a": 1} ', '{"a": 1, "a": 2}', '{"at": {"nested": []}}']
    invalid_lines = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{}]",
        "{},{}]",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1} x',
    ]
    lines_df = spark.createDataFrame(
        [(line,) for line in valid_lines + invalid_lines], "raw_line string"
    )
    parsed_df = feeds.parse_lines(lines_df, feeds.FLAT_LINE_FIELDS).filter(
        "line IS NOT NULL"
    )
    assert [row.raw_line for row in parsed_df.collect()] == valid_lines
