"""Tests for the CLI and the README job list."""

import json
from pathlib import Path

import pandas as pd
import pytest

from newsdwell.cli import build_parser, main
from newsdwell.jobs import all_jobs
from tests.compare import assert_same_rows, run_spec


def test_options_are_passed_to_run_and_job(spark, rough, tmp_path, capsys):
    common_args = [
        "--data-dir",
        rough,
        "--output-root",
        str(tmp_path),
        "--run-time",
        "2024-03-06T08:00",
    ]
    job_args = [
        "--requested",
        "2024-03-01..2024-03-03",
        "--padding",
        "9",
        "--bad-days",
        "2024-03-02",
    ]
    main(["dated_view_scan", *common_args, *job_args, "--save-result", "--show", "1"])
    result = pd.read_parquet(tmp_path / "results/dated_view_scan")
    assert {day.day for day in result.event_date} == {1, 3, 4, 5}
    assert "platform_group" in capsys.readouterr().out


def test_loads_feature_settings_from_file(spark, rough, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"D": {"within": "mean", "across": "mean", "instances": {"overall": 2}}}
        )
    )
    common_args = [
        "--data-dir",
        rough,
        "--output-root",
        str(tmp_path),
        "--run-time",
        "2024-03-27T20:00",
    ]
    main(["feature_refresh_run", *common_args, "--settings", str(settings_path)])
    assert set(pd.read_parquet(tmp_path / "device_time_medians").grain) == {"D"}
    events = pd.read_parquet(tmp_path / "event_features")
    assert events.dev_d.notna().any() and events.dev_hd.isna().all()


def test_writes_results_to_configured_sink(spark, rough, tmp_path):
    sink_config_path = tmp_path / "destination.json"
    sink_config_path.write_text(
        json.dumps({"format": "orc", "mode": "append", "path": str(tmp_path / "sent")})
    )
    main(
        [
            "regular_readers",
            "--data-dir",
            rough,
            "--run-time",
            "2024-03-28T12:00",
            "--send-to",
            str(sink_config_path),
        ]
    )
    assert_same_rows(
        spark.read.orc(str(tmp_path / "sent")), run_spec("regular_readers", rough)
    )


def test_every_job_has_help(capsys):
    parser = build_parser()
    for arguments in [[], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*arguments, "--help"])
        assert exc_info.value.code == 0


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
