from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from newsdwell import Run
from newsdwell.jobs import all_jobs
from newsdwell.operators.skew import HOT_GROUP_SETTING
from newsdwell.plans.rehearsals import INCREMENTAL_CUTOFFS, SIMULATION_DAYS
from newsdwell.session import build_session
from tests.rough_tables import write_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

# Jobs that are tested over a sequence of runs, and jobs that depend on an upstream job's output.
SEQUENCES = {
    "daily_export_run": {"days": SIMULATION_DAYS},
    "story_totals_upsert": {"days": SIMULATION_DAYS},
    "vector_store_append": {"cutoffs": INCREMENTAL_CUTOFFS},
}
RUN_AFTER = {
    "live_open_scores": "open_logistic_model",
    "saved_popularity_reads": "story_popularity",
}


@dataclass(frozen=True)
class JobResult:
    """A job's result table and output directory."""

    table: pa.Table
    root: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def read_json(self, subdir: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_json(path, lines=True, dtype=False)
            for path in (self.root / subdir).glob("part-*")
        )

    def read_csv(self, subdir: str) -> pd.DataFrame:
        return pd.concat(
            pd.read_csv(path, dtype={"device_id": str})
            for path in (self.root / subdir).glob("part-*")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving; results must not depend on the time zone."""
    session = build_session(
        "newsdwell-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(
        os.environ.get("TEST_DATA_DIR")
        or pytest.exit("set TEST_DATA_DIR to the folder of the sample tables")
    )


@pytest.fixture(scope="session")
def rough(samples, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(samples / "sf0.01", data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def finished(spark, rough, tmp_path_factory, request) -> Callable[..., JobResult]:
    """Return a cached runner for jobs with default parameters, using the edge-case tables by default.

    Small jobs leave most cores idle, so jobs for selected tests marked ``run_ahead`` run
    concurrently up front. A job that fails there is rerun by its test, which reports the error.
    """
    base_dir = tmp_path_factory.mktemp("jobs")

    @cache
    def run_job(name: str, data_dir: str) -> JobResult:
        output_root = base_dir / Path(data_dir).name / name
        run = Run(output_root=str(output_root), database=name)
        if name in RUN_AFTER:
            all_jobs()[RUN_AFTER[name]](spark, data_dir, run)
        return JobResult(
            all_jobs()[name](spark, data_dir, run, **SEQUENCES.get(name, {})).toArrow(),
            output_root,
        )

    run_ahead_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.get_closest_marker("run_ahead")
    ]
    with ThreadPoolExecutor(4) as pool:
        for name in run_ahead_jobs:
            pool.submit(run_job, name, rough)
    return lambda name, data_dir=rough: run_job(name, data_dir)


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(output_root=str(tmp_path / "out"))


@pytest.fixture
def tables_of(samples, tmp_path) -> Callable[..., str]:
    """Return a function that writes tables from lists of partial rows and returns their directory."""
    return partial(write_tables, samples / "sf0.001", tmp_path / "tables")


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, object]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure) -> None:
    """Simulate large tables by lowering the skew threshold and disabling automatic broadcast joins."""
    configure({HOT_GROUP_SETTING: 40, "spark.sql.autoBroadcastJoinThreshold": -1})
