"""End-to-end partner export: writes three date-partitioned datasets and applies snapshot retention."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.plans.exports.content import export_content
from newsdwell.plans.exports.events import export_events
from newsdwell.plans.exports.export_day import export_folder
from newsdwell.plans.exports.users import export_users
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources import files
from newsdwell.sources.tables import Tables

log = logging.getLogger(__name__)

EXPORTERS = {"event": export_events, "content": export_content, "user": export_users}
# Content and users are full snapshots, superseded by later exports. Events are retained indefinitely.
SNAPSHOT_DATASETS = ("content", "user")
SNAPSHOT_RETENTION = timedelta(days=7)


def export_days(tables: Tables, outputs: Outputs, days: Sequence[date]) -> list[str]:
    """Export each day sequentially, overwriting its folders and expiring the week-old snapshots.

    An expired snapshot is deleted only if this call created it. The library never deletes
    pre-existing data, so the paths of expired snapshots from earlier calls are returned for the
    caller's storage tooling to remove.
    """
    managed_folders = files.ManagedFolders(outputs.spark)
    pending_cleanup = set()
    for day in days:
        for dataset in SNAPSHOT_DATASETS:
            managed_folders.create(outputs.path(export_folder(dataset, day)))
        _export_day(tables, outputs, day)
        for dataset in SNAPSHOT_DATASETS:
            expired_path = outputs.path(
                export_folder(dataset, day - SNAPSHOT_RETENTION)
            )
            if not managed_folders.remove(expired_path) and files.exists(
                outputs.spark, expired_path
            ):
                pending_cleanup.add(expired_path)
    return sorted(pending_cleanup)


def _export_day(tables: Tables, outputs: Outputs, day: date) -> None:
    run_concurrently(
        outputs.spark,
        *(partial(exporter, tables, outputs, day) for exporter in EXPORTERS.values()),
    )


def count_exported_records(outputs: Outputs) -> DataFrame:
    """Count the records in each completed export folder under the output root."""
    counts = []
    for folder in files.list_complete_folders(
        outputs.spark, outputs.path(f"{{{','.join(EXPORTERS)}}}/*/*/*")
    ):
        dataset, *date_parts = folder.split("/")[-4:]
        counts.append(
            outputs.spark.read.text(folder).select(
                F.lit(dataset).alias("dataset"),
                F.lit(date(*map(int, date_parts))).alias("export_day"),
                F.count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.unionByName, counts)


def daily_export_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Run the partner export for ``days`` (default: yesterday) and return row counts for the remaining folders."""
    days = days or [run.days_ago(1)]
    outputs = Outputs(spark, run)
    for folder in export_days(Tables(spark, data_dir), outputs, days):
        log.warning(
            "snapshot of an earlier run has expired and can be removed: %s", folder
        )
    return count_exported_records(outputs)
