"""Reading time and open rate per story and cluster, used to rank the feed and notifications."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.time import Days
from newsdwell.operators.skew import skew_join
from newsdwell.plans.entities import (
    english_story_events,
    filter_by_story_ids,
    aggregate_views_to_reads,
    recent_story_ids,
    get_cluster_assignments,
)
from newsdwell.plans.ingest.live_feeds import (
    count_live_notifications,
    live_notifications,
)
from newsdwell.plans.reading.engagement import load_history_with_engagement
from newsdwell.plans.reading.notifications import (
    count_notifications,
    filter_stored_notifications,
)
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import feeds
from newsdwell.sources.tables import Tables

STORY_CLUSTER_KEYS = ("story_id", "cluster_id")
NOTIFICATION_DAYS = 8
TOTALS_DAYS = 7

# Maps each story document store to the data type of its per-cluster values.
STORY_STORES = {
    "story_time_totals": "struct<total_seconds: double, read_count: bigint>",
    "story_time_scores": "double",
    "story_open_totals": "struct<pair_count: bigint, opened: bigint, shown: bigint>",
    "story_open_rates": "double",
}


def _rate(total_col: str, count_col: str) -> Column:
    """Return total / count, or null for at most one observation, which is too small a sample for ranking."""
    return F.when(F.col(count_col) > 1, F.col(total_col) / F.col(count_col))


def aggregate_read_times(reads: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate total seconds and read count per story and cluster, excluding devices without a cluster."""
    grouped = skew_join(reads, memberships, "device_id").groupBy(*STORY_CLUSTER_KEYS)
    return grouped.agg(
        F.sum("seconds").alias("total_seconds"), F.count("*").alias("read_count")
    )


def aggregate_open_rates(clustered_counts: DataFrame) -> DataFrame:
    """Sum device-level notification counts per story and cluster, and add the open rate."""
    totals = clustered_counts.groupBy(*STORY_CLUSTER_KEYS).agg(
        F.count("*").alias("pair_count"),
        F.zeroifnull(F.sum("opened")).alias("opened"),
        F.zeroifnull(F.sum("shown")).alias("shown"),
    )
    return with_open_rate(totals)


def with_open_rate(totals: DataFrame) -> DataFrame:
    return totals.withColumn("open_rate", _rate("opened", "shown"))


def recent_notification_counts(tables: Tables, run: Run) -> DataFrame:
    """Count notifications per device and recent story, with separate rows for history and today's live feed."""
    stored = count_notifications(
        filter_stored_notifications(
            tables.other_events, run.last_full_days(NOTIFICATION_DAYS)
        )
    )
    lines = feeds.filter_feed_lines(tables.raw_lines, feeds.FLAT_FEED).filter(
        F.col("folder_date") == run.day
    )
    live = count_live_notifications(live_notifications(lines))
    return filter_by_story_ids(
        stored.unionByName(live),
        recent_story_ids(tables.articles, run.time, NOTIFICATION_DAYS),
    )


def build_story_documents(rows: DataFrame, value: Column) -> DataFrame:
    """Build one row per story with a ``clusters`` map from cluster id to ``value``, omitting nulls."""
    entries = F.collect_list(F.when(value.isNotNull(), F.struct("cluster_id", value)))
    return rows.groupBy("story_id").agg(
        F.map_from_entries(F.sort_array(entries)).alias("clusters")
    )


def story_store(outputs: Outputs, name: str) -> KeyedTable:
    schema = f"story_id string, clusters map<bigint, {STORY_STORES[name]}>, created_ms bigint, updated_ms bigint"
    return KeyedTable(outputs.spark, outputs.path(name), ["story_id"], schema)


def _upsert_documents(
    outputs: Outputs, name: str, rows: DataFrame, value: Column, run: Run
) -> None:
    now = run.stamp()
    documents = build_story_documents(rows, value).withColumns(
        {"created_ms": now, "updated_ms": now}
    )
    story_store(outputs, name).upsert(documents, only_on_insert=["created_ms"])


def _publish(
    rows: DataFrame, store_columns: dict[str, Column], outputs: Outputs, run: Run
) -> DataFrame:
    rows = materialize(rows)
    run_concurrently(
        outputs.spark,
        *(
            partial(_upsert_documents, outputs, name, rows, value, run)
            for name, value in store_columns.items()
        ),
    )
    return rows


def publish_time_scores(
    tables: Tables, memberships: DataFrame, outputs: Outputs, run: Run
) -> DataFrame:
    totals = aggregate_read_times(
        load_history_with_engagement(tables, run).filter("is_engaged"), memberships
    )
    store_columns = {
        "story_time_totals": F.struct("total_seconds", "read_count"),
        "story_time_scores": F.col("score"),
    }
    return _publish(
        totals.withColumn("score", _rate("total_seconds", "read_count")),
        store_columns,
        outputs,
        run,
    )


def publish_open_rates(
    tables: Tables, memberships: DataFrame, outputs: Outputs, run: Run
) -> DataFrame:
    rates = aggregate_open_rates(
        skew_join(recent_notification_counts(tables, run), memberships, "device_id")
    )
    store_columns = {
        "story_open_totals": F.struct("pair_count", "opened", "shown"),
        "story_open_rates": F.col("open_rate"),
    }
    return _publish(rates, store_columns, outputs, run)


def weekly_totals_store(outputs: Outputs) -> KeyedTable:
    schema = """story_id string, clusters map<bigint, struct<total_seconds: double, read_count: bigint>>,
                created_on date, updated_on date"""
    return KeyedTable(
        outputs.spark, outputs.path("story_weekly_totals"), ["story_id"], schema
    )


def upsert_weekly_totals(store: KeyedTable, tables: Tables, day: date) -> None:
    """Upsert per-cluster totals for stories read in the week before ``day``, skipping those updated after it."""
    views = tables.front_events.filter(
        Days.before(day, TOTALS_DAYS).holds() & F.col("time_spent").isNotNull()
    )
    totals = aggregate_read_times(
        aggregate_views_to_reads(english_story_events(views)),
        get_cluster_assignments(tables.device_store),
    )
    documents = build_story_documents(totals, F.struct("total_seconds", "read_count"))
    updates = documents.join(
        store.read().filter(F.col("updated_on") > day), "story_id", "left_anti"
    )
    dated_updates = updates.withColumns(
        {"created_on": F.lit(day), "updated_on": F.lit(day)}
    )
    store.upsert(dated_updates, only_on_insert=["created_on"])


def cluster_time_scores(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score each story per cluster by the mean time of its engaged reads, and publish the scores."""
    tables = current_tables(spark, data_dir, run)
    return publish_time_scores(
        tables, get_cluster_assignments(tables.device_store), Outputs(spark, run), run
    )


def cluster_open_rates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Score each recent story per cluster by its notification open rate, and publish the rates."""
    tables = current_tables(spark, data_dir, run)
    return publish_open_rates(
        tables, get_cluster_assignments(tables.device_store), Outputs(spark, run), run
    )


def story_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert weekly story reading totals for each of ``days`` (default: yesterday) and return all stored totals."""
    tables = current_tables(spark, data_dir, run)
    store = weekly_totals_store(Outputs(spark, run))
    for day in days or [run.days_ago(1)]:
        upsert_weekly_totals(store, tables, day)
    entries = store.read().select(
        "*", F.explode("clusters").alias("cluster_id", "totals")
    )
    return entries.select(*STORY_CLUSTER_KEYS, "totals.*", "created_on", "updated_on")
