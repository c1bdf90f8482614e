"""Running view and notification aggregates over the live JSON feeds. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdwell.functions.events import (
    NOTIFICATION_OPENED,
    event_name_in_ignore_case,
    adjust_shown_count,
)
from newsdwell.operators.skew import skew_join
from newsdwell.plans.clusters.scores import STORY_CLUSTER_KEYS, with_open_rate
from newsdwell.plans.entities import DEVICE_STORY_KEYS, get_cluster_assignments
from newsdwell.plans.ingest.live_feeds import (
    count_live_notifications,
    live_notifications,
    live_reads,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.feeds import BATCH_FEED, FLAT_FEED
from newsdwell.sources.tables import Tables
from newsdwell.streaming.runner import (
    FILES_PER_BATCH,
    StreamConfig,
    replay_feed,
    start_upsert_stream,
)

_OPEN_TOTAL_COLUMNS = ("device_count", "opened", "shown")


def max_view_times_table(outputs: Outputs) -> KeyedTable:
    schema = "device_id string, story_id string, seconds int"
    return KeyedTable(
        outputs.spark, outputs.path("live_views"), DEVICE_STORY_KEYS, schema
    )


def notification_counts_table(outputs: Outputs) -> KeyedTable:
    schema = (
        "device_id string, story_id string, shown bigint, opened bigint, seconds double"
    )
    return KeyedTable(
        outputs.spark,
        outputs.path("live_notification_counts"),
        DEVICE_STORY_KEYS,
        schema,
    )


def open_rates_table(outputs: Outputs) -> KeyedTable:
    schema = "story_id string, cluster_id bigint, device_count bigint, opened bigint, shown bigint, open_rate double"
    return KeyedTable(
        outputs.spark, outputs.path("live_open_rates"), STORY_CLUSTER_KEYS, schema
    )


def start_max_view_times(
    batch_lines: DataFrame, outputs: Outputs, config: StreamConfig
) -> StreamingQuery:
    return start_upsert_stream(
        live_reads(batch_lines), max_view_times_table(outputs).upsert, config
    )


def start_notification_counts(
    flat_lines: DataFrame, outputs: Outputs, config: StreamConfig
) -> StreamingQuery:
    counts = count_live_notifications(live_notifications(flat_lines))
    return start_upsert_stream(
        counts, notification_counts_table(outputs).upsert, config
    )


def events_and_running_counts(notifications: DataFrame) -> DataFrame:
    """Union per-event ``is_open`` rows with running ``opened`` and ``shown`` counts per updated device-story pair.

    The two counts are the pair's streaming state, which is looked up by key and never scanned.
    """
    flags = notifications.select(
        *DEVICE_STORY_KEYS,
        event_name_in_ignore_case(NOTIFICATION_OPENED).alias("is_open"),
    )
    # Both union branches reuse this shuffle, so each line is parsed once. Partitioning by the pair alone
    # would make the partial aggregation share task memory with the stateful merge.
    events = flags.repartition(*DEVICE_STORY_KEYS, "is_open")
    is_open = F.col("is_open")
    counts = events.groupBy(*DEVICE_STORY_KEYS).agg(
        F.count_if(is_open).alias("opened"), F.count_if(~is_open).alias("shown")
    )
    return counts.unionByName(events, allowMissingColumns=True)


def compute_pair_increments(batch_df: DataFrame) -> DataFrame:
    """Compute the increments per device-story pair for a micro-batch of :func:`events_and_running_counts`.

    Each pair's impression count is raised to at least its open count, so an event's effect depends on
    the pair's previous counts. These are its running counts minus the events in the micro-batch.
    """
    opened = F.max("opened")
    shown = F.max("shown")
    is_open = F.col("is_open")
    opened_before = opened - F.count_if(is_open)
    shown_before = shown - F.count_if(~is_open)
    # Repartition first so that the stateful tasks do not build another hash table of all their pairs.
    grouped = batch_df.repartition(*DEVICE_STORY_KEYS).groupBy(
        "batch_id", *DEVICE_STORY_KEYS
    )
    return grouped.agg(
        (opened_before + shown_before == 0).cast("long").alias("device_count"),
        (opened - opened_before).alias("opened"),
        (
            adjust_shown_count(shown, opened)
            - adjust_shown_count(shown_before, opened_before)
        ).alias("shown"),
    )


def _open_totals_table(spark: SparkSession, config: StreamConfig) -> KeyedTable:
    """Return the table of running totals and last applied batch IDs, stored in the checkpoint that scopes the IDs."""
    schema = "story_id string, cluster_id bigint, batch_id bigint, device_count bigint, opened bigint, shown bigint"
    return KeyedTable(spark, f"{config.checkpoint}/totals", STORY_CLUSTER_KEYS, schema)


def _apply_increments_idempotently(
    increments: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return new totals for the affected story-cluster keys. A micro-batch replayed after a restart is a no-op."""
    stored = F.col("_stored")

    def compute_total(name: str) -> Column:
        already_applied = stored["batch_id"] == F.col("batch_id")
        return F.when(already_applied, stored[name]).otherwise(
            F.zeroifnull(stored[name]) + F.col(name)
        )

    previous_totals = totals.select(
        *STORY_CLUSTER_KEYS, F.struct("batch_id", *_OPEN_TOTAL_COLUMNS).alias("_stored")
    )
    joined = increments.join(previous_totals, list(STORY_CLUSTER_KEYS), "left")
    return joined.withColumns(
        {name: compute_total(name) for name in _OPEN_TOTAL_COLUMNS}
    ).drop("_stored")


def start_open_rates(
    flat_lines: DataFrame, clusters: DataFrame, outputs: Outputs, config: StreamConfig
) -> StreamingQuery:
    """Add each micro-batch's increments to running totals per story and cluster, and upsert those that changed."""
    totals = _open_totals_table(outputs.spark, config)
    rates = open_rates_table(outputs)

    def upsert_rates(batch_df: DataFrame) -> None:
        grouped = skew_join(
            compute_pair_increments(batch_df), clusters, "device_id"
        ).groupBy("batch_id", *STORY_CLUSTER_KEYS)
        increments = grouped.agg(
            *(F.sum(name).alias(name) for name in _OPEN_TOTAL_COLUMNS)
        )
        updated_totals = totals.upsert(
            _apply_increments_idempotently(increments, totals.read())
        )
        rates.upsert(with_open_rate(updated_totals))

    counts = events_and_running_counts(live_notifications(flat_lines))
    return start_upsert_stream(counts, upsert_rates, config, with_batch_id=True)


def stream_raw_views(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the maximum view time per device and story from the batch feed."""
    outputs = Outputs(spark, run)
    lines = replay_feed(Tables(spark, data_dir), outputs, BATCH_FEED, files_per_batch)
    start_max_view_times(
        lines, outputs, StreamConfig.under(outputs, "live_views")
    ).awaitTermination()
    return max_view_times_table(outputs).read()


def stream_notification_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the notification impression and open counts per device and story from the flat feed."""
    outputs = Outputs(spark, run)
    lines = replay_feed(Tables(spark, data_dir), outputs, FLAT_FEED, files_per_batch)
    start_notification_counts(
        lines, outputs, StreamConfig.under(outputs, "live_notification_counts")
    ).awaitTermination()
    return notification_counts_table(outputs).read()


def stream_cluster_open_rates(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each story's open rate per device cluster from the flat feed."""
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, run)
    lines = replay_feed(tables, outputs, FLAT_FEED, files_per_batch)
    config = StreamConfig.under(outputs, "live_open_totals")
    start_open_rates(
        lines, get_cluster_assignments(tables.device_store), outputs, config
    ).awaitTermination()
    return open_rates_table(outputs).read()
