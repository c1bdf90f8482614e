"""Shared streaming utilities: file sources, checkpoint and trigger configuration, and upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsdwell.session import borrowed_settings
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources import feeds
from newsdwell.sources.tables import Tables

FILES_PER_BATCH = 1_000

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    @classmethod
    def under(cls, outputs: Outputs, name: str) -> StreamConfig:
        return cls(outputs.path(f"checkpoints/{name}"))

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def start_upsert_stream(
    aggregated_df: DataFrame,
    upsert: Callable[[DataFrame], object],
    config: StreamConfig,
    with_batch_id: bool = False,
) -> StreamingQuery:
    """Start a streaming aggregation that calls ``upsert`` with the rows updated in each micro-batch.

    The rows hold running totals, so replaying a batch after a restart is idempotent. State can
    outgrow memory, so it is stored in RocksDB unless the session configures another state store.
    ``with_batch_id`` adds a ``batch_id`` column so that an additive ``upsert`` can detect replays.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            if with_batch_id
            else batch_df
        )

    with borrowed_settings(aggregated_df.sparkSession, _STATE_SETTINGS):
        return config.start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )


def read_line_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from plain-text or gzip files in ``landing_dir`` and its subdirectories."""
    reader = spark.readStream.schema("raw_line string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(landing_dir, recursiveFileLookup=True)


def replay_feed(
    tables: Tables, outputs: Outputs, feed: str, files_per_batch: int
) -> DataFrame:
    """Ingest the feed's lines from new ``raw_lines`` files into the landing directory, then stream all of it.

    Ingestion uses a checkpointed stream with a file sink, so each line is written exactly once.
    """
    landing_dir = outputs.path(f"landing/{feed}")
    lines_df = feeds.prepare_hourly_partitions(
        feeds.filter_feed_lines(tables.stream("raw_lines", files_per_batch), feed)
    )
    writer = lines_df.writeStream.format("text").partitionBy(*feeds.PARTITION_COLUMNS)
    config = StreamConfig.under(outputs, f"landing/{feed}")
    config.start(
        writer.options(path=landing_dir, compression="gzip")
    ).awaitTermination()
    return read_line_stream(outputs.spark, landing_dir, files_per_batch)
