"""Device vectors built from story vectors, weighted by deviation from the device's median read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import EPSILON
from newsdwell.functions.vectors import divide_vector
from newsdwell.operators.quantiles import exact_quantiles
from newsdwell.operators.skew import skew_join
from newsdwell.operators.vector_sums import sum_vectors
from newsdwell.plans.entities import story_vectors, with_master_columns
from newsdwell.plans.features.reads import load_recent_reads
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables


def with_deviation(reads: DataFrame, hot_devices: DataFrame | None = None) -> DataFrame:
    """Add ``deviation``: the read time in seconds minus the device's exact median read time."""
    medians = exact_quantiles(
        reads, ["device_id"], "seconds", {"usual_seconds": 0.5}, hot_devices
    )
    deviation = F.col("seconds") - F.col("usual_seconds")
    return skew_join(reads, medians, "device_id").select(
        *reads.columns, deviation.alias("deviation")
    )


def deviation_weighted_vectors(
    reads: DataFrame,
    story_embeddings: DataFrame,
    dimensions: int,
    hot_devices: DataFrame | None = None,
) -> DataFrame:
    """Compute the deviation-weighted average of story vectors for each device.

    If the weights sum to approximately zero, the divisor falls back to 1.
    """
    weighted_reads = skew_join(
        with_deviation(reads, hot_devices), story_embeddings, "story_id"
    )
    weighted_sums = sum_vectors(weighted_reads, ["device_id"], dimensions, "deviation")
    divisor = F.when(F.abs("total_weight") > EPSILON, F.col("total_weight")).otherwise(
        1.0
    )
    return weighted_sums.select(
        "device_id",
        divide_vector("embedding", divisor).alias("embedding"),
        "total_weight",
    )


def replace_vector_table(
    reads: DataFrame,
    stories: DataFrame,
    tables: Tables,
    outputs: Outputs,
    run: Run,
    hot_devices: DataFrame | None = None,
) -> DataFrame:
    device_embeddings = deviation_weighted_vectors(
        reads, stories, run.dimensions, hot_devices
    )
    return outputs.table(
        "deviation_device_vectors",
        with_master_columns(device_embeddings, tables.devices, "group_code"),
    )


def deviation_device_vectors(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the device vector table, weighting above-median reads positively and shorter ones negatively."""
    tables = current_tables(spark, data_dir, run)
    story_embeddings = story_vectors(tables.article_vectors, run.dimensions)
    return replace_vector_table(
        load_recent_reads(tables, run).week,
        story_embeddings,
        tables,
        Outputs(spark, run),
        run,
    )
