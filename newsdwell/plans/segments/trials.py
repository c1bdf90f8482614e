"""Audience sampling for notification A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.draws import random_order
from newsdwell.operators.ordering import number_all_rows
from newsdwell.plans.entities import notifiable_devices
from newsdwell.plans.interests.profiles import build_label_matrix, stability_by_device
from newsdwell.plans.interests.ranks import build_monthly_panel
from newsdwell.plans.segments.counters import count_viewing_days
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

MAX_AUDIENCE_SIZE = 100_000


def trial_pool(tables: Tables, run: Run) -> DataFrame:
    """Return notifiable devices that were active this month, excluding those in a previous audience."""
    previously_enrolled = tables.device_store.filter(F.size("category_group") > 0)
    return (
        count_viewing_days(tables.category_trend, run.month)
        .join(notifiable_devices(tables.devices), "device_id", "left_semi")
        .join(previously_enrolled, "device_id", "left_anti")
    )


def assign_ab_groups(pool: DataFrame, largest_audience: int, seed: int) -> DataFrame:
    """Randomly sample up to half of the pool and assign the devices alternately to arms ``a`` and ``b``."""
    randomized = number_all_rows(
        pool, [random_order("trial", seed, "device_id"), "device_id"]
    )
    row_no = F.col("row_no")
    audience = randomized.filter(
        (2 * row_no - 1 <= F.col("group_size")) & (row_no <= largest_audience)
    )
    return audience.withColumn("arm", F.when(row_no % 2 == 1, "a").otherwise("b")).drop(
        "row_no", "group_size"
    )


def experiment_sample(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    largest_audience: int = MAX_AUDIENCE_SIZE,
) -> DataFrame:
    """Sample a reproducible random audience with two balanced arms and write it partitioned by arm."""
    audience = assign_ab_groups(
        trial_pool(current_tables(spark, data_dir, run), run),
        largest_audience,
        run.seed,
    )
    return Outputs(spark, run).parquet(
        "trial_audience", audience.select("device_id", "arm", "days_active"), ["arm"]
    )


def trial_interest_labels(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    audience_file: str | None = None,
    largest_audience: int = MAX_AUDIENCE_SIZE,
) -> DataFrame:
    """Compute interest labels for the trial's devices only and write them to CSV with each device's arm.

    ``audience_file`` is a JSON Lines file with ``device_id`` and ``arm``. If omitted, the audience is
    the one that :func:`experiment_sample` selects. Devices without scores have null labels.
    """
    tables = current_tables(spark, data_dir, run)
    if audience_file:
        audience = (
            spark.read.schema("device_id string, arm string")
            .json(audience_file, mode="FAILFAST")
            .distinct()
        )
    else:
        audience = assign_ab_groups(
            trial_pool(tables, run), largest_audience, run.seed
        ).select("device_id", "arm")
    panel = build_monthly_panel(
        tables.category_scores.join(audience, "device_id", "left_semi")
    )
    labels = materialize(
        audience.join(
            build_label_matrix(stability_by_device(panel)), "device_id", "left"
        )
    )
    Outputs(spark, run).csv("trial_interest_labels", labels)
    return labels
