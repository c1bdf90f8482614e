"""Event-level features for training and serving: today's reads with device and story read-time aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import EPSILON, flag
from newsdwell.functions.draws import hash_bucket
from newsdwell.operators.skew import skew_join, hot_keys_by_column
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    story_vectors,
    with_device_and_story_vectors,
)
from newsdwell.plans.features.grains import DEFAULT_GRAINS, OVERALL, PER_SLOT, Grain
from newsdwell.plans.features.medians import aggregate_typical_read_times
from newsdwell.plans.features.reads import RecentReads, load_recent_reads, number_reads
from newsdwell.plans.features.vectors import deviation_weighted_vectors
from newsdwell.plans.serving import current_tables
from newsdwell.plans.stories.catalog import story_ages
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs, sort_for_partitioned_write
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables

# The eight features per entity, in serving order: column suffix -> (grain, scope).
FEATURES = {
    "d": ("D", OVERALL),
    "qd_slot": ("QD", PER_SLOT),
    "dw_slot": ("DW", PER_SLOT),
    "hd_slot": ("HD", PER_SLOT),
    "qd": ("QD", OVERALL),
    "hd": ("HD", OVERALL),
    "dw": ("DW", OVERALL),
    "wnd": ("WND", OVERALL),
}
FEATURE_GRAINS = tuple(
    grain for grain in DEFAULT_GRAINS if (grain.name, OVERALL) in FEATURES.values()
)
TRAINING_BUCKETS = 300


@dataclass(frozen=True)
class FeatureEntity:
    """An entity type (device or story) with its join keys and feature column prefix."""

    name: str
    key: str
    other_key: str
    prefix: str

    @property
    def columns(self) -> list[str]:
        return [f"{self.prefix}_{suffix}" for suffix in FEATURES]


DEVICE = FeatureEntity("device", key="device_id", other_key="story_id", prefix="dev")
STORY = FeatureEntity("story", key="story_id", other_key="device_id", prefix="story")


def with_read_time_features(
    reads: DataFrame,
    side: FeatureEntity,
    read_times: DataFrame,
    run: Run,
    grains: Sequence[Grain] = DEFAULT_GRAINS,
) -> DataFrame:
    """Add an entity's eight features: its typical read times for the time buckets containing each read.

    An entity has at most 41 typical read times. They are collected into a map so only one join is needed.
    """
    grains_by_name = {grain.name: grain for grain in grains}

    def lookup_feature(grain_name: str, scope: str) -> Column:
        grain = grains_by_name.get(grain_name)
        if grain is None:
            return F.lit(None).cast("double")
        return F.col("_times")[
            F.concat(F.lit(grain_name), grain.slot(scope, grain.instance(run), run))
        ]

    entries = F.collect_list(F.struct(F.concat("grain", "slot"), "avg_median"))
    read_time_maps = read_times.groupBy(side.key).agg(
        F.map_from_entries(entries).alias("_times")
    )
    features = {
        column: lookup_feature(*spec)
        for column, spec in zip(side.columns, FEATURES.values())
    }
    return (
        skew_join(reads, read_time_maps, side.key, "left")
        .withColumns(features)
        .drop("_times")
    )


def with_story_age(reads: DataFrame, articles: DataFrame, run: Run) -> DataFrame:
    return skew_join(
        reads,
        story_ages(articles, run).select("story_id", "hr_since_publish"),
        "story_id",
        "left",
    )


def typical_times_for_today(
    reads: RecentReads, side: FeatureEntity, run: Run, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Compute the past week's typical read times, only for devices or stories with a read today."""
    active_entity_reads = skew_join(
        reads.week, reads.today.select(side.key).distinct(), side.key, "left_semi"
    )
    return aggregate_typical_read_times(
        active_entity_reads, side.key, run, FEATURE_GRAINS, hot_keys=hot_keys
    )


def _with_device_and_story_features(
    today_reads: DataFrame,
    reads: RecentReads,
    run: Run,
    hot_keys: Mapping[str, DataFrame],
) -> DataFrame:
    device_times, story_times = run_concurrently(
        today_reads.sparkSession,
        *(
            partial(typical_times_for_today, reads, side, run, hot_keys[side.key])
            for side in (DEVICE, STORY)
        ),
    )
    return with_read_time_features(
        with_read_time_features(today_reads, DEVICE, device_times, run),
        STORY,
        story_times,
        run,
    )


def event_features(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the event features table: today's reads with sixteen read-time features and story age."""
    tables = current_tables(spark, data_dir, run)
    reads = load_recent_reads(tables, run)
    enriched_reads = _with_device_and_story_features(
        number_reads(reads.today),
        reads,
        run,
        hot_keys_by_column(reads.week, DEVICE_STORY_KEYS),
    )
    return Outputs(spark, run).table(
        "event_features", with_story_age(enriched_reads, tables.articles, run)
    )


def rated_reads(tables: Tables, run: Run) -> DataFrame:
    """Return today's reads that have both a device and a story vector, with features and a binary label.

    ``rating`` is 1 when the read lasted at least the device's typical read time.
    """
    reads = load_recent_reads(tables, run)
    story_embeddings = story_vectors(tables.article_vectors, run.dimensions)
    # Materialize today's reads: three steps use them, and each would otherwise rescan the full week.
    reads = replace(reads, today=materialize(reads.today))
    hot_keys = hot_keys_by_column(reads.week, DEVICE_STORY_KEYS)
    device_embeddings = deviation_weighted_vectors(
        reads.week, story_embeddings, run.dimensions, hot_keys[DEVICE.key]
    ).drop("total_weight")
    deviation = F.col("seconds") - F.col("dev_d")
    labeled_reads = _with_device_and_story_features(
        reads.today, reads, run, hot_keys
    ).withColumns(
        {"deviation": deviation, "rating": flag(deviation >= -EPSILON).cast("double")}
    )
    return with_device_and_story_vectors(
        labeled_reads, device_embeddings, story_embeddings
    )


def rating_training_frame(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write the training set: today's reads, labeled by whether they reached the device's typical read time.

    Rows include the features and both vectors. The output is partitioned by device hash bucket so
    that a training job can load one bucket at a time.
    """
    tables = current_tables(spark, data_dir, run)
    training_set = materialize(
        rated_reads(tables, run).withColumn(
            "bucket_no", hash_bucket("device_id", TRAINING_BUCKETS)
        )
    )
    sorted_training_set = sort_for_partitioned_write(
        training_set, "bucket_no", "device_id", "last_ms", "story_id"
    )
    Outputs(spark, run).write_parquet(
        "rating_training_frame", sorted_training_set, ["bucket_no"]
    )
    return training_set
