"""Jobs that publish the device and story serving collections and rebuild their feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.operators.ordering import first_per_group
from newsdwell.operators.skew import skew_join, hot_keys_by_column
from newsdwell.plans.entities import (
    DEVICE_STORY_KEYS,
    filter_by_story_ids,
    story_vectors,
)
from newsdwell.plans.features.events import (
    DEVICE,
    STORY,
    FeatureEntity,
    typical_times_for_today,
    with_story_age,
    with_read_time_features,
)
from newsdwell.plans.features.grains import (
    DEFAULT_SETTINGS,
    Grain,
    Settings,
    parse_grains,
)
from newsdwell.plans.features.medians import aggregate_typical_read_times
from newsdwell.plans.features.reads import RecentReads, load_recent_reads, number_reads
from newsdwell.plans.features.vectors import (
    deviation_weighted_vectors,
    replace_vector_table,
)
from newsdwell.plans.serving import current_tables
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables


def latest_servable_reads(
    reads: DataFrame, entity: FeatureEntity, devices: DataFrame, stories: DataFrame
) -> DataFrame:
    """Return the latest read per entity, among reads whose device and story both have a vector."""
    servable_reads = skew_join(
        filter_by_story_ids(reads, stories),
        devices.select("device_id"),
        "device_id",
        "left_semi",
    )
    return first_per_group(
        servable_reads, [entity.key], [F.desc("last_ms"), entity.other_key]
    )


def overwrite_serving_collection(
    latest_reads: DataFrame,
    entity: FeatureEntity,
    embeddings: DataFrame,
    outputs: Outputs,
    run: Run,
) -> DataFrame:
    """Publish one document per row of ``latest_reads`` with its embedding and features (nulls filled with 0)."""
    documents = latest_reads.join(embeddings, entity.key).select(
        entity.key,
        "embedding",
        F.array(*map(F.zeroifnull, entity.columns)).alias("features"),
        run.stamp().alias("updated_ms"),
    )
    return outputs.parquet(f"{entity.name}_feature_publish", documents)


def device_feature_publish(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the device serving collection with documents for the devices active today."""
    tables = current_tables(spark, data_dir, run)
    reads = load_recent_reads(tables, run)
    story_embeddings = story_vectors(tables.article_vectors, run.dimensions)
    latest_reads = _latest_with_features(reads, DEVICE, story_embeddings, run)
    device_embeddings = deviation_weighted_vectors(
        reads.week, story_embeddings, run.dimensions
    )
    return overwrite_serving_collection(
        latest_reads, DEVICE, device_embeddings, Outputs(spark, run), run
    )


def story_feature_publish(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the story serving collection with documents for the stories read today."""
    tables = current_tables(spark, data_dir, run)
    story_embeddings = story_vectors(tables.article_vectors, run.dimensions)
    latest_reads = _latest_with_features(
        load_recent_reads(tables, run), STORY, story_embeddings, run
    )
    return overwrite_serving_collection(
        latest_reads, STORY, story_embeddings, Outputs(spark, run), run
    )


def _latest_with_features(
    reads: RecentReads, entity: FeatureEntity, story_embeddings: DataFrame, run: Run
) -> DataFrame:
    devices_with_vector = (
        filter_by_story_ids(reads.week, story_embeddings).select("device_id").distinct()
    )
    latest_reads = latest_servable_reads(
        reads.today, entity, devices_with_vector, story_embeddings
    )
    return with_read_time_features(
        latest_reads, entity, typical_times_for_today(reads, entity, run), run
    )


def refresh_features(
    reads: RecentReads,
    tables: Tables,
    outputs: Outputs,
    run: Run,
    grains: Sequence[Grain],
) -> dict[str, DataFrame]:
    """Overwrite the four feature tables and both serving collections, and return them keyed by name."""
    story_embeddings = materialize(
        story_vectors(tables.article_vectors, run.dimensions)
    )
    hot_keys = hot_keys_by_column(reads.week, DEVICE_STORY_KEYS)

    def overwrite_read_times(entity: FeatureEntity) -> DataFrame:
        read_times = aggregate_typical_read_times(
            reads.week, entity.key, run, grains, hot_keys=hot_keys[entity.key]
        )
        return outputs.table(f"{entity.name}_time_medians", read_times)

    device_times, story_times, device_embeddings, enriched_reads = run_concurrently(
        outputs.spark,
        partial(overwrite_read_times, DEVICE),
        partial(overwrite_read_times, STORY),
        partial(
            replace_vector_table,
            reads.week,
            story_embeddings,
            tables,
            outputs,
            run,
            hot_keys[DEVICE.key],
        ),
        # Materialize today's reads: they are scanned twice because the day needs its own hot key detection.
        partial(number_reads, materialize(reads.today)),
    )
    for entity, read_times in ((DEVICE, device_times), (STORY, story_times)):
        enriched_reads = with_read_time_features(
            enriched_reads, entity, read_times, run, grains
        )
    events = outputs.table(
        "event_features", with_story_age(enriched_reads, tables.articles, run)
    )

    def publish(entity: FeatureEntity, embeddings: DataFrame) -> DataFrame:
        return overwrite_serving_collection(
            latest_servable_reads(events, entity, device_embeddings, story_embeddings),
            entity,
            embeddings,
            outputs,
            run,
        )

    device_documents, story_documents = run_concurrently(
        outputs.spark,
        partial(publish, DEVICE, device_embeddings),
        partial(publish, STORY, story_embeddings),
    )
    return {
        "device_time_medians": device_times,
        "story_time_medians": story_times,
        "deviation_device_vectors": device_embeddings,
        "event_features": events,
        "device_feature_publish": device_documents,
        "story_feature_publish": story_documents,
    }


def feature_refresh_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the four feature tables and both serving collections, and return their row counts.

    Settings are validated before anything is written. Every output is fully overwritten, so the
    job is safe to rerun after a failure at any point.
    """
    grains = parse_grains(settings)
    tables = current_tables(spark, data_dir, run)
    outputs = Outputs(spark, run)
    feature_outputs = refresh_features(
        load_recent_reads(tables, run), tables, outputs, run, grains
    )
    row_counts = (
        df.select(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, df in feature_outputs.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
