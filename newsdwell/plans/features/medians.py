"""Typical read times per device, story and category, computed as means of per-instance medians."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.operators.ordering import positions_by_range, positions_in_one_task
from newsdwell.operators.quantiles import quantile_of_positions
from newsdwell.operators.reshape import unpivot
from newsdwell.operators.skew import skew_join, apply_by_group_size
from newsdwell.plans.entities import with_story_id
from newsdwell.plans.features.grains import DEFAULT_GRAINS, Grain
from newsdwell.plans.features.reads import load_recent_reads
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs
from newsdwell.sources.tables import Tables

# Categories with enough reads in every hour for a stable median. Names must match exactly.
MAIN_CATEGORIES = (
    "national",
    "entertainment",
    "sports",
    "technology",
    "world",
    "business",
    "politics",
    "startup",
)


def _mean_or_median(
    key: str, agg_by_value: Mapping[object, str], mean: Column, median: Column
) -> Column:
    """Select the mean or median aggregate for each value of column ``key``. An unused aggregate is not computed."""
    median_keys = [
        value for value, agg_name in agg_by_value.items() if agg_name == "median"
    ]
    if len(median_keys) in (0, len(agg_by_value)):
        return median if median_keys else mean
    return F.when(F.col(key).isin(median_keys), median).otherwise(mean)


def aggregate_typical_read_times(
    reads: DataFrame,
    entity_key: str,
    run: Run,
    grains: Sequence[Grain] = DEFAULT_GRAINS,
    all_hot: bool = False,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Compute ``avg_median`` and the number of non-empty ``instances`` per entity, grain and slot.

    Set ``all_hot`` to treat every key as hot when there are only a few large groups.
    Setting it or passing precomputed ``hot_keys`` skips hot key detection.
    """
    window_specs = list(dict.fromkeys(grain.cut for grain in grains))
    instances = unpivot(
        "cut",
        {
            window_specs.index(grain.cut): {"instance": grain.instance(run)}
            for grain in grains
        },
    )
    instance_keys = [entity_key, "cut", "instance"]
    within_agg = _mean_or_median(
        "cut",
        {window_specs.index(grain.cut): grain.within for grain in grains},
        mean=F.sum(F.col("seconds") * F.col("copies")) / F.sum("copies"),
        median=quantile_of_positions("seconds", 0.5),
    )
    slots = F.coalesce(
        *(
            F.when(F.col("cut") == index, _slots(spec, grains, run))
            for index, spec in enumerate(window_specs)
        )
    )
    across_agg = _mean_or_median(
        "grain",
        {grain.name: grain.across for grain in grains},
        mean=F.avg("typical"),
        median=F.median("typical"),
    )

    def aggregate_reads(
        df: DataFrame, add_positions: Callable[..., DataFrame]
    ) -> DataFrame:
        instance_reads = df.select(entity_key, "seconds", instances).dropna(
            subset=["instance"]
        )
        per_instance = (
            add_positions(instance_reads, instance_keys, "seconds")
            .groupBy(*instance_keys)
            .agg(within_agg.alias("typical"))
        )
        return (
            per_instance.select(entity_key, "typical", F.inline(slots))
            .dropna(subset=["slot"])
            .groupBy(entity_key, "grain", "slot")
            .agg(across_agg.alias("avg_median"), F.count("*").alias("instances"))
        )

    if all_hot:
        return aggregate_reads(reads, positions_by_range)
    return apply_by_group_size(
        reads.select(entity_key, "seconds", "last_ms"),
        [entity_key],
        # Repartition by entity before exploding reads per window spec, so both aggregations share one shuffle.
        ordinary=lambda df: aggregate_reads(
            df.repartition(entity_key), positions_in_one_task
        ),
        hot=lambda df: aggregate_reads(df, positions_by_range),
        hot_keys=hot_keys,
    )


def _slots(window_spec: Hashable, grains: Sequence[Grain], run: Run) -> Column:
    """Build the array of (grain, slot) structs that an instance of ``window_spec`` contributes to."""
    return F.array(
        *(
            F.struct(
                F.lit(grain.name).alias("grain"),
                grain.slot(scope, F.col("instance"), run).alias("slot"),
            )
            for grain in grains
            if grain.cut == window_spec
            for scope in grain.instances
        )
    )


def explode_reads_by_category(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row per read and main category assigned to any edition of its story."""
    story_categories = with_story_id(articles).select(
        "story_id", F.explode("categories").alias("category")
    )
    return skew_join(
        reads,
        story_categories.filter(F.col("category").isin(*MAIN_CATEGORIES)).distinct(),
        "story_id",
    )


def device_time_medians(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the table of typical read times per device and time bucket."""
    reads = load_recent_reads(Tables(spark, data_dir), run).week
    return Outputs(spark, run).table(
        "device_time_medians", aggregate_typical_read_times(reads, "device_id", run)
    )


def story_time_medians(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the table of typical read times per story and time bucket."""
    reads = load_recent_reads(Tables(spark, data_dir), run).week
    return Outputs(spark, run).table(
        "story_time_medians", aggregate_typical_read_times(reads, "story_id", run)
    )


def category_time_medians(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Overwrite the table of typical read times per main category and time bucket."""
    tables = Tables(spark, data_dir)
    reads = explode_reads_by_category(
        load_recent_reads(tables, run).week, tables.articles
    )
    return Outputs(spark, run).table(
        "category_time_medians",
        aggregate_typical_read_times(reads, "category", run, all_hot=True),
    )
