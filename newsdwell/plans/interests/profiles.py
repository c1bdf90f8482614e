"""Long-term interest labels and the profile documents exported to the notification service."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES, is_core
from newsdwell.functions.columns import ColumnOrName, deduplicate_sorted_array, flag
from newsdwell.operators.reshape import unpivot
from newsdwell.plans.entities import notifiable_devices
from newsdwell.plans.interests.ranks import build_monthly_panel
from newsdwell.plans.serving import get_or_create_device_store
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.session import run_concurrently
from newsdwell.sinks.keyed import KeyedTable
from newsdwell.sinks.outputs import Outputs
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables


@dataclass(frozen=True)
class LabelThresholds:
    """Inclusive mean-rank thresholds for high and low interest, and the standard deviation cutoff for stability."""

    high: float = 8
    low: float = 3
    steady_below: float = 1


DEFAULT_THRESHOLDS = LabelThresholds()


def _stability(category: str, thresholds: LabelThresholds) -> Column:
    """Aggregate a rank column into its mean, standard deviation and label.

    Uses integer sums so that comparisons are exact at the thresholds.
    """
    rank = F.col(category)
    months, rank_sum = F.count("*"), F.sum(rank)
    mean = rank_sum / months
    variance = (months * F.sum(rank * rank) - rank_sum * rank_sum) / F.greatest(
        months * (months - 1), F.lit(1)
    )
    stable = flag(variance < thresholds.steady_below**2)
    label = (
        F.when(mean >= thresholds.high, 2 + stable)
        .when(mean <= thresholds.low, -1 - stable)
        .otherwise(stable)
    )
    return F.struct(
        mean.alias("mean_rank"),
        F.sqrt(variance).alias("std_rank"),
        label.alias("stability_label"),
    )


def stability_by_device(
    panel: DataFrame, thresholds: LabelThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per device with a struct of mean rank, standard deviation and label per core category.

    The stable and unstable labels are, respectively, 3 and 2 for high interest, 1 and 0 for medium
    interest, and -2 and -1 for low interest.
    """
    return panel.groupBy("device_id").agg(
        *(_stability(name, thresholds).alias(name) for name in CORE_CATEGORIES)
    )


def build_label_matrix(stability: DataFrame) -> DataFrame:
    return stability.select(
        "device_id",
        *(F.col(name).stability_label.alias(name) for name in CORE_CATEGORIES),
    )


def notification_profiles(tables: Tables, run: Run) -> DataFrame:
    """Build interest profiles for the devices that receive personalised notifications."""
    scores = tables.category_scores.join(
        notifiable_devices(tables.devices), "device_id", "left_semi"
    )
    return to_profiles(
        build_label_matrix(stability_by_device(build_monthly_panel(scores))), run
    )


def to_profiles(labels: DataFrame, run: Run) -> DataFrame:
    now = run.stamp()
    return labels.select(
        "device_id",
        F.lit("active").alias("doc_status"),
        now.alias("created_ms"),
        now.alias("updated_ms"),
        *CORE_CATEGORIES,
        (F.greatest(*CORE_CATEGORIES) < 0).alias("all_negative"),
    )


def to_documents(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        F.col("device_id").alias("_id"),
        F.col("created_ms").alias("createdAt"),
        F.col("updated_ms").alias("updatedAt"),
        F.col("doc_status").alias("status"),
        F.struct(*CORE_CATEGORIES).alias("categoryGroup"),
    )


def export_profiles(profiles: DataFrame, outputs: Outputs) -> None:
    errors = profiles.filter("all_negative").select("device_id", *CORE_CATEGORIES)
    run_concurrently(
        outputs.spark,
        lambda: outputs.json(
            "notification_profiles/documents",
            to_documents(profiles),
            compression="none",
        ),
        lambda: outputs.csv("notification_profiles/errors", errors),
    )


def normalize_labels(entries: ColumnOrName) -> Column:
    """Sort and deduplicate category labels, keeping the highest per category and dropping entries with nulls."""
    non_null = F.filter(
        entries, lambda entry: entry.category.isNotNull() & entry.label.isNotNull()
    )
    return F.reverse(
        deduplicate_sorted_array(
            F.sort_array(F.coalesce(non_null, F.array()), asc=False), "category"
        )
    )


def upsert_profiles(store: KeyedTable, profiles: DataFrame) -> None:
    """Upsert each device's core labels, preserving its non-core labels.

    If every core label is negative, all of the device's labels are cleared.
    """
    non_core = F.coalesce(
        F.filter("category_group", lambda entry: ~is_core(entry.category)), F.array()
    )
    core = F.array(
        *(
            F.struct(F.lit(name).alias("category"), F.col(name).alias("label"))
            for name in CORE_CATEGORIES
        )
    )
    labels = F.when(~F.col("all_negative"), normalize_labels(F.concat(non_core, core)))
    with_stored = profiles.join(
        store.read().select("device_id", "category_group"), "device_id", "left"
    )
    updates = with_stored.select(
        "device_id", labels.alias("category_group"), "created_ms", "updated_ms"
    )
    store.upsert(updates, only_on_insert=["created_ms"])


def interest_stability_labels(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    thresholds: LabelThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Label each device's interest in each core category by its mean rank and stability across all months."""
    stability = materialize(
        stability_by_device(
            build_monthly_panel(Tables(spark, data_dir).category_scores), thresholds
        )
    )
    Outputs(spark, run).table(
        "interest_stability_matrix", build_label_matrix(stability)
    )
    unpivot_expr = unpivot(
        "category", {name: {"stability": name} for name in CORE_CATEGORIES}
    )
    return stability.select("device_id", unpivot_expr).select(
        "device_id", "category", "stability.*"
    )


def notification_profile_export(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write a JSON document of labels per device, and report devices whose labels are all negative."""
    profiles = materialize(notification_profiles(Tables(spark, data_dir), run))
    export_profiles(profiles, Outputs(spark, run))
    return profiles


def notification_profile_upsert(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert the new labels into the serving store and return the resulting labels for all devices."""
    tables = Tables(spark, data_dir)
    store = get_or_create_device_store(tables, Outputs(spark, run))
    upsert_profiles(store, notification_profiles(tables, run))
    entries = normalize_labels("category_group")
    return store.read().select(
        "device_id",
        entries.category.alias("categories"),
        entries.label.alias("labels"),
        "created_ms",
        "updated_ms",
    )
