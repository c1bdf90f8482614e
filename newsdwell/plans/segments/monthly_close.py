"""Monthly close: add the latest month to the stored rank panel and recompute all device labels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.operators.reshape import unpivot
from newsdwell.plans.entities import notifiable_devices
from newsdwell.plans.interests.profiles import (
    to_profiles,
    export_profiles,
    build_label_matrix,
    stability_by_device,
)
from newsdwell.plans.interests.ranks import build_monthly_panel
from newsdwell.plans.segments.scoring import interest_rank_run
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs, with_output_root
from newsdwell.sinks.scratch import materialize
from newsdwell.sources import files
from newsdwell.sources.tables import Tables

PANEL_NAME = "interest_panel"


def add_month_to_panel(
    panel_outputs: Outputs, archive: DataFrame, new_ranks: DataFrame, run: Run
) -> DataFrame:
    """Seed the panel from the archive if needed, overwrite the run date's partition and return the full panel."""
    if not files.is_complete(panel_outputs.spark, panel_outputs.path(PANEL_NAME)):
        panel_outputs.write_parquet(PANEL_NAME, archive, ["grouping_date"])
    panel_outputs.days(PANEL_NAME, new_ranks, "grouping_date", [run.day])
    return panel_outputs.spark.read.schema(archive.schema).parquet(
        panel_outputs.path(PANEL_NAME)
    )


def monthly_profile_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    panel_root: str | None = None,
) -> DataFrame:
    """Add the latest ranks to the stored panel, relabel devices and export their notification profiles.

    The panel is stored under ``panel_root``, which defaults to the output root. The result includes
    each new label and the ``old_label`` computed without the added month.
    """
    run = with_output_root(spark, run)
    tables = Tables(spark, data_dir)
    outputs = Outputs(spark, run)
    panel_outputs = Outputs(
        spark, replace(run, output_root=panel_root or run.output_root)
    )
    panel = add_month_to_panel(
        panel_outputs,
        build_monthly_panel(tables.category_scores),
        interest_rank_run(spark, data_dir, run),
        run,
    )

    stability = materialize(stability_by_device(panel))
    outputs.table("interest_stability_matrix", build_label_matrix(stability))
    notifiable = notifiable_devices(tables.devices)
    stability, panel = (
        df.join(notifiable, "device_id", "left_semi") for df in (stability, panel)
    )
    export_profiles(to_profiles(build_label_matrix(stability), run), outputs)

    previous_labels = build_label_matrix(
        stability_by_device(panel.filter(F.col("grouping_date") != run.day))
    )
    cols_by_category = {
        category: {"stability": category, "old_label": F.col("old")[category]}
        for category in CORE_CATEGORIES
    }
    return (
        stability.join(
            panel.groupBy("device_id").agg(F.count("*").alias("month_count")),
            "device_id",
        )
        .join(
            previous_labels.select(
                "device_id", F.struct(*CORE_CATEGORIES).alias("old")
            ),
            "device_id",
            "left",
        )
        .select("device_id", "month_count", unpivot("category", cols_by_category))
        .select("device_id", "category", "month_count", "stability.*", "old_label")
    )
