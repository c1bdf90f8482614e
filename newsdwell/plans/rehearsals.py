"""Multi-run simulations that exercise a job's full lifecycle on real input.

Each uses a new scratch directory and accepts no output root, so it cannot modify a production store.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsdwell.plans.clusters.scores import story_totals_upsert
from newsdwell.plans.exports.nightly import daily_export_run
from newsdwell.plans.models.open_models import live_open_scores, open_logistic_model
from newsdwell.plans.reading.engagement import saved_popularity_reads, story_popularity
from newsdwell.plans.stories.vector_store import vector_store_append
from newsdwell.run import DEFAULT_RUN
from newsdwell.sinks.outputs import with_output_root

# An initial run, a second run one week later, and a rerun of the second.
SIMULATION_DAYS = tuple(map(DEFAULT_RUN.days_ago, (8, 1, 1)))
# An initial run as of two weeks ago, a second run with no cutoff, and a rerun of the second.
INCREMENTAL_CUTOFFS = DEFAULT_RUN.days_ago(13), date.max, date.max


def simulate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a full retention cycle of the partner export."""
    return daily_export_run(spark, data_dir, days=SIMULATION_DAYS)


def simulate_story_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate inserts, updates and a rerun of the weekly totals upsert."""
    return story_totals_upsert(spark, data_dir, days=SIMULATION_DAYS)


def simulate_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the vector store's initial load and incremental appends."""
    return vector_store_append(spark, data_dir, cutoffs=INCREMENTAL_CUTOFFS)


def simulate_live_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then use it for live scoring."""
    run = with_output_root(spark, DEFAULT_RUN)
    open_logistic_model(spark, data_dir, run)
    return live_open_scores(spark, data_dir, run)


def simulate_saved_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a popularity snapshot, then use it to flag engagement in new reads."""
    run = with_output_root(spark, DEFAULT_RUN)
    story_popularity(spark, data_dir, run)
    return saved_popularity_reads(spark, data_dir, run)
