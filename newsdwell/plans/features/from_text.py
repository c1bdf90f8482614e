"""End-to-end job that encodes new story text and refreshes the serving documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.plans.entities import filter_by_story_ids
from newsdwell.plans.features.events import DEVICE, STORY, FeatureEntity
from newsdwell.plans.features.grains import DEFAULT_SETTINGS, Settings, parse_grains
from newsdwell.plans.features.publish import refresh_features
from newsdwell.plans.features.reads import load_recent_reads
from newsdwell.plans.serving import StoryVectorStore, current_tables
from newsdwell.plans.stories.encoding import (
    WINDOW_TOKENS,
    encoding_backlog,
    story_encoding_backlog,
    story_text_encoding,
)
from newsdwell.run import DEFAULT_RUN, Run
from newsdwell.sinks.outputs import Outputs, with_output_root
from newsdwell.sinks.scratch import materialize
from newsdwell.sources.tables import Tables


def encoded_feature_run(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    model_dir: str | None = None,
    window_tokens: int = WINDOW_TOKENS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Encode stories with no vector, refresh features from the updated store, and return the serving documents.

    ``uses_new_vector`` flags stories whose vector is not in the input tables, and devices that recently read them.
    """
    grains = parse_grains(settings)
    run = with_output_root(spark, run)
    outputs = Outputs(spark, run)
    input_tables = Tables(spark, data_dir)
    tables = current_tables(spark, data_dir, run)
    backlog = materialize(
        story_encoding_backlog(spark, data_dir, run).select("story_id")
    )
    if StoryVectorStore(outputs).read().isEmpty():
        new_stories = backlog
    else:
        # Stories encoded by earlier runs are no longer in the backlog, but still count as new.
        new_stories = encoding_backlog(
            input_tables.articles, input_tables.article_vectors, run.dimensions
        )

    initial_backlog_count = backlog.count()
    story_text_encoding(spark, data_dir, run, model_dir, window_tokens)
    remaining_backlog = story_encoding_backlog(spark, data_dir, run)
    outputs.report(
        "encoding_backlog",
        remaining_backlog.select(
            F.lit(initial_backlog_count).alias("before"), F.count("*").alias("after")
        ),
    )

    reads = load_recent_reads(tables, run)
    feature_outputs = refresh_features(reads, tables, outputs, run, grains)

    def flag_documents(entity: FeatureEntity, new_vector_rows: DataFrame) -> DataFrame:
        flags = new_vector_rows.select(
            entity.key, F.lit(True).alias("is_marked")
        ).distinct()
        flagged_documents = feature_outputs[f"{entity.name}_feature_publish"].join(
            flags, entity.key, "left"
        )
        return flagged_documents.select(
            F.lit(entity.name).alias("doc_kind"),
            F.col(entity.key).alias("doc_id"),
            "embedding",
            "features",
            F.col("is_marked").isNotNull().alias("uses_new_vector"),
        )

    return flag_documents(
        DEVICE, filter_by_story_ids(reads.week, new_stories)
    ).unionByName(flag_documents(STORY, new_stories))
