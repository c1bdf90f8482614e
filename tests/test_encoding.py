"""Tests for story embeddings, either computed by a model or approximated from examples."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsdwell import Run, Tables
from newsdwell.functions.draws import uniform_draw
from newsdwell.operators.text_encoding import encode_from_examples, encode_with_model
from newsdwell.plans.entities import story_vectors
from newsdwell.plans.stories.encoding import (
    story_encoding_backlog,
    story_text_encoding,
    build_story_texts,
)
from tests.compare import assert_same_rows, run_spec
from tests.tiny_model import write_lookup_model


def test_model_encodes_long_text_without_truncation(spark, tables_of, tmp_path):
    model_dir = write_lookup_model(
        tmp_path / "lookup-model", {"rain": [1, 0], "sun": [0, 1]}
    )
    article = {"news_language": "english", "publish_groups": [{"country_code": "IN"}]}
    data_dir = tables_of(
        articles=[
            {
                **article,
                "hash_id": "long-1",
                "title": "rain " * 900,
                "content": " sun" * 1_200,
            },
            {**article, "hash_id": "untitled-1", "content": "sun"},
            {**article, "hash_id": "blank-1"},
        ]
    )
    encoded_df = story_text_encoding(
        spark, data_dir, Run(output_root=str(tmp_path / "out"), dimensions=2), model_dir
    )
    vectors = {row.story_id: row.embedding for row in encoded_df.collect()}
    assert vectors == {
        "long": pytest.approx([0.6, 0.8]),
        "untitled": [0, 1],
        "blank": [0, 0],
    }


def test_backlog_is_encoded_only_once(spark, finished, rough):
    job = finished("story_text_encoding")
    assert sorted(job.frame.story_id) == sorted(
        run_spec("story_encoding_backlog", rough)["story_id"].to_pylist()
    )
    vectors = np.vstack(job.frame.embedding)
    assert vectors.shape[1] == 50
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
    assert story_text_encoding(spark, rough, Run(output_root=str(job.root))).isEmpty()
    assert story_encoding_backlog(
        spark, rough, Run(output_root=str(job.root))
    ).isEmpty()


def test_embeddings_are_partition_independent_and_similar_to_stored_vectors(
    spark, samples
):
    tables = Tables(spark, str(samples / "sf0.01"))
    stored_df = story_vectors(tables.article_vectors, 50).withColumnRenamed(
        "embedding", "stored"
    )
    texts_df = (
        build_story_texts(tables.articles)
        .withColumnRenamed("encode_text", "text")
        .join(stored_df, "story_id")
    )
    single_partition, multi_partition = (
        encode_with_model(
            texts_df.repartition(num_partitions), tables.text_encoder, 50, 64
        )
        .toPandas()
        .sort_values("story_id")
        for num_partitions in (1, 8)
    )
    np.testing.assert_allclose(
        np.vstack(single_partition.embedding),
        np.vstack(multi_partition.embedding),
        atol=1e-9,
    )
    similarities = (
        np.vstack(single_partition.embedding) @ np.vstack(single_partition.stored).T
    )
    assert np.median(similarities.diagonal()) > np.median(similarities) + 0.1


def test_approximate_vectors_are_tagged_and_stories_stay_in_backlog(
    spark, finished, rough
):
    job = finished("imitated_story_vectors")
    assert set(job.frame.encoder) <= {"word_average", "corpus_mean"}
    backlog_df = story_encoding_backlog(spark, rough, Run(output_root=str(job.root)))
    assert sorted(job.frame.story_id) == sorted(backlog_df.toPandas().story_id) != []


def test_documents_are_built_from_updated_vector_store(
    spark, finished, rough, tmp_path
):
    job = finished("encoded_feature_run")
    updated_dir = shutil.copytree(rough, tmp_path / "grown")
    existing_vectors = pq.read_table(updated_dir / "article_vectors.parquet")
    new_vectors = (
        pq.read_table(job.root / "story_vector_store")
        .select(existing_vectors.column_names)
        .cast(existing_vectors.schema)
    )
    pq.write_table(
        pa.concat_tables([existing_vectors, new_vectors]),
        updated_dir / "article_vectors.parquet",
    )

    reads = run_spec("recent_reads", rough).join(
        new_vectors.select(["story_id"]), "story_id", join_type="left semi"
    )
    for kind in ("device", "story"):
        actual = job.table.filter(pc.field("doc_kind") == kind)
        expected = run_spec(f"{kind}_feature_publish", str(updated_dir)).drop_columns(
            "updated_ms"
        )
        uses_new_vector = pc.is_in(expected[f"{kind}_id"], reads[f"{kind}_id"])
        expected = expected.append_column(
            "uses_new_vector", uses_new_vector
        ).rename_columns({f"{kind}_id": "doc_id"})
        assert_same_rows(actual.drop_columns("doc_kind"), expected)
        assert pc.any(uses_new_vector).as_py()
    assert job.read_json("reports/encoding_backlog").to_dict("records") == [
        {"before": len(new_vectors), "after": 0}
    ]


def test_approximate_vectors_perform_nearly_as_well_as_category_baseline(
    spark, samples
):
    tables = Tables(spark, str(samples / "sf0.1"))
    categories_df = tables.articles.select(
        "hash_id", F.lower(F.trim(F.get("categories", 0))).alias("category")
    )
    texts_df = (
        build_story_texts(tables.articles)
        .withColumnRenamed("encode_text", "text")
        .join(categories_df, "hash_id")
    )
    examples_df = texts_df.join(story_vectors(tables.article_vectors, 50), "story_id")
    is_held_out = uniform_draw("held out", 1, "story_id") < 0.2
    held_out_df = examples_df.where(is_held_out).withColumnRenamed("embedding", "truth")
    encoded = (
        encode_from_examples(
            held_out_df, "story_id", examples_df.where(~is_held_out), 50
        )
        .toArrow()
        .to_pandas()
    )

    def sum_centroid_similarities(vectors) -> float:
        return np.linalg.norm(np.vstack(vectors).sum(axis=0))

    global_baseline = sum_centroid_similarities(encoded.truth)
    category_baseline = (
        encoded.groupby("category", dropna=False)
        .truth.apply(sum_centroid_similarities)
        .sum()
    )
    total_similarity = (np.vstack(encoded.truth) * np.vstack(encoded.embedding)).sum()
    assert total_similarity - global_baseline > 0.8 * (
        category_baseline - global_baseline
    )
