"""Tests that feature jobs reuse intermediate results across steps without changing their output."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from newsdwell import Tables
from newsdwell.functions.events import CARD_VIEW
from newsdwell.functions.time import epoch_ms
from newsdwell.operators import skew
from newsdwell.plans.features.events import rated_reads, rating_training_frame
from newsdwell.plans.features.from_text import encoded_feature_run
from newsdwell.sinks.outputs import Outputs
from tests.compare import assert_same_rows
from tests.tiny_model import write_lookup_model


def view(
    device_id: str | None, hash_id: str | None, seconds: float | None, day: int = 28
) -> dict:
    return {
        "device_id": device_id,
        "hash_id": hash_id,
        "time_spent": seconds,
        "event_name": CARD_VIEW,
        "event_date": date(2024, 3, day),
        "event_timestamp": epoch_ms(datetime(2024, 3, day, 10)),
    }


@pytest.fixture
def odd_tables(tables_of) -> str:
    """Write synthetic view, article and vector tables containing nulls and duplicates."""
    article = {"news_language": "english", "publish_groups": [{"country_code": "IN"}]}
    vector = {
        "story_id": "old",
        "embed_date": date(2024, 3, 1),
        "embedding": [1.0, 0.0],
    }
    return tables_of(
        front_events=[
            *[view("a", "old-1", 1.0)] * 2,
            view("a", "new-1", 6.0),
            view("a", "unlisted-1", 10.0, day=26),
            view("b", "old-1", 3.0),
            view("b", "new-1", None),
            view("away", "old-1", 5.0, day=26),
            view("idle over the week", "old-1", 99.0, day=26),
            view("idle over the week", "old-1", 5.0),
            view(None, "old-1", 1.0),
            view("", "new-1", 1.0),
            view("a", None, 1.0),
        ],
        articles=[
            {**article, "hash_id": "old-1", "title": "rain"},
            {**article, "hash_id": "new-1", "content": "sun"},
            {**article, "hash_id": "blank-1"},
        ],
        article_vectors=[
            vector,
            vector,
            {**vector, "story_id": "new", "embedding": None},
        ],
    )


@pytest.fixture
def run(run):
    return replace(run, dimensions=2)


@pytest.fixture
def model_dir(tmp_path) -> str:
    return write_lookup_model(
        tmp_path / "lookup-model", {"rain": [1, 0], "sun": [0, 1]}
    )


@pytest.fixture
def hot_key_search(monkeypatch) -> Mock:
    spy = Mock(wraps=skew.find_hot_keys)
    monkeypatch.setattr(skew, "find_hot_keys", spy)
    return spy


def test_hot_keys_are_detected_per_column(spark, configure):
    df = spark.range(60).selectExpr(
        "CASE WHEN id < 20 THEN 'x' WHEN id < 40 THEN string(id) END AS first",
        "if(id < 30, 'y', string(id)) AS second",
        "if(id = 0, 'x', string(id)) AS third",
    )

    def collect_hot_keys() -> dict[str, set]:
        hot_keys = skew.hot_keys_by_column(df, df.columns)
        return {
            name: {row[name] for row in keys_df.collect()}
            for name, keys_df in hot_keys.items()
        }

    assert collect_hot_keys() == {"first": set(), "second": set(), "third": set()}
    configure({skew.HOT_GROUP_SETTING: 20})
    assert collect_hot_keys() == {"first": {"x", None}, "second": {"y"}, "third": set()}


def test_encoded_feature_run_reuses_hot_keys_vectors_and_backlog(
    spark, odd_tables, run, model_dir, hot_key_search, monkeypatch
):
    input_files = []

    def track_input_files(write):
        def record_and_write(outputs, name, df):
            input_files.extend(df.inputFiles())
            return write(outputs, name, df)

        return record_and_write

    monkeypatch.setattr(Outputs, "table", track_input_files(Outputs.table))
    monkeypatch.setattr(Outputs, "parquet", track_input_files(Outputs.parquet))
    input_files.extend(
        encoded_feature_run(spark, odd_tables, run, model_dir).inputFiles()
    )
    assert hot_key_search.call_count == 2, "one search for the week and one for today"
    assert not [
        path
        for path in input_files
        if "article_vectors" in path or "story_vector_store" in path
    ]


def test_documents_from_dirty_data_are_unchanged_on_rerun_with_hot_keys(
    spark, odd_tables, run, model_dir, configure
):
    def read_backlog_report() -> dict:
        return (
            spark.read.json(f"{run.output_root}/reports/encoding_backlog")
            .first()
            .asDict()
        )

    first_result = encoded_feature_run(spark, odd_tables, run, model_dir).toArrow()
    assert sorted(
        (row["doc_id"], row["embedding"], row["uses_new_vector"])
        for row in first_result.to_pylist()
    ) == [
        ("a", [1, 0], True),
        ("b", [0, 0], False),
        ("new", [0, 1], True),
        ("old", [1, 0], False),
    ]
    assert read_backlog_report() == {"before": 2, "after": 0}

    configure({skew.HOT_GROUP_SETTING: 3})
    assert_same_rows(
        encoded_feature_run(spark, odd_tables, run, model_dir), first_result
    )
    assert read_backlog_report() == {"before": 0, "after": 0}


def test_rated_reads_detects_hot_keys_once_and_avoids_redundant_scans(
    spark, odd_tables, run, hot_key_search, capsys
):
    rated_reads(Tables(spark, odd_tables), run).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert hot_key_search.call_count == 1
    assert sum("week:" in scan or "today:" in scan for scan in scans) == 4


@pytest.mark.parametrize(
    "hot_rows", [3, skew.DEFAULT_HOT_GROUP_ROWS], ids=["some hot", "none hot"]
)
def test_ratings_handle_nulls_and_duplicates(
    spark, odd_tables, run, configure, hot_rows
):
    configure({skew.HOT_GROUP_SETTING: hot_rows})
    train_df = rating_training_frame(spark, odd_tables, run)
    actual_df = train_df.select(
        "device_id",
        "story_id",
        "seconds",
        "dev_d",
        "story_d",
        "rating",
        "device_embedding",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("a", "old", 2, 7, 3.75, 0, [1, 0]),
        ("b", "old", 3, 3, 3.75, 1, [0, 0]),
    ]


def test_empty_tables_produce_no_ratings(spark, tables_of, run):
    assert rating_training_frame(spark, tables_of(), run).isEmpty()
