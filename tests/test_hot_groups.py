"""Tests that skew-aware operators match pandas results and distribute work across tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsdwell.operators.bounded import collect_bounded
from newsdwell.operators.ordering import (
    number_all_rows,
    number_rows,
    top_per_group,
    with_percent_rank,
)
from newsdwell.operators.quantiles import exact_quantiles
from newsdwell.operators.skew import HOT_GROUP_SETTING, skew_join, find_hot_keys


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Build skewed data with two hot keys (one null), a large group of duplicate rows, and many small groups."""
    rng = np.random.default_rng(3)
    keys = (
        ["hot"] * 900
        + [None] * 300
        + [f"small{group_id}" for group_id in rng.integers(0, 150, 600)]
    )
    random_values = np.where(
        rng.random(len(keys)) < 0.05, np.nan, rng.normal(size=len(keys)).round(2)
    )
    return pd.DataFrame(
        {"key": keys + ["copies"] * 900, "value": [*random_values, *[1.5] * 900]}
    )


@pytest.fixture
def rows(spark, values):
    return spark.createDataFrame(pa.Table.from_pandas(values))


@pytest.fixture(params=[1, 100, 10**6], ids=["all hot", "some hot", "none hot"])
def hot_limit(request, configure):
    configure({HOT_GROUP_SETTING: request.param})


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().fillna({"key": "null"})


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def test_row_numbers(rows, values, hot_limit):
    numbered = to_pandas(number_rows(rows, ["key"], [F.desc_nulls_last("value")]))
    assert len(numbered) == len(values)
    for _, group in numbered.sort_values("row_no").groupby("key"):
        assert group.row_no.tolist() == list(range(1, len(group) + 1))
        assert set(group.group_size) == {len(group)}
        assert group.value.fillna(-np.inf).is_monotonic_decreasing


def test_percent_ranks(rows, values, hot_limit):
    ranked = to_pandas(
        with_percent_rank(rows, ["key"], F.col("value"), "place")
    ).fillna({"value": -1e9})
    groups = ranked.groupby("key").value
    assert len(ranked) == len(values)
    assert (
        ranked.place.tolist()
        == (
            (groups.rank(method="min") - 1) / (groups.transform("size") - 1).clip(1)
        ).tolist()
    )


def test_quantiles(rows, hot_limit):
    probabilities = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "highest": 1.0}
    actual = (
        to_pandas(exact_quantiles(rows, ["key"], "value", probabilities))
        .set_index("key")
        .sort_index()
    )
    expected = (
        to_pandas(rows)
        .dropna()
        .groupby("key")
        .value.quantile(list(probabilities.values()))
        .unstack()
    )
    assert actual.index.equals(expected.index)
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_find_hot_keys_returns_only_keys_above_threshold(rows, configure):
    assert find_hot_keys(rows, ["key"]) is None
    configure({HOT_GROUP_SETTING: 150})
    assert {row.key for row in find_hot_keys(rows, ["key"]).collect()} == {
        "hot",
        "copies",
        None,
    }


def test_number_rows_distributes_duplicates_across_partitions(rows, configure):
    configure(
        {HOT_GROUP_SETTING: 100, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = number_rows(rows.where("key = 'copies'"), ["key"], ["value"])
    partition_sizes = (
        numbered_df.select(F.spark_partition_id().alias("task"), "row_no")
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    assert partition_sizes.max() <= partition_sizes.sum() / 5


def test_number_all_rows_avoids_single_partition(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = number_all_rows(spark.range(5_000).repartition(7), [F.desc("id")])
    actual = (
        numbered_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert len(actual) == 5_000 and (actual.row_no == 5_000 - actual.id).all()
    assert actual.task.value_counts().max() <= 1_000


def test_skew_join_with_own_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id") % 997)
    events_df = spark.range(0, 60_000, 1, 8).select(
        join_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    joined_df = skew_join(events_df, events_df.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.col("payload") % F.col("count")))
    )


def test_top_per_group_applies_limit_before_shuffle(rows):
    assert "Partial" in get_final_plan(
        top_per_group(rows, ["key"], ["value"], 3, "place")
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(10), 10, "ids").num_rows == 10
    with pytest.raises(ValueError, match="at most 10 ids"):
        collect_bounded(spark.range(11), 10, "ids")
