"""Tests for business rules, using small inputs with manually computed expected results."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newsdwell import Run, Tables
from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.functions.time import DAY_MS, HOUR_MS, epoch_ms
from newsdwell.operators.skew import HOT_GROUP_SETTING
from newsdwell.plans.clusters.membership import map_cluster_ids
from newsdwell.plans.exports.events import is_in_export_window
from newsdwell.plans.features.grains import DEFAULT_SETTINGS, parse_grains
from newsdwell.plans.features.medians import aggregate_typical_read_times
from newsdwell.plans.features.publish import feature_refresh_run
from newsdwell.plans.interests.profiles import build_label_matrix, stability_by_device
from newsdwell.plans.interests.weights import compute_interest_weights
from newsdwell.plans.reading.audience import filter_audience_events
from newsdwell.plans.reading.engagement import flag_engaged_reads, regular_readers


def test_read_at_exact_threshold_is_not_engaged(spark):
    short_reads = [
        (device, story, 1.0) for device in "abc" for story in ("equal", "above")
    ]
    reads_df = spark.createDataFrame(
        [*short_reads, ("d", "equal", 10.0), ("d", "above", 10.5)],
        "device_id string, story_id string, seconds double",
    )
    engaged_df = flag_engaged_reads(
        reads_df, reads_df.select("story_id").distinct()
    ).where("is_engaged")
    assert engaged_df.collect() == [("d", "above", 10.5, 20.5, 5, True)]


def test_reader_classes_change_after_144_and_at_9630_reads(spark, tables_of):
    expected = {144: "light", 145: "regular", 9_629: "regular", 9_630: "excessive"}
    article = {"news_language": "english", "publish_groups": [{"country_code": "IN"}]}
    view = {
        "app_name": "house",
        "tenant": "en",
        "event_date": date(2024, 3, 1),
        "time_spent": 5.0,
    }
    data_dir = tables_of(
        articles=[
            {**article, "hash_id": f"s{story}-1"} for story in range(max(expected))
        ],
        front_events=[
            {**view, "device_id": str(count), "hash_id": f"s{story}-2"}
            for count in expected
            for story in range(count)
        ],
    )
    assert {
        row.read_count: row.reader_class
        for row in regular_readers(spark, data_dir).collect()
    } == expected


def test_tied_ranks_split_weight_and_remainder_is_distributed_evenly(spark):
    expected = {
        (10, 9, 8, 7): [0.5125, 0.3125, 0.1125, 0.0625],
        (10, 10, 9, 8, 7, 6, 1): [0.25, 0.25, 0.3, 0.1, 0.05, 0.05, 0],
        (6, 1): [0.725, 0.275],
        (1,): [1],
    }
    rows = [
        (str(ranks), "month", *entry)
        for ranks in expected
        for entry in zip(CORE_CATEGORIES, ranks)
    ]
    ranked_df = spark.createDataFrame(
        rows, "device_id string, score_month string, category string, interest_rank int"
    )
    weighted_df = compute_interest_weights(ranked_df).toArrow().to_pandas()
    weights = weighted_df.sort_values("category").groupby("device_id").weight.agg(list)
    for ranks, expected_weights in expected.items():
        assert weights[str(ranks)] == pytest.approx(expected_weights)


def test_stability_labels_at_thresholds(spark):
    expected = {
        (8, 8): 3,
        (7, 8, 9): 2,
        (7, 8): 1,
        (3, 4, 5): 0,
        (1, 2, 3): -1,
        (3,): -2,
    }
    monthly_ranks = [(str(ranks), rank) for ranks in expected for rank in ranks]
    panel_df = spark.createDataFrame(monthly_ranks, "device_id string, rank int")
    labels_df = build_label_matrix(
        stability_by_device(
            panel_df.withColumns(dict.fromkeys(CORE_CATEGORIES, F.col("rank")))
        )
    )
    actual = {row.device_id: row.world for row in labels_df.collect()}
    assert actual == {str(ranks): label for ranks, label in expected.items()}


@pytest.mark.parametrize(
    ("devices", "expected"),
    [
        pytest.param(
            [(0, 7), (0, 5)], [(0, 5, 100.0, 2)], id="tie goes to the smallest id"
        ),
        pytest.param(
            [(0, 5), (0, 5), (None, 5), (0, 7)],
            [(0, 7, 100.0, 3)],
            id="share counts, not size",
        ),
        pytest.param(
            [(0, None), (1, 5)],
            [(0, 5, 0.0, 1), (1, 6, None, 1)],
            id="zero overlap still takes",
        ),
        pytest.param(
            [(4, None), (9, None)],
            [(4, 0, None, 1), (9, 1, None, 1)],
            id="nothing served yet",
        ),
        pytest.param([(None, 3)], [], id="nothing fresh"),
    ],
)
def test_cluster_id_mapping(spark, devices, expected):
    assignments_df = spark.createDataFrame(
        devices, "fresh_cluster_id long, cluster_id long"
    )
    assert sorted(map(tuple, map_cluster_ids(assignments_df).collect())) == expected


def create_prior_reads_df(spark, run: Run, reads: list[tuple[int, float]]):
    rows = [("d", seconds, run.time_ms - age_ms) for age_ms, seconds in reads]
    return spark.createDataFrame(rows, "device_id string, seconds double, last_ms long")


@pytest.mark.parametrize("day", range(25, 32))
def test_weekend_window_ends_on_last_sunday_before_run(spark, day):
    [weekend] = parse_grains({"WND": DEFAULT_SETTINGS["WND"]})
    end_ms = epoch_ms(datetime(2024, 3, 24, 9))
    expected = {end_ms - 1: 0, end_ms - 2 * DAY_MS: 0, end_ms - 8 * DAY_MS: 1}
    expected |= dict.fromkeys([end_ms, end_ms - 2 * DAY_MS - 1, end_ms - 15 * DAY_MS])
    reads_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("last_ms"))
    assert (
        dict(
            reads_df.select(
                "last_ms", weekend.instance(Run(time=datetime(2024, 3, day, 9)))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("hot_limit", [1, 1_000])
def test_grain_settings_control_aggregations_and_instances_per_scope(
    spark, configure, hot_limit
):
    configure({HOT_GROUP_SETTING: hot_limit})
    settings = {
        "HD": {
            "within": "mean",
            "across": "median",
            "instances": {"overall": 3, "slot": 1},
        },
        "O": DEFAULT_SETTINGS["O"],
    }
    last_hour_reads = [(1, 1.0), (2, 2.0), (HOUR_MS, 9.0)]
    other_reads = [
        (HOUR_MS + 1, 5.0),
        (3 * HOUR_MS, 60.0),
        (4 * HOUR_MS, 70.0),
        (0, 80.0),
    ]
    reads_df = create_prior_reads_df(spark, Run(), last_hour_reads + other_reads)
    read_times_df = aggregate_typical_read_times(
        reads_df, "device_id", Run(), parse_grains(settings)
    ).drop("device_id")
    assert sorted(map(tuple, read_times_df.collect())) == [
        ("HD", 0, 5.0, 3),
        ("HD", 24, 4.0, 1),
        ("O", 0, 9.0, 1),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"MONTH": DEFAULT_SETTINGS["D"]},
        {"D": {**DEFAULT_SETTINGS["D"], "within": "max"}},
        {"D": {**DEFAULT_SETTINGS["D"], "across": "sum"}},
        {"D": DEFAULT_SETTINGS["QD"]},
        {"QD": {**DEFAULT_SETTINGS["QD"], "instances": {"weekly": 2}}},
        {"QD": {**DEFAULT_SETTINGS["QD"], "instances": {"slot": 0}}},
        {"QD": {**DEFAULT_SETTINGS["QD"], "instances": 28}},
        {"QD": {"within": "mean"}},
    ],
)
def test_feature_job_rejects_invalid_settings_before_writing(
    spark, rough, run, settings
):
    with pytest.raises(ValueError, match="grain"):
        feature_refresh_run(spark, rough, run, settings)
    assert not Path(run.output_root).exists()


def test_consecutive_export_windows_do_not_overlap(spark, rough):
    first, second = (is_in_export_window(date(2024, 3, day)) for day in (26, 27))
    counts = (
        Tables(spark, rough)
        .front_events.select(*map(F.count_if, (first, second, first & second)))
        .first()
    )
    assert counts[0] > 0 and counts[1] > 0 and counts[2] == 0


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        ({}, [0, 1, 2]),
        ({"platform": "IOS"}, [1]),
        ({"language": "hi"}, [1]),
        ({"platform": "ANDROID", "language": "en"}, [0]),
        ({"app": "mini"}, [3]),
        ({"feeds": ["Unread"]}, [1, 2]),
    ],
)
def test_audience_filters(spark, choice, expected):
    events_df = spark.sql(
        """SELECT * FROM VALUES (0, 'ANDROID', 'en', 'house', 'My Feed'), (1, 'iPadOS', 'Hindi', '', 'Unread'),
                                (2, NULL, NULL, 'house', 'Unread'), (3, 'ANDROID', 'en', 'mini', NULL),
                                (4, 'ANDROID', 'en', NULL, NULL)
                                AS events(id, platform, tenant, app_name, feed_category)"""
    )
    assert [
        row.id for row in filter_audience_events(events_df, **choice).collect()
    ] == expected
    assert filter_audience_events(events_df.drop("app_name")).count() == 5
