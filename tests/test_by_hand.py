"""Small test cases with hand-computed expected results, independent of the DuckDB reference queries."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from newsdwell.functions.categories import CORE_CATEGORIES
from newsdwell.plans.features.events import DEVICE, STORY, typical_times_for_today
from newsdwell.plans.features.reads import RecentReads
from newsdwell.plans.interests.ranks import device_category_flags
from newsdwell.plans.segments.cohorts import NO_COHORT, cohort_open_rates
from newsdwell.plans.segments.sessions import session_depth_usage
from newsdwell.plans.segments.signals import video_view_scores

BASE_EVENT = {"device_id": "d", "event_date": date(2024, 3, 20)}


def test_session_depth_usage(spark, tables_of, run):
    # One session of seven cards: the first five fall into band 1, the last two into band 2.
    cards = [
        ("a-1", 10),
        ("b-1", 4),
        ("a-1", 500),
        ("gone-1", 1),
        ("b-1", None),
        ("b-1", 8),
        ("c-1", 2),
    ]
    views = [
        {
            **BASE_EVENT,
            "session_id": "s",
            "event_timestamp": timestamp,
            "hash_id": article,
            "time_spent": seconds,
        }
        for timestamp, (article, seconds) in enumerate(cards)
    ]
    article_categories = {"a-1": ["Hat-ke", None], "b-1": [" Sports"], "c-1": ["world"]}
    articles = [
        {"hash_id": article, "categories": categories}
        for article, categories in article_categories.items()
    ]
    assert sorted(
        session_depth_usage(
            spark, tables_of(front_events=views, articles=articles), run
        ).collect()
    ) == [
        ("d", "hat_ke", 7, 55, None, None, None, 1, (1 + 0) / 1),
        ("d", "sports", 7, 4, 8, None, None, 2, (0.5 + 1) / 2),
        ("d", "world", 7, None, 2, None, None, 1, (0 + 0.5) / 1),
    ]


def test_video_view_scores(spark, tables_of, run):
    # Watch times of 1-7 s on a 10 s video have mean 4 and standard deviation 2. The last two views are out of range.
    duration_cases = [("10", str(seconds)) for seconds in range(1, 8)] + [
        ("4.9", "3"),
        ("10", "601"),
    ]
    video_event = {**BASE_EVENT, "event_name": "Video Ended", "hash_id": "v-1"}
    views = [
        {
            **video_event,
            "event_timestamp": timestamp,
            "custom_field2": length,
            "custom_field3": seconds,
        }
        for timestamp, (length, seconds) in enumerate(duration_cases)
    ]
    single_view = {
        **video_event,
        "device_id": "e",
        "event_timestamp": 9,
        "custom_field2": "5",
        "custom_field3": "4",
    }
    scores = video_view_scores(
        spark, tables_of(other_events=[*views, single_view]), run
    ).toPandas()
    scores = scores.sort_values("event_timestamp")
    assert scores.view_score.tolist() == pytest.approx(
        [-1.5, -1, -0.5, 0, 0.5, 1, 1.5, 0.8]
    )
    assert scores.std_watched.tolist() == pytest.approx([2] * 7 + [0])
    assert scores.recent_rank.tolist() == pytest.approx(
        [math.nan] * 6 + [1, math.nan], nan_ok=True
    )


def test_device_category_flags(spark, tables_of, run):
    base_score = {
        "device_id": "d",
        "score_month": date(2024, 1, 1),
        "mean_score": 0,
        "product_score": 0,
        "rms_score": 0,
    }
    scores = [
        {**base_score, "category": name}
        for name in ("business", "business", "world", "Sports", "hatke")
    ]
    scores += [
        {**base_score, "category": "science", "rms_score": None},
        {**base_score, "device_id": "e", "category": "hatke"},
    ]
    flags_df = device_category_flags(spark, tables_of(category_scores=scores), run)
    assert flags_df.collect() == [("d", date(2024, 1, 1), 1, 0, 0, 0, 0, 0, 0, 0, 0, 1)]


def test_cohort_open_rates(spark, tables_of, run):
    # Device d's top category is sports, e and f have none, and i is excluded by the platform filter.
    platforms = {"d": "ANDROID", "e": "android", "f": "ANDROID", "i": "IOS"}
    devices = [
        {"device_id": key, "app_name": "house", "tenant": "en", "platform": os}
        for key, os in platforms.items()
    ]
    scores = [
        {"device_id": "d", "score_month": date(2024, 1, 1), "category": name}
        | dict.fromkeys(
            ["mean_score", "product_score", "rms_score"], float(name == "sports")
        )
        for name in CORE_CATEGORIES
    ]
    article_categories = {
        "s-1": ["sports"],
        "w-1": [" world", "hatke"],
        "b-1": ["business", "business"],
    }
    counts = [
        ("e", "s-1", 4, 3),
        ("e", "w-1", 2, 1),
        ("f", "b-1", 7, 0),
        ("d", "w-1", 0, 1),
        ("i", "b-1", 5, 5),
    ]
    notifications = [
        {**BASE_EVENT, "device_id": device, "hash_id": article, "event_name": name}
        for device, article, shown, opened in counts
        for name in ["Notification Shown"] * shown + ["Notification Opened"] * opened
    ]
    data_dir = tables_of(
        devices=devices,
        category_scores=scores,
        articles=[
            {"hash_id": article, "categories": categories}
            for article, categories in article_categories.items()
        ],
        front_events=[
            {**BASE_EVENT, "device_id": device, "event_name": "TimeSpent-Front"}
            for device in platforms
        ],
        other_events=notifications,
    )
    metric_columns = "shown", "opened", "open_pct", "exposure", "excess_pct", "points"
    rows = cohort_open_rates(spark, data_dir, run).collect()
    actual = {
        (row.cohort, row.category): tuple(row[name] for name in metric_columns)
        for row in rows
    }

    # Devices e and f have 4 opens in 20 impressions, so their cohort's average open rate is 20%.
    expected = {
        (cohort, name): (0, 0, None, 0, 0, 0)
        for cohort in ("sports", NO_COHORT)
        for name in CORE_CATEGORIES
    }
    expected |= {
        (NO_COHORT, "sports"): (4, 3, 75, 4 / 60, 55, 550 / 85),
        (NO_COHORT, "world"): (2, 1, 50, 2 / 60, 30, 300 / 85),
        (NO_COHORT, "business"): (14, 0, 0, 14 / 60, 0, 0),
        ("sports", "world"): (0, 1, None, 0, 0, 0),
    }
    assert actual == {key: pytest.approx(values) for key, values in expected.items()}


@pytest.mark.parametrize(("side", "expected"), [(DEVICE, ("d", 3)), (STORY, ("s", 5))])
def test_typical_times_use_full_week_only_for_keys_active_today(
    spark, run, side, expected
):
    week_df = spark.createDataFrame(
        [("d", "s", 2.0), ("d", "old", 4.0), ("away", "s", 8.0)],
        "device_id string, story_id string, seconds double",
    ).withColumn(
        "last_ms", F.unix_millis(F.to_timestamp(F.lit("2024-03-27T10:00:00Z")))
    )
    times_df = typical_times_for_today(
        RecentReads(week_df, today=week_df.where("seconds = 2")), side, run
    )
    assert {(row[side.key], row.avg_median) for row in times_df.collect()} == {expected}
