"""Tests that each model job learns a known pattern from a small synthetic dataset with invalid rows.

The dataset has two device types and two story types. Engaged devices open every notification.
Engaged devices and sports stories each increase the read time and the interest level.
"""

import math
from datetime import date

import numpy as np
import pytest

from newsdwell import Run
from newsdwell.functions.time import day_start_ms
from newsdwell.jobs import all_jobs
from tests.rough_tables import write_tables

DEVICES, STORIES = range(12), range(30)
LEVELS = ("low", "medium", "high")
TEXTS = {
    "business": "Shares fall as the bank reports.",
    "sports": "A late goal wins the match.",
}


def _vector(index: int) -> list[float]:
    return [index % 2, 1 - index % 2]


def _article(story: int) -> dict:
    category = list(TEXTS)[story % 2]
    base_article = {
        "news_language": "english",
        "publish_groups": [{"country_code": "IN"}],
    }
    return {
        **base_article,
        "hash_id": f"s{story}-1",
        "categories": [None, f" {category}"],
        "content": TEXTS[category],
    }


def _event(device: int, story: int) -> dict:
    day = date(2024, 3, 12 + story // 2)
    return {
        "device_id": f"d{device}",
        "hash_id": f"s{story}-1",
        "app_name": "house",
        "tenant": "en",
        "event_name": "Notification Shown",
        "event_date": day,
        "event_timestamp": day_start_ms(day) + device,
        "notification_opened": device % 2,
        "time_spent": 5.0 + 40 * (device % 2) + 20 * (story % 2),
        "interest_level": LEVELS[device % 2 + story % 2],
    }


@pytest.fixture(scope="module")
def predictions(spark, samples, tmp_path_factory):
    events = [_event(device, story) for device in DEVICES for story in STORIES]
    invalid_overrides = [
        {"device_id": device} for device in (None, "", "unknown", "no vector")
    ]
    invalid_overrides += [
        {"hash_id": None},
        {"time_spent": None, "notification_opened": None, "interest_level": None},
        {},
    ]
    events += [{**events[0], **overrides} for overrides in invalid_overrides]
    data_dir = write_tables(
        samples / "sf0.001",
        tmp_path_factory.mktemp("planted"),
        **dict.fromkeys(["front_events", "other_events", "level_events"], events),
        articles=[*map(_article, STORIES), {**_article(99), "categories": [""]}],
        article_vectors=[
            {
                "story_id": f"s{story}",
                "embed_date": date(2024, 3, day),
                "embedding": embedding,
            }
            for story in STORIES
            for day, embedding in ((1, _vector(story)), (2, [math.nan, 0]))
        ],
        device_store=[
            *(
                {"device_id": f"d{device}", "embedding": _vector(device)}
                for device in DEVICES
            ),
            {"device_id": "no vector", "embedding": [1.0]},
        ],
    )
    return (
        lambda name: all_jobs()[name](spark, data_dir, Run(dimensions=2))
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize(
    "name", ["open_logistic_model", "open_neural_model", "open_forest_model"]
)
def test_open_models_predict_opens_for_engaged_devices(predictions, name):
    df = predictions(name)
    assert len(df) == len(DEVICES) * len(STORIES)
    assert (df.prediction == df.device_id.str[1:].astype(int) % 2).all()


@pytest.mark.parametrize("name", ["read_time_linear_models", "read_time_tree_models"])
def test_read_time_predictions_match_actual_values(predictions, name):
    df = predictions(name)
    assert len(df) == len(DEVICES) * len(STORIES)
    for model in df.columns[-2:]:
        np.testing.assert_allclose(df[model], df.seconds, atol=1)


def test_level_classifier_generalizes_to_test_split(predictions):
    test_df = predictions("level_classifier").query("split_name == 'test'")
    assert (test_df.predicted_level == test_df.interest_level).mean() > 0.9


def test_categories_are_predicted_from_article_text(predictions):
    df = predictions("article_category_classifier")
    assert len(df) == len(STORIES) and set(df.split_name) == {"train", "test"}
    assert (df.predicted_category == df.category).all()


def test_identical_vectors_share_a_cluster(predictions):
    df = predictions("device_kmeans")
    members = df.groupby("cluster_id").device_id.agg(frozenset)
    assert set(members) == {
        frozenset(f"d{device}" for device in DEVICES[parity::2]) for parity in (0, 1)
    }
    assert (df.squared_distance == 0).all()
