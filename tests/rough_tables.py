"""Sample tables with injected nulls, duplicates, and hand-written edge cases for every rule.

All added rows, including the corrupted JSON lines, are synthetic test data.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from newsdwell.functions.time import epoch_ms
from newsdwell.sources.tables import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "front_events": {"event_date"},
    "other_events": {"event_date", "event_kind"},
    "raw_lines": {"feed", "folder_date", "folder_hour"},
    "articles": {"hash_id"},
    "devices": {"device_id", "app_name"},
    "device_profiles": {"device_id"},
    "category_trend": {"event_date"},
    "device_store": {"device_id"},
    "text_encoder": {"file_name", "file_bytes"},
}
TABLES_WITH_UNIQUE_ROWS = {
    "articles",
    "devices",
    "device_profiles",
    "device_store",
    "text_encoder",
}
# In these tables, rows with the same key must remain exact duplicates.
TABLES_WITH_EXACT_DUPLICATES = {"article_vectors", "category_scores"}
NULL_FRACTION = 0.01

_BOUNDARIES = (
    "2023-06-27 00:00",
    "2024-02-29 18:30",
    "2024-03-21 12:00",
    "2024-03-21 18:30",
    "2024-03-22 12:00",
    "2024-03-24 12:00",
    "2024-03-26 18:30",
    "2024-03-27 18:30",
    "2024-03-28 06:00",
    "2024-03-28 12:00",
    "2024-03-28 18:30",
    "2024-03-31 18:30",
)
_BOUNDARY_TIMESTAMPS_MS = [
    epoch_ms(datetime.fromisoformat(boundary)) + offset_ms
    for boundary in _BOUNDARIES
    for offset_ms in (-1, 0)
]
_EXTREME_TIMESTAMPS = (
    -(2**63),
    -62_135_596_801,
    -1,
    14_999_999_999,
    15_000_000_000,
    253_402_300_800_000,
    2**63 - 1,
)
_CREATED_AT_VALUES = (
    "2024-02-10 00:00",
    "2024-03-14 18:29:59.999999",
    "2024-03-14 18:30",
    "2024-03-20 12:00",
    "2024-03-25 12:00",
    "2024-03-25 12:00:00.000001",
    "2024-03-27 00:00",
    "2024-03-27 18:30",
    "2024-03-28 11:00:00.000500",
    "2024-03-28 12:00",
    "2024-03-28 13:30",
)
_VIDEO_LENGTHS = (
    " 1:30 ",
    "2: 05",
    "1:",
    ":7",
    "1.5:10",
    "-1:10",
    "1:02:03",
    " 95.5",
    "12d",
    "NaN",
    "1e2",
    "x:10",
)
_ENGLISH_TENANT_FIELDS = {"app_name": "house", "tenant": "en", "platform": "ANDROID"}


def _story_id(index: int) -> str:
    return f"edge{index}"


def _articles() -> list[dict]:
    eligible_fields = {
        "news_language": "english",
        "publish_groups": [{"country_code": "IN"}],
    }
    boundary_articles = [
        {
            **eligible_fields,
            "hash_id": f"{_story_id(index)}-1",
            "title": 'Made-up "title"\n with 😀',
            "created_at": datetime.fromisoformat(
                _CREATED_AT_VALUES[index % len(_CREATED_AT_VALUES)]
            ),
            "video_length": _VIDEO_LENGTHS[index % len(_VIDEO_LENGTHS)],
            "publisher_type": ("CREATOR", "VENDOR", "HOUSE", None)[index % 4],
            "group_vendor": ("WIRE", "HOUSE", None)[index % 3],
            "categories": (
                ["sports", None, " spo rts", "Sports", "a.b`c"],
                [],
                None,
                [None],
                [""],
            )[index % 5],
            "similar_group_id": (
                None,
                " ",
                "edge1-1",
                "generated-1",
                "nowhere-1",
                "edge2-1",
                "",
            )[index % 7],
        }
        for index in range(len(_BOUNDARY_TIMESTAMPS_MS))
    ]
    return [
        *boundary_articles,
        {**eligible_fields, "hash_id": "-1", "created_at": datetime(2024, 3, 26)},
        {**eligible_fields, "hash_id": "", "categories": ["world"]},
        {**eligible_fields, "hash_id": "undated"},
        {
            **eligible_fields,
            "hash_id": "generated-1",
            "is_auto_gen": True,
            "author": "bot",
            "similar_group_id": "edge1-1",
        },
        {
            "hash_id": "second-1",
            "news_language": "english",
            "publish_groups": [None, {"country_code": "IN"}],
        },
    ]


def _article_vectors() -> list[dict]:
    days = (date(2024, 3, 14), date(2024, 3, 15))
    basis_vector = [1.0] + [0.0] * 49
    embeddings = (
        basis_vector,
        basis_vector,
        [3 * x for x in basis_vector],
        [0.0] * 50,
        [math.inf] + basis_vector[1:],
        basis_vector + [0.0],
        [],
        [None] * 50,
    )
    return [
        *(
            {
                "story_id": _story_id(index),
                "embed_date": days[index % 2],
                "embedding": embeddings[index % 8],
            }
            for index in range(len(_BOUNDARY_TIMESTAMPS_MS))
        ),
        {
            "story_id": _story_id(5),
            "embed_date": date(2024, 3, 1),
            "embedding": basis_vector,
        },
        {"story_id": _story_id(0), "embed_date": date(2024, 3, 27), "embedding": None},
        {
            "story_id": ' a,"b"\n\\c ',
            "embed_date": date(2024, 3, 1),
            "embedding": [1 / 3, 5e-324, -0.0] + basis_vector[3:],
        },
        {"story_id": "", "embed_date": date(2024, 3, 1), "embedding": basis_vector},
    ]


def _front_events() -> list[dict]:
    base_view = {
        **_ENGLISH_TENANT_FIELDS,
        "device_id": "edge",
        "event_name": "TimeSpent-Front",
        "session_id": "",
    }
    boundary_views = [
        {
            **base_view,
            "hash_id": f"{_story_id(index)}-1",
            "event_timestamp": timestamp,
            "event_date": date(2024, 3, day),
            "time_spent": (0.0, 33.25, -2.0, 100 / 3 + 1, None, 7.5, 1.25)[index % 7],
            "card_position": (0, 200, 201, -1, None)[index % 5],
            "categories": (["A", "a", " a", None], [], [None], [""])[index % 4],
            "feed_category": (
                "NULL",
                "bookmarks",
                "bookmark",
                "MY FEED",
                "",
                "Bookmarks",
            )[index % 6],
        }
        for index, timestamp in enumerate(_BOUNDARY_TIMESTAMPS_MS)
        for day in (26, 27, 28)
    ]
    extreme_timestamp_views = [
        {
            **boundary_views[1],
            "hash_id": f"absurd{timestamp}-1",
            "event_timestamp": timestamp,
            "time_spent": 3.0,
        }
        for timestamp in _EXTREME_TIMESTAMPS
    ]
    duplicate_views = [
        {
            **base_view,
            "hash_id": "edge0-1",
            "event_date": date(2024, 3, 1),
            "time_spent": 150.0,
        }
    ] * 90
    return [
        *boundary_views,
        *extreme_timestamp_views,
        *duplicate_views,
        {**base_view, "hash_id": "-1", "event_date": date(2024, 3, 1)},
    ]


def _other_events() -> list[dict]:
    base_event = {
        **_ENGLISH_TENANT_FIELDS,
        "device_id": "edge",
        "event_kind": "other",
        "hash_id": "edge6-1",
    }
    base_event["event_date"] = date(2024, 3, 27)
    base_relevancy_event = {**base_event, "event_name": "RELEVANCY option selected"}
    relevancy_events = [
        {
            **base_relevancy_event,
            "topic_tag": topic,
            "color": color,
            "event_timestamp": timestamp,
        }
        for topic in ("Tea", "")
        for color in (None, "red", "RED")
        for timestamp in _BOUNDARY_TIMESTAMPS_MS
    ]
    duration_cases = [("5", "600"), ("4.99", "1"), ("5", "600.01"), (" 8 ", "-2")]
    duration_cases += [("NaN", "1"), ("Infinity", "1"), ("10d", "1")]
    video_events = [
        {
            **base_event,
            "event_name": "Video Ended",
            "custom_field2": length,
            "custom_field3": watch_time,
        }
        for length, watch_time in duration_cases * 20
    ]
    zero_variance_events = [
        {
            **video_events[0],
            "device_id": "steady",
            "custom_field2": "30",
            "custom_field3": "10",
        }
    ] * 7
    open_without_impression = {
        **base_event,
        "event_name": "Notification Opened",
        "notification_opened": 1,
    }
    return [
        *relevancy_events,
        *video_events,
        *zero_variance_events,
        open_without_impression,
    ]


def _raw_lines() -> list[dict]:
    def make_view_event(index: int, seconds: object) -> dict:
        properties = {"deviceId": "raw", "hashId": f"s{index}-12", "timeSpent": seconds}
        return {"event": "TimeSpent-Front", "properties": properties}

    time_spent_values = (0, 100, 101, -1, 5.5, "007", " 7", "+7", "", True, [3], 10**30)
    malformed_entries = [
        5,
        None,
        [1],
        {"event": "TimeSpent-Front", "properties": "oops"},
        {"event": {"a": 1}},
    ]
    batch = json.dumps(
        {
            "batch": [
                *malformed_entries,
                *(make_view_event(*case) for case in enumerate(time_spent_values)),
            ]
        }
    )
    open_event = {
        "event_name": "NOTIFICATION OPENED",
        "device_id": "raw",
        "hashId": "edge6-1",
        "short_time": "n/a",
    }
    live_view = {
        "event_name": "TimeSpent-Front",
        "device_id": "edge",
        "hashId": "edge16-1",
        "short_time": 2,
    }
    lines = [
        batch,
        batch + " junk",
        batch[:-2],
        json.dumps({"batch": make_view_event(50, 1)}),
        json.dumps({"batch": [make_view_event(51, 9)]}, indent=1),
        json.dumps(open_event),
        json.dumps(open_event) * 2,
        f"{json.dumps(open_event)},{json.dumps(open_event)}",
        json.dumps([open_event]),
        json.dumps(open_event).replace('"', "'"),
        json.dumps(open_event).replace("raw", "r\naw"),
        f" {json.dumps({**open_event, 'device_id': ''})} ",
        *(
            json.dumps({**live_view, "at": timestamp})
            for timestamp in (*_BOUNDARY_TIMESTAMPS_MS, *_EXTREME_TIMESTAMPS, "soon")
        ),
        *("null", "7", '"text"', "{}", "{}]", "[]", " "),
    ]
    return [
        {
            "feed": feed,
            "folder_date": date(2024, 3, 28),
            "folder_hour": 23,
            "raw_line": line,
        }
        for feed in ("batch", "flat", "other")
        for line in lines
    ]


def _category_scores() -> list[dict]:
    """Build scores covering a device that ranks every core category last and one with a rank spread of exactly 1."""
    scores = {"mean_score": 0.5, "product_score": 0.5, "rms_score": 0.5}
    monthly_categories = [
        ("edge", 11, ["world"]),
        ("fresh", 11, ["sports", "world", "zebras"]),
    ]
    monthly_categories += [
        ("steady", 9 + offset, ["a", "b"][:offset] + ["world"]) for offset in range(3)
    ]
    return [
        {
            "device_id": device,
            "score_month": date(2023, month, 1),
            "category": category,
            **scores,
        }
        for device, month, categories in monthly_categories
        for category in categories
    ]


def _category_trend() -> list[dict]:
    time_spent_by_category = {
        "a.b`c": (10, 16, 13),
        "category": (10, 13, 16),
        "": (5, 5, 5),
        "nil": (0, 0, 0),
        "up": (10, 16.1, 13),
    }
    return [
        {
            "device_id": "edge",
            "category": name,
            "event_date": day,
            "short_views": 10,
            "time_spent": float(seconds),
        }
        for name, times in time_spent_by_category.items()
        for day, seconds in zip(
            (date(2024, 3, 7), date(2024, 3, 8), date(2024, 3, 27)), times
        )
    ]


def _device_documents() -> dict[str, list[dict]]:
    noon = datetime(2024, 3, 1, 12)
    relevancy_entries = [
        ("Tea", "red", noon),
        ("TEA", "green", noon),
        ("tea", None, noon),
    ]
    relevancy_entries += [("b", "green", None), (None, "red", noon)]
    relevancy_entries += [
        ("a", "Green", None),
        ("c", None, noon),
        ("c", "red", None),
        ("", "yellow", datetime(1960, 1, 1)),
    ]
    labels = [("zebras", 1), ("zebras", 3), ("world", None), (None, 2), ("sports", -2)]
    stored_labels = [
        None,
        *({"category": category, "label": label} for category, label in labels),
    ]
    updated_at_by_device = {
        "edge": "2024-02-30 10:00:00",
        "steady": "2024-03-10 02:30:00",
        "fresh": "2024-03-10T02:30:00",
    }
    return {
        "devices": [
            {
                **_ENGLISH_TENANT_FIELDS,
                "device_id": device,
                "created_at": noon,
                "power_user_flg": "power",
                "app_updated_at": updated_at,
            }
            for device, updated_at in updated_at_by_device.items()
        ],
        "device_profiles": [
            {
                "device_id": "edge",
                "app_name": "house",
                "sub_district_code": "  ",
                "district_code": " D1 ",
                "relevancy": [
                    None,
                    *(
                        dict(zip(("tag_id", "color", "sync_time"), entry))
                        for entry in relevancy_entries
                    ),
                ],
            }
        ],
        "device_store": [
            {
                "device_id": device,
                "cluster_id": 3,
                "category_group": stored_labels,
                "embedding": [0.0] * 50,
            }
            for device in ("edge", "steady", "raw")
        ],
    }


def _edge_case_rows() -> dict[str, list[dict]]:
    return {
        "articles": _articles(),
        "article_vectors": _article_vectors(),
        "front_events": _front_events(),
        "other_events": _other_events(),
        "raw_lines": _raw_lines(),
        "category_scores": _category_scores(),
        "category_trend": _category_trend(),
        **_device_documents(),
    }


def write_edge_case_tables(source: Path, target: Path) -> None:
    rng = random.Random(7)
    edge_rows = _edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        nullable_columns = (
            []
            if name in TABLES_WITH_EXACT_DUPLICATES
            else sorted(set(table.column_names) - NON_NULLABLE_COLUMNS.get(name, set()))
        )
        for row in rows:
            row.update(
                {
                    column: None
                    for column in nullable_columns
                    if rng.random() < NULL_FRACTION
                }
            )
        rows += edge_rows.get(name, [])
        if name not in TABLES_WITH_UNIQUE_ROWS:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def write_tables(like: Path, target: Path, **rows: list[dict]) -> str:
    """Write the given rows using the table schemas in ``like``; all other tables are written empty."""
    target.mkdir(exist_ok=True)
    for name in SCHEMAS:
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema), target / f"{name}.parquet"
        )
    return str(target)
