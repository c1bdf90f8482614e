"""Tests for column expressions and date utilities, using hand-written inputs."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from newsdwell import Run
from newsdwell.functions.columns import floor_div
from newsdwell.functions.draws import uniform_draw
from newsdwell.functions.text import (
    parse_decimal,
    parse_duration,
    parse_timestamp,
    words,
)
from newsdwell.functions.time import (
    EPOCH,
    Days,
    calendar_features,
    epoch_to_date,
    to_epoch_ms,
)
from newsdwell.functions.vectors import is_valid_vector, unit_vector


@pytest.fixture
def check(spark):
    def assert_expression_results(expression, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        )
        assert [row[0] for row in input_df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression_results


def test_parse_decimal_accepts_only_plain_finite_numbers(check):
    valid_cases = [("12", 12.0), (" -1.5 ", -1.5), (".5", 0.5), ("1e3", 1000.0)]
    invalid_inputs = [
        "12s",
        "12d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "7\n",
        "",
        None,
    ]
    check(
        parse_decimal("x"),
        "string",
        [*valid_cases, *((text, None) for text in invalid_inputs)],
    )


def test_parse_duration(check):
    cases = [
        ("1:30", 90.0),
        (" 2 : 5", 125.0),
        ("0:01:49", 1.0),
        ("95.5", 95.5),
        ("x:10", None),
        ("1.5:0", None),
    ]
    check(parse_duration("x"), "string", cases)


def test_timestamps_parse_as_utc_even_in_dst_gap(check):
    cases = [
        ("2024-03-10 02:30:00", 1_710_037_800_000),
        ("2024-02-30 00:00:00", None),
        ("2024-03-10", None),
    ]
    check(to_epoch_ms(parse_timestamp("x")), "string", cases)


def test_words_keep_combining_marks(check):
    check(
        words("x"),
        "string",
        [
            ("One, two.Three 4", ["one", "two", "three", "4"]),
            ("नई दिल्ली", ["नई", "दिल्ली"]),
        ],
    )


def test_epoch_unit_switches_to_milliseconds_at_fifteen_billion(check):
    cases = [
        (14_999_999_999, date(2445, 5, 1)),
        (15_000_000_000, date(1970, 6, 23)),
        (-1, date(1969, 12, 31)),
        (253_402_300_799_999, date.max),
        *(
            (timestamp, EPOCH.date())
            for timestamp in (253_402_300_800_000, -(2**63), None)
        ),
    ]
    check(epoch_to_date("x"), "long", cases)


def test_floor_division_is_exact_at_int64_limits(check):
    check(
        floor_div("x", 7),
        "long",
        [(value, value // 7) for value in (-(2**63), -8, -7, -1, 0, 6, 2**63 - 1)],
    )


def test_calendar_features_match_python_datetime(check):
    def compute_expected_features(ms):
        dt = EPOCH + timedelta(milliseconds=ms)
        return [
            dt.hour,
            dt.hour // 6,
            dt.isoweekday() % 7 + 1,
            int(dt.isoweekday() in (5, 6)),
        ]

    timestamps = [-1, 0, *range(1_711_000_000_000, 1_711_700_000_000, 17_000_000)]
    features = F.array(*calendar_features("x").values())
    check(
        features,
        "long",
        [
            (None, [None] * 4),
            *(
                (timestamp, compute_expected_features(timestamp))
                for timestamp in timestamps
            ),
        ],
    )


def test_is_valid_vector(check):
    invalid_vectors = [
        None,
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-math.inf, 0.0],
    ]
    cases = [
        ([0.0, 0.0], True),
        ([1e300, -2.0], True),
        *((vector, False) for vector in invalid_vectors),
    ]
    check(is_valid_vector("x", 2).eqNullSafe(True), "array<double>", cases)


def test_unit_vector_avoids_overflow_and_underflow(check):
    scaled_cases = [
        ([3 * scale, -4 * scale], pytest.approx([0.6, -0.8]))
        for scale in (1e-200, 1.0, 1e200)
    ]
    check(unit_vector("x"), "array<double>", [([0.0, 0.0], [0.0, 0.0]), *scaled_cases])


@pytest.mark.parametrize("length", [1, 63, 64, 200])
def test_counts_distinct_days_for_any_range_length(spark, length):
    days = Days.ending(date(2024, 3, 28), length)
    event_dates = [
        date(2024, 4, 3) - timedelta(days=3 * step) for step in range(100)
    ] * 2
    events_df = spark.createDataFrame(
        [(day,) for day in [*event_dates, None]], "event_date date"
    )
    assert events_df.select(days.count_distinct()).first()[0] == len(
        set(event_dates) & set(days)
    )


def test_draws_are_uniform_and_independent_across_salts(spark):
    draws_df = spark.range(50_000).select(
        uniform_draw("a", 1, "id").alias("a"), uniform_draw("b", 1, "id").alias("b")
    )
    minimum, mean, maximum, correlation = draws_df.select(
        F.min("a"), F.avg("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.02


def test_periods_are_derived_from_run_time():
    run = Run(time=datetime(2025, 1, 5, 3))
    assert run.test == Days(date(2024, 12, 30), date(2025, 1, 5))
    assert run.train == Days(date(2024, 12, 19), date(2024, 12, 29))
    assert run.history == Days(date(2024, 11, 19), date(2024, 12, 18))
    assert run.score_month == date(2024, 11, 1)


def test_rejects_timezone_aware_run_time():
    with pytest.raises(ValueError, match="without a zone"):
        Run(time=datetime(2025, 1, 5, tzinfo=UTC))
