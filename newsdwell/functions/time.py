"""Date ranges, epoch conversions and calendar features.

All calculations use integer arithmetic on epoch values, so results are independent of the session
time zone and an out-of-range device clock cannot cause a timestamp overflow.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import (
    ColumnOrName,
    sum_columns,
    as_column,
    floor_div,
    truncated_div,
)

EPOCH = datetime(1970, 1, 1)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Business days are defined in Indian Standard Time (UTC+05:30).
IST_OFFSET_MS = 19_800_000
# Some devices report seconds instead of milliseconds; values below this limit are treated as seconds.
EPOCH_SECONDS_LIMIT = 15_000_000_000

_DAYS_PER_MASK = 63
_EPOCH_DAYS_AFTER_SUNDAY = 4
_FRIDAY = 6


def midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)


def epoch_ms(dt: datetime) -> int:
    """Epoch milliseconds of a UTC time without a zone."""
    return (dt - EPOCH) // timedelta(milliseconds=1)


def day_start_ms(day: date, utc_offset_ms: int = 0) -> int:
    """Return the start of the day at the given UTC offset, in epoch milliseconds."""
    return epoch_ms(midnight(day)) - utc_offset_ms


@dataclass(frozen=True)
class Days:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    @classmethod
    def ending(cls, last: date, num_days: int) -> Days:
        return cls(last - timedelta(days=num_days - 1), last)

    @classmethod
    def before(cls, day: date, num_days: int) -> Days:
        return cls.ending(day - timedelta(days=1), num_days)

    @classmethod
    def month_of(cls, day: date) -> Days:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    @property
    def next_day(self) -> date:
        return self.last + timedelta(days=1)

    def preceding(self, num_days: int) -> Days:
        return Days.before(self.first, num_days)

    def holds(self, date_col: ColumnOrName = "event_date") -> Column:
        """Check whether a date column is in the range. Supports partition and row group pruning."""
        return as_column(date_col).between(self.first, self.last)

    def holds_instant(
        self, timestamp_ms: ColumnOrName, utc_offset_ms: int = 0
    ) -> Column:
        """Check whether an epoch-millisecond timestamp is in the range at the given UTC offset."""
        start, end = (
            day_start_ms(day, utc_offset_ms) for day in (self.first, self.next_day)
        )
        return as_column(timestamp_ms).between(start, end - 1)

    def count_distinct(self, date_col: ColumnOrName = "event_date") -> Column:
        """Aggregate: count of distinct dates within the range.

        Each date is one bit in a bitmask, which allows map-side aggregation and avoids the second
        shuffle that ``count(distinct ...)`` requires.
        """
        offset = F.datediff(date_col, F.lit(self.first))
        masks = []
        for start in range(0, len(self), _DAYS_PER_MASK):
            in_mask = offset.between(start, min(start + _DAYS_PER_MASK, len(self)) - 1)
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset - start)
            masks.append(F.bit_or(F.when(in_mask, bit).otherwise(0)))
        return sum_columns(F.bit_count(mask) for mask in masks).cast("long")


def utc_literal(dt: datetime) -> Column:
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def strictly_between(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    return (as_column(timestamp) > utc_literal(start)) & (
        as_column(timestamp) < utc_literal(end)
    )


def to_epoch_ms(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` column in UTC to epoch milliseconds."""
    since_epoch = as_column(timestamp) - utc_literal(EPOCH)
    return floor_div(
        truncated_div(since_epoch, F.expr("INTERVAL '0.000001' SECOND")), 1000
    )


def whole_hours_until(timestamp: ColumnOrName, end: datetime) -> Column:
    """Return the hours from a ``timestamp_ntz`` column to ``end``, truncated toward zero."""
    return truncated_div(
        utc_literal(end) - as_column(timestamp), F.expr("INTERVAL '1' HOUR")
    )


def to_epoch_day(timestamp_ms: ColumnOrName, utc_offset_ms: int = 0) -> Column:
    """Convert epoch milliseconds to days since 1970-01-01 at the given UTC offset."""
    return floor_div(timestamp_ms, DAY_MS) + floor_div(
        F.pmod(timestamp_ms, F.lit(DAY_MS)) + utc_offset_ms, DAY_MS
    )


def is_epoch_seconds(epoch_time: ColumnOrName) -> Column:
    return as_column(epoch_time) < EPOCH_SECONDS_LIMIT


def epoch_to_date(epoch_time: ColumnOrName) -> Column:
    """Convert a device timestamp in epoch seconds or milliseconds to a UTC date, or 1970-01-01 if invalid."""
    epoch_day = F.when(
        is_epoch_seconds(epoch_time), floor_div(epoch_time, DAY_MS // 1000)
    ).otherwise(floor_div(epoch_time, DAY_MS))
    is_valid = epoch_day.between(
        (date.min - EPOCH.date()).days, (date.max - EPOCH.date()).days
    )
    return F.date_from_unix_date(F.when(is_valid, epoch_day).otherwise(0).cast("int"))


def calendar_features(timestamp_ms: ColumnOrName) -> dict[str, Column]:
    """Return the UTC hour, quarter of day, day of week (Sunday is 1) and weekend flag (Friday and Saturday)."""
    hour = truncated_div(F.pmod(timestamp_ms, F.lit(DAY_MS)), HOUR_MS)
    weekday = (
        F.pmod(floor_div(timestamp_ms, DAY_MS) + _EPOCH_DAYS_AFTER_SUNDAY, F.lit(7)) + 1
    )
    return {
        "hour_of_day": hour.cast("int"),
        "quarter_of_day": truncated_div(hour, 6).cast("int"),
        "day_of_week": weekday.cast("int"),
        "is_weekend": (weekday >= _FRIDAY).cast("int"),
    }
