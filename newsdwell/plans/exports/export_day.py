"""Time boundaries and output paths for the daily exports."""

from __future__ import annotations

from datetime import date, timedelta

from newsdwell.functions.time import IST_OFFSET_MS, day_start_ms

# The export launched after this date, so an event timestamp on or before it indicates an incorrect clock.
LAST_INVALID_DAY = date(2023, 6, 26)
EARLIEST_EVENT_MS = day_start_ms(LAST_INVALID_DAY + timedelta(days=1))


def export_cutoff_ms(day: date) -> int:
    """Return the end of the export day (midnight IST) in epoch milliseconds."""
    return day_start_ms(day + timedelta(days=1), IST_OFFSET_MS)


def export_folder(dataset: str, day: date) -> str:
    return f"{dataset}/{day:%Y/%m/%d}"
