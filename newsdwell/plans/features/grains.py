"""Time grains used to aggregate typical read times.

A *grain* splits the time before the run into windows called *instances*, indexed from 0 (most
recent). Some grains also have *slots*, which group instances by time of day or day of week.

=====  ==========================================  =============================
Grain  Instance                                    Slots
=====  ==========================================  =============================
QD     6 hours                                     4 (most recent) down to 1
HD     1 hour                                      24 (most recent) down to 1
DW     24 hours                                    ISO weekday of the window end
D      24 hours
WND    48 hours ending Sunday at the run time
O      all time
=====  ==========================================  =============================
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import truncated_div
from newsdwell.functions.time import DAY_MS, HOUR_MS
from newsdwell.run import Run

AGGREGATES = ("mean", "median")
PER_SLOT, OVERALL = "slot", "overall"
OVERALL_SLOT = 0

# Instance length in hours for each grain, and slot counts for the grains that have slots.
INSTANCE_HOURS = {"QD": 6, "HD": 1, "DW": 24, "D": 24, "WND": 48, "O": None}
SLOT_COUNTS = {"QD": 4, "HD": 24, "DW": 7}

Settings = Mapping[str, Mapping[str, Any]]

DEFAULT_SETTINGS: Settings = {
    "QD": {
        "within": "median",
        "across": "mean",
        "instances": {PER_SLOT: 28, OVERALL: 28},
    },
    "HD": {
        "within": "median",
        "across": "mean",
        "instances": {PER_SLOT: 196, OVERALL: 196},
    },
    "DW": {
        "within": "median",
        "across": "mean",
        "instances": {PER_SLOT: 7, OVERALL: 7},
    },
    "D": {"within": "median", "across": "mean", "instances": {OVERALL: 7}},
    "WND": {"within": "median", "across": "mean", "instances": {OVERALL: 2}},
    "O": {"within": "median", "across": "mean", "instances": {OVERALL: 1}},
}


@dataclass(frozen=True)
class Grain:
    """Validated settings for one time grain.

    Attributes:
        within: Aggregate function applied to the reads within each instance.
        across: Aggregate function applied to the per-instance results.
        instances: Number of most recent instances to include, by scope (per slot or overall).
    """

    name: str
    within: str
    across: str
    instances: Mapping[str, int]

    def __post_init__(self) -> None:
        if self.name not in INSTANCE_HOURS:
            raise ValueError(
                f"unknown grain {self.name!r}; choose from {', '.join(INSTANCE_HOURS)}"
            )
        for aggregate in (self.within, self.across):
            if aggregate not in AGGREGATES:
                raise ValueError(
                    f"grain {self.name}: unknown aggregate {aggregate!r}; choose from {AGGREGATES}"
                )
        scopes = (PER_SLOT, OVERALL) if self.name in SLOT_COUNTS else (OVERALL,)
        if not isinstance(self.instances, Mapping) or not self.instances:
            raise ValueError(
                f"grain {self.name}: instances must map scopes from {scopes} to counts"
            )
        for scope, count in self.instances.items():
            if scope not in scopes:
                raise ValueError(
                    f"grain {self.name}: unknown scope {scope!r}; choose from {scopes}"
                )
            if not isinstance(count, int) or count < 1:
                raise ValueError(
                    f"grain {self.name}: the number of instances must be a positive integer"
                )

    @property
    def cut(self) -> Hashable:
        """Key identifying the per-instance aggregation. Grains with equal keys, such as D and DW, share its result."""
        return INSTANCE_HOURS[self.name], max(self.instances.values()), self.within

    def instance(self, run: Run) -> Column:
        """Return the index of the instance containing ``last_ms``, or null if there is none."""
        hours = INSTANCE_HOURS[self.name]
        if hours is None:
            return F.lit(0)
        width_ms = stride_ms = hours * HOUR_MS
        end_ms = run.time_ms
        if self.name == "WND":
            stride_ms = 7 * DAY_MS
            end_ms = end_ms - run.time.isoweekday() * DAY_MS
        age_ms = end_ms - 1 - F.col("last_ms")
        in_window = age_ms.between(0, max(self.instances.values()) * stride_ms - 1) & (
            age_ms % stride_ms < width_ms
        )
        return F.when(in_window, truncated_div(age_ms, stride_ms).cast("int"))

    def slot(self, scope: str, instance: Column, run: Run) -> Column:
        """Return the instance's slot number in ``scope``, or null if it is outside that scope's lookback."""
        if scope == OVERALL:
            slot_number = F.lit(OVERALL_SLOT)
        else:
            latest_slot = (
                run.time.isoweekday() if self.name == "DW" else SLOT_COUNTS[self.name]
            )
            slot_number = (
                F.pmod(latest_slot - 1 - instance, F.lit(SLOT_COUNTS[self.name])) + 1
            )
        return F.when(instance < self.instances.get(scope, 0), slot_number)


def parse_grains(settings: Settings) -> tuple[Grain, ...]:
    """Parse settings into grains, raising ``ValueError`` for invalid or missing entries."""
    if not settings:
        raise ValueError("the settings name no grain")
    for name, grain_settings in settings.items():
        if set(grain_settings) != {"within", "across", "instances"}:
            raise ValueError(f"grain {name}: give exactly within, across and instances")
    return tuple(
        Grain(name, **grain_settings) for name, grain_settings in settings.items()
    )


DEFAULT_GRAINS = parse_grains(DEFAULT_SETTINGS)
