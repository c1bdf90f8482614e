"""Run configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.time import Days, epoch_ms


@dataclass(frozen=True)
class Run:
    """Configuration for a job run, including its logical run time and output location.

    Jobs never read the wall clock. Every date range is derived from ``time``, so any past run is
    reproducible.

    Attributes:
        time: Run time as a naive UTC datetime. Defaults to the end of the sample data.
        output_root: Root folder for all job output. If unset, the job writes to a new
            folder under the session's checkpoint directory.
        database: Catalog database in which the job registers its tables.
        dimensions: Number of elements in a story or device vector.
        history_days: Length of the history period, from which preferences are learned.
        train_days: Length of the training period, which follows the history period.
        test_days: Length of the test period, which ends on the run day.
        score_lag_months: Number of months by which the interest score archive lags the run day.
        seed: Random seed for all sampling and model fitting.
    """

    time: datetime = datetime(2024, 3, 28, 12)
    output_root: str | None = None
    database: str = "newsdwell_scratch"
    dimensions: int = 50
    history_days: int = 30
    train_days: int = 11
    test_days: int = 7
    score_lag_months: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if self.time.tzinfo is not None:
            raise ValueError("the run time must be given in UTC, without a zone")

    @property
    def time_ms(self) -> int:
        return epoch_ms(self.time)

    def stamp(self) -> Column:
        """Return the run time as an epoch-millisecond literal, used to timestamp published documents."""
        return F.lit(self.time_ms).cast("long")

    @property
    def day(self) -> date:
        return self.time.date()

    def days_ago(self, num_days: int) -> date:
        return self.day - timedelta(days=num_days)

    def last_full_days(self, num_days: int) -> Days:
        """Return the range of ``num_days`` days ending the day before the run."""
        return Days.ending(self.days_ago(1), num_days)

    @property
    def month(self) -> Days:
        return Days.month_of(self.day)

    @property
    def score_month(self) -> date:
        """First day of the latest month in the interest score archive."""
        year, month = divmod(
            self.day.year * 12 + self.day.month - 1 - self.score_lag_months, 12
        )
        return date(year, month + 1, 1)

    @property
    def test(self) -> Days:
        return Days.ending(self.day, self.test_days)

    @property
    def train(self) -> Days:
        return self.test.preceding(self.train_days)

    @property
    def history(self) -> Days:
        return self.train.preceding(self.history_days)

    def period_name(self, date_col: str = "event_date") -> Column:
        """Label each date as ``history``, ``train`` or ``test``, or null if it is outside all three periods."""
        return (
            F.when(self.history.holds(date_col), "history")
            .when(self.train.holds(date_col), "train")
            .when(self.test.holds(date_col), "test")
        )


DEFAULT_RUN = Run()
