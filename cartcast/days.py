"""Date ranges and the windows derived from a run day. Nothing here reads the system clock."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.names import DAY

# Allowed lengths of a training or prediction window, in days.
ALLOWED_INTERVALS = (5, 10, 30, 60, 90, 120, 180, 270, 365)
DEFAULT_INTERVAL = 60
# UTC hour at which the nightly job ingests landed pages and updates take effect.
NIGHTLY_HOUR = 3


def get_nightly_start_time(run_day: date) -> datetime:
    return datetime.combine(run_day, time(NIGHTLY_HOUR), UTC)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def __iter__(self) -> Iterator[date]:
        if self.first is None or self.last is None:
            raise ValueError("The days of an open range cannot be listed")
        return (
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        )

    def covers(self, column: str = DAY) -> Column:
        """Return a predicate that checks whether a date column is within the range."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= self.first
        if self.last is not None:
            predicate &= F.col(column) <= self.last
        return predicate

    def covers_time(self, column: str) -> Column:
        """Check whether a timestamp's UTC date is within the range. Supports predicate pushdown."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= datetime.combine(self.first, time.min, UTC)
        if self.last is not None:
            predicate &= F.col(column) <= datetime.combine(self.last, time.max, UTC)
        return predicate


ALL_DAYS = DayRange()


@dataclass(frozen=True)
class Schedule:
    """A run's training window, followed by a prediction window ending the day before the run."""

    WINDOW_NAMES: ClassVar = ("training", "prediction", "outside")

    run_day: date
    training_interval: int = DEFAULT_INTERVAL
    prediction_interval: int = DEFAULT_INTERVAL

    def __post_init__(self) -> None:
        for interval in (self.training_interval, self.prediction_interval):
            if interval not in ALLOWED_INTERVALS:
                raise ValueError(
                    f"An interval must be one of {ALLOWED_INTERVALS}, not {interval}"
                )

    @property
    def prediction_day(self) -> date:
        """The last complete day, whose visitors the run scores."""
        return self._days_ago(1)

    @property
    def prediction_window(self) -> DayRange:
        return DayRange(self._days_ago(self.prediction_interval), self.prediction_day)

    @property
    def training_window(self) -> DayRange:
        return DayRange(
            self._days_ago(self.prediction_interval + self.training_interval),
            self._days_ago(self.prediction_interval + 1),
        )

    @property
    def windows(self) -> dict[str, DayRange]:
        return {"training": self.training_window, "prediction": self.prediction_window}

    @property
    def feature_window(self) -> DayRange:
        """The open-ended range to parse, from one prediction interval before the prediction day."""
        return DayRange(self._days_ago(self.prediction_interval + 1))

    def window_name(self) -> Column:
        """Return the name of the window that contains each row's capture day."""
        return (
            F.when(self.training_window.covers(), "training")
            .when(self.prediction_window.covers(), "prediction")
            .otherwise("outside")
        )

    def _days_ago(self, days: int) -> date:
        return self.run_day - timedelta(days)
