"""Helpers for run dates, the date ranges derived from them, and run timestamps."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the run start time in job ids and table names, e.g. 2022-07-09T02_15_00.
RUN_TIMESTAMP_FORMAT = "%Y-%m-%dT%H_%M_%S"
RUN_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}_[0-9]{2}_[0-9]{2}\z"


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"period starts on {self.start}, after its end {self.end}")

    def days(self) -> list[str]:
        """Return every date in the period as a yyyy-MM-dd string."""
        return [
            str(self.start + timedelta(i))
            for i in range((self.end - self.start).days + 1)
        ]


def as_date(day: date | str) -> date:
    """Convert a date or yyyy-MM-dd string to a date; raise ValueError for anything else."""
    return datetime.strptime(str(day), "%Y-%m-%d").date()


def same_day(run_date: date) -> Period:
    """Return a period covering only the run date."""
    return Period(run_date, run_date)


def day_before(run_date: date) -> Period:
    """Return a period covering the last complete day before the run date."""
    return same_day(run_date - timedelta(1))


def lookback_period(run_date: date, months: int) -> Period:
    """Return the ``months`` months ending on the run date, clamping the start day to month end."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 - months, 12)
    day = min(run_date.day, calendar.monthrange(year, month + 1)[1])
    return Period(date(year, month + 1, day), run_date)


def format_run_timestamp(start_time: datetime) -> str:
    """Format a run's start time as a run timestamp string."""
    return start_time.strftime(RUN_TIMESTAMP_FORMAT)


def parse_run_timestamp(text: Column | str) -> Column:
    """Strictly parse a run timestamp as ``timestamp_ntz``, returning null for invalid input."""
    well_formed = F.regexp_like(text, F.lit(RUN_TIMESTAMP_PATTERN))
    return F.when(well_formed, F.translate(text, "_", ":").try_cast("timestamp_ntz"))
