"""Calendars that map their dates to consecutive indices, so date offsets are integer arithmetic."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_MONDAY = "1900-01-01"


class Calendar(NamedTuple):
    """Date-to-index and index-to-date conversions. Off-calendar days roll back to the prior date."""

    number_of: Callable[[Column | str], Column]
    date_of: Callable[[Column], Column]


def _business_day_number(day: Column | str) -> Column:
    days = F.datediff(day, F.lit(_EPOCH_MONDAY))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, 7), F.lit(4))).cast("int")


def _business_day(number: Column) -> Column:
    return F.date_add(
        F.lit(_EPOCH_MONDAY), (F.floor(number / 5) * 7 + F.pmod(number, 5)).cast("int")
    )


def _quarter_end_number(day: Column | str) -> Column:
    day_after = F.date_add(day, 1)
    return F.year(day_after) * 4 + F.quarter(day_after) - 1


def _quarter_end(number: Column) -> Column:
    return F.date_sub(
        F.make_date(F.floor(number / 4), F.pmod(number, 4) * 3 + 1, F.lit(1)), 1
    )


# Business days are Monday to Friday; holidays are not excluded.
CALENDARS = {
    "business_day": Calendar(_business_day_number, _business_day),
    "quarter_end": Calendar(_quarter_end_number, _quarter_end),
}
