"""Preprocessing for multiple time series stored in one long-format table.

Observations are deduplicated first, using map-side partial aggregation. Each series then has at
most one row per calendar step, so per-series windows and arrays are bounded regardless of the
input row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from modelyard.functions.calendars import CALENDARS
from modelyard.functions.columns import is_finite, ratio_or_zero
from modelyard.functions.dates import Period
from modelyard.operators.sampling import TRAIN, VALIDATION
from modelyard.runtime import repartition_for_parallelism

# The supported calendar steps, mapped to their seasonal period in steps.
SEASON_LENGTHS = {
    "hour": 24,
    "day": 7,
    "business_day": 5,
    "week": 52,
    "month": 12,
    "quarter_end": 4,
}


@dataclass(frozen=True)
class SeriesLayout:
    """Column names and calendar step (frequency) of a long-format time series table.

    Hourly, daily, weekly and monthly steps use the last value observed in each interval. Business
    days and quarter ends are single dates, so values on other dates are dropped.
    """

    key: str = "table_name"
    time: str = "snapshot_date"
    value: str = "row_count"
    step: str = "day"

    def __post_init__(self) -> None:
        if self.step not in SEASON_LENGTHS:
            raise ValueError(
                f"step must be one of {list(SEASON_LENGTHS)}, not {self.step!r}"
            )

    @property
    def columns(self) -> list[str]:
        """The key, time and value column names."""
        return [self.key, self.time, self.value]

    def most_steps(self, period: Period) -> int:
        """Return an upper bound on the length of a series within a period."""
        return len(period.days()) * (24 if self.step == "hour" else 1)

    def snapped(self, timestamp: Column) -> Column:
        """Truncate a timestamp to the start of its step, or to its date for a custom calendar."""
        if self.step == "hour":
            return F.date_trunc("hour", timestamp).cast("timestamp_ntz")
        return (
            F.trunc(timestamp, self.step)
            if self.step in ("week", "month")
            else timestamp.cast("date")
        )

    def last_step(self, day: date) -> Column:
        """Return the step that contains the end of ``day``."""
        return self.snapped(F.lit(f"{day} 23:59:59").cast("timestamp_ntz"))

    def shifted(self, start: Column | str, steps: Column) -> Column:
        """Add the given number of calendar steps to ``start``."""
        if calendar := CALENDARS.get(self.step):
            return calendar.date_of(calendar.number_of(start) + steps)
        if self.step == "hour":
            return F.timestamp_add("hour", steps, start)
        if self.step == "month":
            return F.add_months(start, steps)
        return F.date_add(start, steps if self.step == "day" else 7 * steps)

    def steps_between(self, start: Column | str, end: Column | str) -> Column:
        """Return the number of whole steps from ``start`` to ``end``."""
        if calendar := CALENDARS.get(self.step):
            return calendar.number_of(end) - calendar.number_of(start)
        return self.elapsed(start, end)

    def elapsed(self, start: Column | str, end: Column | str) -> Column:
        """Return the elapsed time for interpolation, in steps or, for a custom calendar, in days."""
        if self.step == "day" or self.step in CALENDARS:
            return F.datediff(end, start)
        return F.timestamp_diff(self.step, start, end).cast("int")


def deduplicate_observations(
    rows: DataFrame, layout: SeriesLayout, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest observation per series and step, ignoring rows with missing values.

    Ties on time are resolved by the greatest ``tie_breakers``, then by the greatest value.
    """
    value_columns = [*tie_breakers, layout.value]
    return (
        _group_by_step(rows, layout, tie_breakers)
        .agg(F.max(F.struct(layout.time, *value_columns)).alias("_best"))
        .select(layout.key, "_step", *(F.col("_best")[name] for name in value_columns))
        .toDF(layout.key, layout.time, *value_columns)
    )


def deduplicate_by_version(
    rows: DataFrame,
    layout: SeriesLayout,
    versions: Mapping[str, Column],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate each ``version`` as in ``deduplicate_observations``, in a single pass.

    ``versions`` maps version names to filter conditions, which may reference the layout's columns
    and ``tie_breakers``.
    """
    candidate = F.struct(layout.time, *tie_breakers, layout.value)
    latest_per_version = [
        F.struct(
            F.lit(name).alias("version"),
            F.max(F.when(condition, candidate)).alias("_best"),
        )
        for name, condition in versions.items()
    ]
    return (
        _group_by_step(rows, layout, tie_breakers)
        .agg(F.inline(F.array(*latest_per_version)))
        .filter("_best IS NOT NULL")
        .select("version", layout.key, "_step", F.col("_best")[layout.value])
        .toDF("version", *layout.columns)
    )


def _group_by_step(
    rows: DataFrame, layout: SeriesLayout, tie_breakers: Sequence[str]
) -> GroupedData:
    valid_rows = (
        rows.select(*layout.columns, *tie_breakers)
        .dropna()
        .filter(is_finite(layout.value))
    )
    return valid_rows.groupBy(
        layout.key, layout.snapped(F.col(layout.time)).alias("_step")
    )


def count_calendar_steps(
    rows: DataFrame, layout: SeriesLayout, end: date, *apart_by: str
) -> int:
    """Count the total steps across all series, each from its first observation through ``end``."""
    starts = rows.groupBy(*apart_by, layout.key).agg(F.min(layout.time).alias("_first"))
    n_steps = (
        layout.steps_between(layout.snapped(F.col("_first")), layout.last_step(end)) + 1
    )
    return starts.agg(F.sum(F.greatest(n_steps, F.lit(0)))).first()[0] or 0


def fill_gaps(
    deduplicated: DataFrame,
    layout: SeriesLayout,
    end: date,
    fill_value: float | None = None,
    apart_by: Sequence[str] = (),
    n_steps: int | None = None,
) -> DataFrame:
    """Fill in the missing steps of each deduplicated series from its first observation to ``end``.

    Gaps are set to ``fill_value`` if given. Otherwise they are linearly interpolated, with leading
    gaps backfilled and trailing gaps forward-filled. A series with no value on its calendar stays
    null. Each observation is exploded into the steps up to the next one, which avoids building and
    joining a calendar table. Versions of a series, identified by the ``apart_by`` columns, are
    filled separately within the same task.

    ``n_steps`` determines the number of tasks and defaults to ``count_calendar_steps``.
    """
    if n_steps is None:
        n_steps = count_calendar_steps(deduplicated, layout, end, *apart_by)
    time = F.col(layout.time)
    value = F.col(layout.value)
    last_step = layout.last_step(end)
    series_keys = [*apart_by, layout.key]
    window = Window.partitionBy(*series_keys).orderBy(layout.time)
    points = repartition_for_parallelism(
        deduplicated.filter(time <= last_step), layout.key, n_rows=n_steps
    )
    points = points.withColumn(layout.value, value.cast("double"))
    start = time
    if layout.step in CALENDARS:
        # Drop off-calendar rows, except a series' first row, which is nulled and marks its start.
        is_on_calendar = layout.shifted(time, F.lit(0)) == time
        points = points.withColumn(layout.value, F.when(is_on_calendar, value))
        points = points.withColumn("_place", F.row_number().over(window))
        points = points.filter(value.isNotNull() | (F.col("_place") == 1))
        start = layout.shifted(time, value.isNull().cast("int"))
    intervals = points.select(
        *series_keys,
        start.alias("_start"),
        F.coalesce(
            F.lead(time).over(window), layout.shifted(last_step, F.lit(1))
        ).alias("_end"),
        value,
        F.coalesce(F.lead(value).over(window), value).alias("_next"),
    )
    length = layout.steps_between("_start", "_end")
    offset = F.col("_offset")
    offsets = F.when(length > 0, F.sequence(F.lit(0), length - 1))
    steps = intervals.withColumn("_offset", F.explode(offsets))
    step_time = layout.shifted("_start", offset)
    is_observed = (offset == 0) & value.isNotNull()
    weighted_delta = (F.col("_next") - value) * layout.elapsed("_start", step_time)
    filled = F.coalesce(
        value + weighted_delta / layout.elapsed("_start", "_end"), "_next"
    )
    if fill_value is not None:
        filled = F.when(is_observed, value).otherwise(float(fill_value))
    steps = steps.select(*series_keys, step_time, filled, is_observed)
    return steps.toDF(*apart_by, *layout.columns, "observed")


def training_length(n_steps: Column, train_size: float) -> Column:
    """Return the number of leading steps in a series that belong to the training split."""
    return F.floor(n_steps * train_size).cast("int")


def split_chronologically(
    filled: DataFrame, layout: SeriesLayout, train_size: float
) -> DataFrame:
    """Add a ``side`` column: training for each series' earliest steps, validation for the rest."""
    window = Window.partitionBy(layout.key)
    n_train = training_length(F.count("*").over(window), train_size)
    is_train = F.row_number().over(window.orderBy(layout.time)) <= n_train
    return filled.withColumn("side", F.when(is_train, TRAIN).otherwise(VALIDATION))


def value_bounds(series: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return each series' minimum (``lo``) and maximum (``hi``). Interpolation changes neither."""
    value = F.col(layout.value).cast("double")
    return series.groupBy(layout.key).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    )


def min_max_scale(value: Column) -> Column:
    """Scale a value to [0, 1] using the row's ``lo`` and ``hi``. A constant series becomes 0."""
    return ratio_or_zero(value - F.col("lo"), F.col("hi") - F.col("lo"))


def inverse_min_max_scale(scaled: Column) -> Column:
    """Invert ``min_max_scale``."""
    return F.col("lo") + scaled * (F.col("hi") - F.col("lo"))


def linear_trend(
    filled: DataFrame, layout: SeriesLayout, end: date, horizon: int
) -> DataFrame:
    """Fit a least-squares line to each series.

    Return its ``slope``, its ``level`` at ``end`` and the ``projected`` value ``horizon`` steps later.
    """
    x = layout.steps_between(layout.last_step(end), layout.time)
    y = F.col(layout.value)
    is_constant = F.min(y) == F.max(y)
    trends = filled.groupBy(layout.key).agg(
        F.count("*").cast("int").alias("n_days"),
        F.when(is_constant, 0.0).otherwise(F.regr_slope(y, x)).alias("slope"),
        F.when(is_constant, F.min(y)).otherwise(F.regr_intercept(y, x)).alias("level"),
    )
    return trends.withColumn("projected", F.col("level") + horizon * F.col("slope"))


def pack_series(filled: DataFrame, layout: SeriesLayout, min_length: int) -> DataFrame:
    """Return the ``start`` and ``history`` array of each series with at least ``min_length`` steps."""
    points = F.sort_array(F.collect_list(F.struct(layout.time, layout.value)))
    grouped = filled.dropna(subset=[layout.value]).groupBy(layout.key)
    packed = grouped.agg(
        F.min(layout.time).alias("start"), points[layout.value].alias("history")
    )
    return packed.filter(F.size("history") >= min_length)
