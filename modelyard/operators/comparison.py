"""Comparisons of a current and a baseline dataset, the input to every quality and drift check.

The current side is called P and the baseline Q, hence the ``p_`` and ``q_`` columns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import (
    finite_number_sql,
    number_sql,
    quoted,
    sql_string_literal,
)
from modelyard.functions.dates import as_date, day_before
from modelyard.runtime import create_literal_df

IS_CURRENT = "_is_current"
# Batch size for checks that share days. It bounds the number of count columns per value.
BATCH_CHECKS = 8

DayChecks = Mapping[str, tuple[str, str | None]]


class CheckSize(NamedTuple):
    """The row count of the largest check, and whether any check may have rows on both sides."""

    largest: int
    two_sided: bool


@dataclass(frozen=True)
class Comparison:
    """Current and baseline rows for any number of checks, each identified by ``keys``.

    A row whose ``IS_CURRENT`` is null belongs to neither side. Such placeholders keep a check in
    the results when both of its sides are empty. ``absent`` lists the features that only the
    baseline has, and ``row_bound`` is a known upper bound on the row count per check.
    """

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    absent: Sequence[str] = ()
    row_bound: int | None = None

    @property
    def feature_keys(self) -> list[str]:
        """The columns that identify one feature in one check."""
        return [*self.keys, "feature"]

    @cached_property
    def extent(self) -> CheckSize:
        """The size of the checks, taken from ``row_bound`` if set and otherwise counted once."""
        if self.row_bound:
            return CheckSize(self.row_bound, two_sided=True)
        counts = self.rows.groupBy(*self.keys).agg(*_side_counts())
        max_rows, two_sided = counts.selectExpr(
            "max(p + q)", "bool_or(p > 0 AND q > 0)"
        ).first()
        return CheckSize(max_rows or 0, bool(two_sided))

    def text_counts(self) -> DataFrame:
        """Count rows per side (``p``, ``q``) by feature and string ``value``, including null."""
        return self._counts(
            [f"string({quoted(name)})" for name in self.features], "value"
        )

    def number_counts(self) -> DataFrame:
        """Count rows per side (``p``, ``q``) by feature and ``value`` (null unless finite)."""
        return self._counts(self._numbers(), finite_number_sql("value"))

    def presence_counts(self) -> DataFrame:
        """Like ``number_counts``, but group all finite values together to reduce the shuffle."""
        return self._counts(self._numbers(), f"0 * {finite_number_sql('value')}")

    def _numbers(self) -> list[str]:
        dtypes = dict(self.rows.dtypes)
        return [number_sql(name, dtypes[name]) for name in self.features]

    def _counts(self, feature_exprs: Sequence[str], expr: str) -> DataFrame:
        """Count the values of all features in one scan, aggregating before the shuffle."""
        long_df = self._cells(self.rows, [*self.keys, IS_CURRENT], feature_exprs)
        return long_df.groupBy(*self.feature_keys, F.expr(expr).alias("value")).agg(
            *_side_counts()
        )

    def _cells(
        self, rows: DataFrame, ids: list[str], feature_exprs: Sequence[str]
    ) -> DataFrame:
        by_name = dict(zip(self.features, feature_exprs, strict=True))
        if self.row_bound:
            # Small checks are often partitioned by key; stack preserves that and unpivot does not.
            pairs = ", ".join(
                f"{sql_string_literal(name)}, {sql}" for name, sql in by_name.items()
            )
            return rows.select(
                *ids, F.expr(f"stack({len(by_name)}, {pairs}) AS (feature, value)")
            )
        value_cols = [F.expr(sql).alias(name) for name, sql in by_name.items()]
        return rows.unpivot(ids, value_cols, "feature", "value")


@dataclass(frozen=True, kw_only=True)
class _SharedDayChecks(Comparison):
    """Checks that share days. Values are counted per day, then exploded to one row per check."""

    by_day: DataFrame
    checks: DayChecks

    def _counts(self, feature_exprs: Sequence[str], expr: str) -> DataFrame:
        day_slots, structs, n_slots = defaultdict(list), {}, 0
        for batch_id, checks in enumerate(
            map(dict, batched(self.checks.items(), BATCH_CHECKS))
        ):
            days = sorted({day for pair in checks.values() for day in pair} - {None})
            count_exprs = {None: "0L"}
            for slot, day in enumerate(days):
                day_slots[sql_string_literal(day)].append(f"struct({batch_id}, {slot})")
                count_exprs[day] = f"_n{slot}"
            structs[str(batch_id)] = [
                f"struct({sql_string_literal(check)}, {count_exprs[p]} AS p, {count_exprs[q]} AS q)"
                for check, (p, q) in checks.items()
            ]
            n_slots = max(n_slots, len(days))

        rows = self.by_day.select(
            _explode_lookup("dt", day_slots).alias("_batch", "_place"), *self.features
        )
        placeholders = create_literal_df(
            rows.sparkSession, zip(range(len(structs))), "_batch int"
        )
        rows = rows.unionByName(placeholders, allowMissingColumns=True)
        return (
            self._cells(rows, ["_batch", "_place"], feature_exprs)
            .groupBy("_batch", "feature", F.expr(expr).alias("value"))
            .agg(*(F.expr(f"count_if(_place = {n}) AS _n{n}") for n in range(n_slots)))
            .select(
                "feature",
                "value",
                _explode_lookup("_batch", structs).alias(*self.keys, "p", "q"),
            )
            .filter("p + q > 0 OR value IS NULL")
            .select(*self.feature_keys, "value", "p", "q")
        )


def _explode_lookup(column: str, structs: Mapping[str, Sequence[str]]) -> Column:
    """Explode the structs mapped to the column's value into rows. Keys and structs are SQL."""
    cases = (
        f"WHEN {value} THEN array({', '.join(exprs)})"
        for value, exprs in structs.items()
    )
    return F.inline(F.expr(f"CASE {column} {' '.join(cases)} END"))


def _side_counts() -> list[Column]:
    return [
        F.count_if(IS_CURRENT).alias("p"),
        F.count_if(~F.col(IS_CURRENT)).alias("q"),
    ]


def compare(
    current: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = (),
    row_bound: int | None = None,
) -> Comparison:
    """Compare two datasets on the baseline's columns, optionally grouped by ``keys``."""
    features = [name for name in baseline.columns if name not in keys]
    baseline_only = [name for name in features if name not in current.columns]
    common_cols = [name for name in baseline.columns if name not in baseline_only]
    rows = baseline.withColumn(IS_CURRENT, F.lit(False)).unionByName(
        current.select(*common_cols, F.lit(True).alias(IS_CURRENT)),
        allowMissingColumns=True,
    )
    if not keys:
        placeholder = create_literal_df(
            rows.sparkSession, [(None,)], f"{IS_CURRENT} boolean"
        )
        rows = rows.unionByName(placeholder, allowMissingColumns=True)
    return Comparison(rows, keys, features, baseline_only, row_bound)


def describe(rows: DataFrame) -> Comparison:
    """Wrap a dataset without a baseline, to profile it for later comparisons."""
    return Comparison(rows.withColumn(IS_CURRENT, F.lit(True)), [], rows.columns)


def compare_days(
    rows: DataFrame,
    features: Sequence[str],
    checks: DayChecks,
    key: str = "dt",
    baseline_only: Sequence[str] = (),
) -> Comparison:
    """Compare days of one table in a single scan.

    ``checks`` maps each value of the result's ``key`` to its current and its baseline ``dt``; a
    baseline of None is treated as empty.
    """
    by_dt = defaultdict(list)
    for check, days in checks.items():
        for day, is_current in zip(days, ("true", "false")):
            if day is not None:
                by_dt[day].append(f"struct({sql_string_literal(check)}, {is_current})")
    tags = _explode_lookup(
        "dt", {sql_string_literal(day): exprs for day, exprs in by_dt.items()}
    )
    filtered = rows.filter(F.col("dt").isin(list(by_dt)))
    tagged = filtered.select(tags.alias(key, IS_CURRENT), *features, *baseline_only)
    for name in baseline_only:
        tagged = tagged.withColumn(name, F.when(~F.col(IS_CURRENT), F.col(name)))
    placeholders = create_literal_df(
        rows.sparkSession, zip(checks), f"{quoted(key)} string"
    )
    padded = tagged.unionByName(placeholders, allowMissingColumns=True)
    if not baseline_only and any(len(exprs) > 1 for exprs in by_dt.values()):
        return _SharedDayChecks(padded, [key], features, by_day=filtered, checks=checks)
    return Comparison(padded, [key], [*features, *baseline_only], baseline_only)


def day_over_day(
    rows: DataFrame,
    features: Sequence[str],
    days: Sequence[str],
    baseline_only: Sequence[str] = (),
) -> Comparison:
    """Compare each day in ``days`` with the previous day."""
    checks = {day: (day, str(day_before(as_date(day)).end)) for day in days}
    return compare_days(rows, features, checks, baseline_only=baseline_only)


def days_alone(
    rows: DataFrame, features: Sequence[str], days: Sequence[str]
) -> Comparison:
    """Build one check per day without a baseline, to profile it for later comparisons."""
    return compare_days(rows, features, {day: (day, None) for day in days})
