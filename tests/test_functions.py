"""Tests for column expressions, date utilities and matrix helpers."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.functions import columns, dates, matrices
from modelyard.runtime import create_literal_df


def evaluate_expression(spark, expression, values, data_type="string"):
    df = create_literal_df(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_binary_label_ignores_only_surrounding_whitespace(spark):
    cases = {
        ">50K": 1,
        "\t>50K\r\n": 1,
        " >50K ": 1,
        ">50K.": 0,
        ">50k": 0,
        "": 0,
        None: None,
    }
    assert evaluate_expression(spark, columns.binary_label("x", ">50K"), cases) == list(
        cases.values()
    )


def test_date_shards_end_in_eight_ascii_digits(spark):
    cases = {
        "t_20220101": True,
        "t99999999": True,
        "t_2022010": False,
        "t_20220101\n": False,
    }
    assert evaluate_expression(spark, columns.is_date_sharded("x"), cases) == list(
        cases.values()
    )


def test_parse_string_list_accepts_only_json_string_arrays(spark):
    long_list = "[" + ", ".join(['"path"'] * 20_000) + "]"
    cases = {
        '["a", "\\"b\\u00e9"]': ["a", '"bé'],
        " [ ] ": [],
        long_list: ["path"] * 20_000,
    }
    cases |= dict.fromkeys(
        [None, "", "[1]", '["a", null]', '["a", "b', '["a"] x', "['a']"], []
    )
    assert evaluate_expression(spark, columns.parse_string_list("x"), cases) == list(
        cases.values()
    )


def test_non_finite_values_are_nulled_and_flagged(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    finite_expr = F.expr(columns.finite_number_sql("x"))
    assert evaluate_expression(spark, finite_expr, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    flags = evaluate_expression(spark, columns.is_finite("x"), values, "double")
    assert flags == [True, False, False, False, None]


def test_sql_string_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s \\ a "test"\n'
    assert evaluate_expression(
        spark, F.expr(columns.sql_string_literal(text)), [""]
    ) == [text]


def test_deterministic_samples_are_uniform_and_uncorrelated_across_salts(spark):
    sample_exprs = (columns.deterministic_uniform(7, salt, "id") for salt in ("a", "b"))
    a, b = np.array(spark.range(20_000).select(*sample_exprs).collect()).T
    assert 0 <= a.min() and a.max() < 1
    assert np.abs(np.sort(a) - np.linspace(0, 1, len(a))).max() < 0.015
    assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_run_timestamps_round_trip_and_invalid_values_parse_to_null(spark):
    run_time = datetime(2022, 7, 9, 2, 15)
    timestamps = [
        dates.format_run_timestamp(run_time),
        "2022-02-30T02_15_00",
        "2022-07-09T02:15:00",
        "",
        None,
    ]
    assert evaluate_expression(spark, dates.parse_run_timestamp("x"), timestamps) == [
        run_time,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("run_date", "months", "start"),
    [
        (date(2022, 5, 12), 12, date(2021, 5, 12)),
        (date(2022, 3, 31), 1, date(2022, 2, 28)),
        (date(2024, 2, 29), 14, date(2022, 12, 29)),
    ],
)
def test_lookback_period_subtracts_calendar_months(run_date, months, start):
    assert dates.lookback_period(run_date, months) == dates.Period(start, run_date)


def test_invalid_dates_and_periods_are_rejected():
    with pytest.raises(ValueError):
        dates.as_date("2022/06/18")
    with pytest.raises(ValueError):
        dates.Period(date(2022, 1, 2), date(2022, 1, 1))


@pytest.mark.parametrize("k", [0, 1, 5, 17, 40])
def test_top_k_indices_match_stable_sort(k):
    scores = np.random.default_rng(0).integers(-5, 5, (30, 40)).astype(float)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert (matrices.top_k_indices(scores, k) == expected).all()
