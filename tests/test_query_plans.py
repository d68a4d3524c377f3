"""Tests for predicate pushdown, column pruning and shuffle counts in query plans."""

import re

import pytest

from modelyard import runtime
from modelyard.queries import (
    classification,
    features,
    forecasting,
    monitoring,
    recommendation,
)


def get_query_plan(rows, capsys):
    rows.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "pushed", "unread"),
    [
        (monitoring.categorical_drift, "In(dt,", "hours_per_week"),
        (monitoring.numeric_drift, "In(dt,", "txn_id"),
        (features.class_distribution, "In(dt,", "occupation"),
        (
            forecasting.series_gap_fill,
            "GreaterThanOrEqual(snapshot_date,2021-05-12)",
            None,
        ),
        (monitoring.series_drift, "GreaterThanOrEqual(snapshot_date,2021-05-12)", None),
    ],
)
def test_single_pruned_scan_with_pushdown_and_no_python_udfs(
    spark, small_dir, capsys, query, pushed, unread
):
    plan = get_query_plan(query(spark, small_dir), capsys)
    (filters,) = re.findall(r"PushedFilters: .*", plan)
    (schema,) = re.findall(r"ReadSchema: .*", plan)
    assert pushed in filters
    assert unread is None or unread not in schema
    assert not [
        name for name in parse_operators(plan) if re.search("Python|Arrow|Pandas", name)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (monitoring.data_quality_check, 1),
        (classification.precision_recall, 1),
        (classification.auc_gini, 2),
        (monitoring.series_drift, 2),
        (forecasting.series_gap_fill, 2),
        (forecasting.series_linear_trend, 2),
        (forecasting.forecast_theta, 3),
    ],
)
def test_shuffle_counts(spark, small_dir, capsys, query, shuffles):
    assert (
        parse_operators(get_query_plan(query(spark, small_dir), capsys)).count(
            "Exchange"
        )
        == shuffles
    )


def test_hit_rates_scan_ratings_once(
    spark, small_dir, as_if_large, capsys, monkeypatch
):
    plans = []
    original_materialize = runtime.materialize

    def materialize_spy(rows):
        plans.append(get_query_plan(rows, capsys))
        return original_materialize(rows)

    monkeypatch.setattr(runtime, "materialize", materialize_spy)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 2_000_000)
    plans.append(
        get_query_plan(recommendation.retrieval_hit_rates(spark, small_dir), capsys)
    )
    assert "".join(plans).count("movie_ratings.parquet") == 1
    assert parse_operators(plans[-1]).count("Exchange") == 2


@pytest.mark.parametrize("query", [monitoring.numeric_drift, classification.auc_gini])
def test_running_sums_on_sorted_partitions_avoid_extra_shuffle(
    spark, small_dir, as_if_large, capsys, query
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runtime, "BROADCAST_BYTES", 2_000_000)
        patch.setattr(runtime, "TASK_ROWS", 2)
        operators = parse_operators(get_query_plan(query(spark, small_dir), capsys))
    assert operators.count("Exchange") == 1 and "Window" not in operators
