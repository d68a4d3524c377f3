"""Test drift distances, reports and retrain decisions, and check estimates against exact values."""

import math
from datetime import datetime

import pytest

from modelyard.operators import distances, drift, profile, summaries
from modelyard.operators.comparison import compare, compare_days, days_alone
from modelyard.operators.drift import DriftPolicy
from modelyard.operators.quality import quality_check
from modelyard.plans.projects import FRAUD
from modelyard.queries import monitoring
from modelyard.runtime import create_literal_df
from modelyard.sources.tables import read_table
from tests.helpers import read_pandas, collect_sorted_tuples


def numbers(spark, cases, side):
    rows = [(name, x) for name, case in cases.items() for x in case[side]]
    return create_literal_df(spark, rows, "name string, x double")


def test_earth_mover_distance_matches_hand_computed_values(spark, either_size):
    cases = {
        "equal": ([1, 2, 2, 3], [3, 2, 1, 2], 0.0),
        "shifted": ([0, 1, 2], [1, 2, 3], 0.333333),
        "touching": ([0, 1], [1, 2], 0.5),
        "disjoint": ([0, 1], [2, 3], 1.0),
        "constant": ([5, 5], [5], 0.0),
        "signed zero": ([-0.0], [0.0], 0.0),
        "no values": ([None, math.nan, math.inf], [1, 2], None),
        "outlier": ([*range(99), 1e12], range(100), 0.0),
        "trimmed away": ([-1, 1000], range(100), None),
    }
    for sides in ((0, 1), (1, 0)):
        comparison = compare(*(numbers(spark, cases, side) for side in sides), ["name"])
        actual = dict(
            collect_sorted_tuples(
                distances.numeric_distances(comparison), "name", "earth_mover"
            )
        )
        assert actual == {name: case[2] for name, case in cases.items()}


def test_hellinger_distance_matches_hand_computed_values(spark):
    cases = {
        "proportional": ([1, 2, 2], [1, 1, 1, 2, 2, 2, 2, 2, 2], 0.0),
        "one missing": ([1, 2], [1, None], round(math.sqrt(1 - math.sqrt(0.5)), 6)),
        "nothing shared": ([1], [2], 1.0),
        "empty side": ([1], [], None),
    }
    comparison = compare(numbers(spark, cases, 0), numbers(spark, cases, 1), ["name"])
    actual = dict(
        collect_sorted_tuples(
            distances.categorical_distances(comparison), "name", "hellinger"
        )
    )
    assert actual == {name: case[2] for name, case in cases.items()}


def make_mixed_type_df(spark, numeric_shift, category):
    return spark.range(20).selectExpr(
        f"id + {numeric_shift} AS x", f"'{category}' AS c"
    )


@pytest.mark.parametrize(
    ("shift", "text", "weights", "quadrants", "rules"),
    [
        (0, "a", {"x": 0.9, "c": 0.1}, {"x": 4, "c": 3}, []),
        (99, "a", {"x": 0.3, "c": 0.1}, {"x": 2, "c": 3}, [2]),
        (99, "a", {"x": 0.1, "c": 0.3}, {"x": 2, "c": 3}, []),
        (0, "b", {"c": 0.3}, {"x": 3, "c": 2}, [3]),
        (99, "a", {"x": 0.4, "c": 0.9}, {"x": 1, "c": 4}, [4]),
        (99, "b", {}, {"x": 1, "c": 1}, [1, 2, 3, 4]),
    ],
)
def test_quadrants_and_retrain_rules(spark, shift, text, weights, quadrants, rules):
    policy = DriftPolicy(weights)
    report_df = drift.drift_report(
        compare(
            make_mixed_type_df(spark, shift, text), make_mixed_type_df(spark, 0, "a")
        ),
        policy,
    )
    assert dict(collect_sorted_tuples(report_df, "feature", "quadrant")) == quadrants
    decision = drift.retrain_decision(report_df, [], policy).first()
    assert (decision["rules"], decision["retrain"]) == (rules, bool(rules))


def test_empty_baseline_triggers_cold_start(spark):
    df = make_mixed_type_df(spark, 0, "a")
    for current_df in (df, df.limit(0)):
        report_df = drift.drift_report(compare(current_df, df.limit(0)), DriftPolicy())
        decision = drift.retrain_decision(report_df, [], DriftPolicy()).first()
        assert (decision["cold_start"], decision["retrain"], decision["rules"]) == (
            True,
            True,
            [],
        )


def test_unscorable_columns_report_a_reason_and_timestamps_are_numeric(spark):
    rows = [(datetime(2022, 1, day), None, "a") for day in range(1, 9)]
    baseline_df = create_literal_df(
        spark, rows, "seen timestamp_ntz, blank double, old string"
    )
    comparison = compare(baseline_df.drop("old"), baseline_df)
    report_df = drift.drift_report(comparison, DriftPolicy())
    assert collect_sorted_tuples(report_df, "feature", "drift", "reason") == [
        ("blank", None, "no_values"),
        ("old", None, "missing_column"),
        ("seen", 0.0, None),
    ]
    assert collect_sorted_tuples(drift.quadrant_lists(report_df, [])) == [
        ("numerical", 4, ["seen"])
    ]
    quality_cols = ("p_missing", "q_missing", "reasons")
    expected = [(8, 8, ["p_nulls", "q_nulls"])]
    assert (
        collect_sorted_tuples(quality_check(comparison, 10), *quality_cols) == expected
    )
    assert (
        collect_sorted_tuples(
            drift.retrain_decision(report_df, [], DriftPolicy()), *quality_cols
        )
        == expected
    )


def test_weights_are_normalized_only_if_any_exceeds_one():
    assert DriftPolicy({"a": 3, "gone": 4}).importances(["a", "b"]) == {
        "a": 0.6,
        "b": 0.0,
    }
    assert DriftPolicy({"a": 1, "b": 0.5}).importances(["a", "b"]) == {
        "a": 1.0,
        "b": 0.5,
    }
    assert DriftPolicy().importances(["a"]) == {"a": 1.0}
    with pytest.raises(ValueError):
        DriftPolicy({"a": -1})


def test_checks_with_overlapping_days_are_counted_independently(spark):
    rows = [(f"day{n % 12}", None if n % 11 == 0 else float(n % 7)) for n in range(300)]
    checks = {f"check{n}": (f"day{n}", f"day{n - 1}") for n in range(15)}
    checks |= {"itself": ("day3", "day3"), "alone": ("day3", None)}
    comparison = compare_days(
        create_literal_df(spark, rows, "dt string, x double"), ["x"], checks
    )
    expected = {
        (check, "x", value, rows.count((current, value)), rows.count((baseline, value)))
        for check, (current, baseline) in checks.items()
        for value in {None, *(x for day, x in rows if day in (current, baseline))}
    }
    counts = collect_sorted_tuples(comparison.number_counts())
    assert len(counts) == len(expected) and set(counts) == expected


def assert_estimates_match_exact(estimates_df, rows, features):
    day_pairs = collect_sorted_tuples(estimates_df.select("dt", "base_dt").distinct())
    checks = {
        day + baseline_day: (day, baseline_day) for day, baseline_day in day_pairs
    }
    exact_rows = distances.numeric_distances(
        compare_days(rows, features, checks)
    ).collect()
    expected_by_key = {(row["dt"], row["feature"]): row for row in exact_rows}
    for row in estimates_df.collect():
        expected = expected_by_key.pop((row["dt"] + row["base_dt"], row["feature"]))
        assert (row["n_values"], row["n_base_values"]) == (
            expected["p_values"],
            expected["q_values"],
        )
        if expected["earth_mover"] in (None, 1.0):
            assert row["drift"] == expected["earth_mover"]
        else:
            assert (
                abs(row["drift"] - expected["earth_mover"])
                <= 0.002 + 0.1 * expected["earth_mover"]
            )
    assert not expected_by_key


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_payment_drift_is_within_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    estimates_df = monitoring.numeric_drift_approx(spark, folder)
    assert estimates_df.count() == 15 * 28
    assert_estimates_match_exact(
        estimates_df, read_table(spark, folder, "card_transactions"), FRAUD.features
    )


def test_summaries_stay_bounded_and_accurate_on_large_inputs(spark):
    df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "string(id % 2) AS dt",
        "randn(1) + id % 2 / 10 AS smooth",
        "round(exp(2 * randn(2) + id % 2), 2) AS long_tail",
        "if(rand(3) < 0.9, 0, rand(4) * (1 + id % 2)) AS mostly_zero",
        "floor(rand(5) * 30000) + id % 2 * 9000 AS overlapping",
    )
    features = df.columns[1:]
    summary_df = summaries.summarize(days_alone(df, features, ["0", "1"])).cache()
    max_sizes = summary_df.selectExpr("max(size(knots))", "max(size(sampled))").first()
    assert (
        max_sizes[0] <= 3 * summaries.RESOLUTION
        and max_sizes[1] <= 4 * summaries.RESOLUTION
    )
    assert_estimates_match_exact(
        summaries.estimate_drift(summary_df, [("1", "0")]), df, features
    )
    summary_df.unpersist()


def test_payment_feature_cardinality_matches_pandas(spark, awkward_dir):
    payments = read_pandas(awkward_dir, "card_transactions")
    profile_rows = monitoring.feature_cardinality_approx(spark, awkward_dir).collect()
    assert len(profile_rows) == 29
    for feature, n_present, n_distinct, feature_type in profile_rows:
        assert (n_present, n_distinct) == (
            payments[feature].count(),
            payments[feature].nunique(),
        )
        assert feature_type == ("categorical" if n_distinct <= 5 else "numerical")


def test_cardinality_estimates_are_independent_of_partitioning_and_duplicates(spark):
    df = spark.range(300_000).selectExpr(
        "id / 7 AS many", "id % 20000 AS some", "id % 5 AS few"
    )
    variants = (df.coalesce(1), df.union(df).repartition(7))
    first, second = (
        collect_sorted_tuples(
            profile.estimate_cardinality(variant_df, df.columns, 5),
            "feature",
            "n_distinct",
        )
        for variant_df in variants
    )
    assert first == second
    assert dict(first) == pytest.approx(
        {"many": 300_000, "some": 20_000, "few": 5}, rel=0.05
    )
