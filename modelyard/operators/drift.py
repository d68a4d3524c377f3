"""Drift reports and retraining decisions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import sql_string_literal
from modelyard.operators import distances
from modelyard.operators.comparison import Comparison, compare, compare_days
from modelyard.operators.profile import CATEGORICAL, NUMERICAL, drift_type, text_columns
from modelyard.operators.quality import apply_quality_rules
from modelyard.runtime import create_literal_df, union_all

RETRAIN_RULES = {
    1: "the mean drifts of both feature types reach their limits",
    2: "numerical drift reaches its limit, and those features matter at least as much",
    3: "categorical drift reaches its limit, and those features matter at least as much",
    4: "an important feature reaches its drift limit",
}


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds and feature weights for drift detection.

    ``weights`` sets feature importance. Unlisted features get 0; if it is empty, all features
    get 1. ``max_row_gap`` is the allowed difference in row count, in percent.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    category_threshold: int = 5
    numerical_drift: float = 0.01
    numerical_importance: float = 0.4
    categorical_drift: float = 0.5
    categorical_importance: float = 0.5
    max_row_gap: float = 10.0

    def __post_init__(self) -> None:
        thresholds = {
            name: value for name, value in vars(self).items() if name != "weights"
        }
        for name, value in (*thresholds.items(), *self.weights.items()):
            if not 0 <= value < math.inf:
                raise ValueError(
                    f"{name} must be a finite number of at least 0, not {value}"
                )

    def importances(self, features: Sequence[str]) -> dict[str, float]:
        """Return the feature weights, L2-normalized if any weight exceeds 1."""
        if not self.weights:
            return dict.fromkeys(features, 1.0)
        weights = self.weights.values()
        norm = math.hypot(*weights) if max(weights) > 1 else 1.0
        return {name: self.weights.get(name, 0) / norm for name in features}


def _split_by_feature_type(comparison: Comparison) -> tuple[Comparison, Comparison]:
    """Split a comparison into one for string features and one for all other features."""
    string_cols = text_columns(comparison.rows, comparison.features)
    numeric_cols = [name for name in comparison.features if name not in string_cols]
    return replace(comparison, features=string_cols), replace(
        comparison, features=numeric_cols
    )


def _compute_feature_drift(comparison: Comparison, threshold: int) -> DataFrame:
    """Compute each feature's type and drift score.

    String features only need counts. Numeric features also need a sort, and their feature type
    is inferred from the results of that pass.
    """
    strings, numerics = _split_by_feature_type(comparison)
    distance_dfs = (
        [distances.categorical_distances(strings)] if strings.features else []
    )
    drift = F.col("hellinger")
    if numerics.features:
        distance_dfs.append(distances.numeric_distances(numerics))
        drift = F.when(
            F.col("feature_type") == NUMERICAL, F.col("earth_mover")
        ).otherwise(drift)
    is_string = F.col("feature").isin(strings.features)
    typed_df = union_all(distance_dfs).withColumn(
        "feature_type", drift_type(is_string, threshold)
    )
    return typed_df.withColumn("drift", drift)


def drift_report(comparison: Comparison, policy: DriftPolicy) -> DataFrame:
    """Return one row per check and feature with its type, drift, importance and quadrant.

    Quadrant 1 meets both thresholds, 2 only the drift threshold, 3 neither, and 4 only the
    importance threshold. Unscorable features have a ``reason`` and null drift and quadrant.
    """
    weights = policy.importances(comparison.features).items()
    map_args = ", ".join(
        f"{sql_string_literal(name)}, {weight!r}D" for name, weight in weights
    )
    is_numeric = F.col("feature_type") == NUMERICAL
    drift_threshold = F.when(is_numeric, policy.numerical_drift).otherwise(
        policy.categorical_drift
    )
    importance_threshold = F.when(is_numeric, policy.numerical_importance).otherwise(
        policy.categorical_importance
    )
    drifted = F.col("drift") >= drift_threshold
    important = F.col("importance") >= importance_threshold
    quadrant = (
        F.when(drifted & important, 1).when(drifted, 2).when(~drifted & ~important, 3)
    )
    reason = F.when(F.col("feature").isin(list(comparison.absent)), "missing_column")
    return (
        _compute_feature_drift(comparison, policy.category_threshold)
        .withColumn("importance", F.expr(f"map({map_args})[feature]"))
        .select(
            *comparison.feature_keys,
            "feature_type",
            "drift",
            "importance",
            quadrant.when(~drifted, 4).alias("quadrant"),
            reason.when(F.col("drift").isNull(), "no_values").alias("reason"),
            "p_rows",
            "q_rows",
            "p_values",
            "q_values",
        )
    )


def quadrant_lists(report_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect sorted feature names by check, feature type and quadrant."""
    return (
        report_df.filter("quadrant IS NOT NULL")
        .groupBy(*keys, "feature_type", "quadrant")
        .agg(F.sort_array(F.collect_list("feature")).alias("features"))
    )


def build_report_details(
    comparison: Comparison, report_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the detail tables that break down a drift report, keyed by table name."""
    strings, numerics = _split_by_feature_type(comparison)
    details = {"quadrant_lists": quadrant_lists(report_df, comparison.keys)}
    if strings.features:
        details["category_shares"] = distances.category_shares(strings)
    if numerics.features:
        details["histograms"] = distances.histograms(numerics)
    return details


def retrain_decision(
    report_df: DataFrame, keys: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    """Aggregate a drift report to one row per check with matched ``RETRAIN_RULES`` and ``retrain``.

    An empty current or baseline dataset is a cold start, which always triggers retraining. The
    row also includes data quality results, which are informational and do not affect the decision.
    """
    agg_exprs = []
    for prefix, feature_type in (("num", NUMERICAL), ("cat", CATEGORICAL)):
        clause = f"FILTER (WHERE feature_type = '{feature_type}' AND drift IS NOT NULL)"
        agg_exprs.append(F.expr(f"coalesce(avg(drift) {clause}, 0) AS {prefix}_drift"))
        agg_exprs.append(
            F.expr(f"coalesce(sum(importance) {clause}, 0) AS {prefix}_importance")
        )
    totals_df = report_df.groupBy(*keys).agg(
        *agg_exprs,
        F.expr("count_if(quadrant = 1) AS n_critical"),
        F.max("p_rows").alias("p_rows"),
        F.max("q_rows").alias("q_rows"),
        F.expr(
            "sum(if(reason <=> 'missing_column', 0, p_rows - p_values)) AS p_missing"
        ),
        F.expr("sum(q_rows - q_values) AS q_missing"),
    )
    has_num_drift = F.col("num_drift") >= policy.numerical_drift
    has_cat_drift = F.col("cat_drift") >= policy.categorical_drift
    conditions = (
        has_num_drift & has_cat_drift,
        has_num_drift & (F.col("num_importance") >= F.col("cat_importance")),
        has_cat_drift & (F.col("cat_importance") >= F.col("num_importance")),
        F.col("n_critical") > 0,
    )
    cold_start = F.least("p_rows", "q_rows") == 0
    rules = [
        F.when(~cold_start & cond, rule)
        for rule, cond in zip(RETRAIN_RULES, conditions)
    ]
    rules_df = totals_df.withColumn("rules", F.array_compact(F.array(*rules)))
    decision_cols = {
        "cold_start": cold_start,
        "retrain": cold_start | (F.size("rules") > 0),
    }
    return apply_quality_rules(rules_df.withColumns(decision_cols), policy.max_row_gap)


def backfill_retrain_decisions(
    rows: DataFrame, features: Sequence[str], days: Sequence[str], policy: DriftPolicy
) -> DataFrame:
    """Compare each day with the last day that triggered retraining, so gradual drift accumulates.

    Each decision determines the next baseline, so days are processed sequentially. Each
    iteration reads only that day and its baseline.
    """
    decisions = []
    baseline = None
    for day in days:
        report_df = drift_report(
            compare_days(rows, features, {day: (day, baseline)}), policy
        )
        decision = retrain_decision(report_df, ["dt"], policy).first()
        decisions.append((day, baseline, decision["num_drift"], decision["retrain"]))
        if decision["retrain"] and decision["p_rows"] > 0:
            baseline = day
    schema = "dt string, baseline_dt string, num_drift double, retrain boolean"
    return create_literal_df(rows.sparkSession, decisions, schema)


def check_drift_against_baselines(
    rows: DataFrame,
    features: Sequence[str],
    day: str,
    models_df: DataFrame,
    policy: DriftPolicy,
) -> DataFrame:
    """Compare one day with each model's ``baseline_dt``, adding ``num_drift`` and ``retrain``.

    Each distinct baseline is checked once. A baseline with no rows is treated as a cold start.
    """
    dates_df = rows.select(F.col("dt").alias("baseline_dt")).distinct()
    baselines = [
        row[0] for row in dates_df.join(models_df, "baseline_dt", "left_semi").collect()
    ]
    defaults = {"num_drift": 0.0, "retrain": True}
    if not baselines:
        return models_df.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
    checks = {baseline: (day, baseline) for baseline in baselines}
    report_df = drift_report(
        compare_days(rows, features, checks, key="baseline_dt"), policy
    )
    retrain_df = retrain_decision(report_df, ["baseline_dt"], policy).select(
        "baseline_dt", *defaults
    )
    return models_df.join(retrain_df, "baseline_dt", "left").fillna(defaults)


def combined_drift_gate(
    checks: Mapping[str, tuple[DataFrame, DataFrame]], threshold: float
) -> DataFrame:
    """Check several single-column ID sets for drift, setting ``retrain`` if any check fails.

    Returns one row with ``<check>_drift``, ``<check>_new`` and ``<check>_gone`` for each named
    pair of current and baseline IDs. If either side is empty, drift is null and the check fails.
    """
    distance_dfs = [
        distances.categorical_distances(compare(*df_pair)).withColumn(
            "check", F.lit(name)
        )
        for name, df_pair in checks.items()
    ]
    metrics = {
        "drift": F.col("hellinger"),
        "new": F.col("n_categories") - F.col("q_distinct"),
        "gone": F.col("n_categories") - F.col("p_distinct"),
    }
    return union_all(distance_dfs).agg(
        *(
            F.max(F.when(F.col("check") == name, value)).alias(f"{name}_{metric}")
            for name in checks
            for metric, value in metrics.items()
        ),
        (F.count_if(F.col("hellinger") < threshold) < len(checks)).alias("retrain"),
    )
