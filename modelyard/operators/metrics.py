"""Binary classification metrics and champion/challenger model selection.

The functions take DataFrames with ``label``, ``score`` and the ``keys`` that identify a model. A
row is valid if its label is 0 or 1 and its score is finite.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite, ratio_or_zero
from modelyard.operators.ordered import OrderedGroups, largest_group_size
from modelyard.runtime import materialize

CHALLENGER, CHAMPION = ROLES = ("challenger", "champion")
METRICS = ("precision", "recall", "auc", "gini")
# Scores at or above this threshold predict class 1.
SCORE_THRESHOLD = 0.9

CURVE_STEPS = 100
# Histogram resolution for the approximate AUC. Scores are binned by log-odds, clipped to +-20.
BINS_PER_LOGIT = 64
_MAX_LOGIT = 20


def unpivot_scores_by_role(
    rows: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Unpivot ``challenger_score`` and ``champion_score`` to ``role``, ``label``, ``score`` rows."""
    score_cols = [F.col(f"{role}_score").alias(role) for role in ROLES]
    return rows.unpivot(
        [*keys, F.col(label).alias("label")], score_cols, "role", "score"
    )


def _usable(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's score with ``positives`` and ``negatives`` indicator columns.

    Invalid rows are kept with a null score and zero indicators so their group is not dropped.
    """
    is_valid = F.coalesce(F.col("label").isin(0, 1) & is_finite("score"), F.lit(False))
    return scored_df.select(
        *keys,
        F.when(is_valid, F.col("score")).alias("score"),
        (is_valid & (F.col("label") == 1)).cast("long").alias("positives"),
        (is_valid & (F.col("label") == 0)).cast("long").alias("negatives"),
    )


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives")]


def _sweep_thresholds(
    counts_df: DataFrame, keys: Sequence[str], group_bound: int
) -> DataFrame:
    """Add cumulative ``tp`` and ``fp`` in descending score order, plus the class totals."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    return (
        OrderedGroups.of(counts_df, keys, [F.desc_nulls_last("score")], group_bound)
        .accumulate(
            running={"tp": positives, "fp": negatives},
            totals={"n_positive": (F.sum, positives), "n_negative": (F.sum, negatives)},
        )
        .rows
    )


def _sweep_exact_thresholds(
    scored_df: DataFrame, keys: Sequence[str], group_bound: int | None
) -> DataFrame:
    counts_df = _usable(scored_df, keys).groupBy(*keys, "score").agg(*_class_sums())
    return _sweep_thresholds(
        counts_df, keys, group_bound or largest_group_size(scored_df, keys)
    )


def _normalize_pair_count(pairs_sql: str) -> Column:
    """Divide ``sum(negatives * pairs_sql)`` by twice the number of positive-negative pairs.

    The sum uses decimals because pair counts can overflow 64 bits.
    """
    total_sql = f"double(sum(CAST(negatives AS decimal(18)) * ({pairs_sql})))"
    return F.expr(f"try_divide({total_sql}, 2D * sum(positives) * sum(negatives))")


def _auc() -> Column:
    """Return the AUC: the fraction of pairs where the positive scores higher, ties counting half."""
    return _normalize_pair_count("2 * tp - positives").alias("auc")


def _confusion_counts(threshold: float) -> list[Column]:
    predicted_positive = F.col("score") >= threshold
    cells = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
        "tn": (~predicted_positive, "negatives"),
    }
    return [
        F.sum(F.when(cond, F.col(col)).otherwise(0)).alias(name)
        for name, (cond, col) in cells.items()
    ]


def _with_precision_recall(confusion_df: DataFrame) -> DataFrame:
    tp = F.col("tp")
    precision = ratio_or_zero(tp, tp + F.col("fp"))
    recall = ratio_or_zero(tp, tp + F.col("fn"))
    return confusion_df.withColumns({"precision": precision, "recall": recall})


def precision_recall(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion counts, ``precision`` and ``recall`` without sorting."""
    return _with_precision_recall(
        _usable(scored_df, keys).groupBy(*keys).agg(*_confusion_counts(threshold))
    )


def roc_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``threshold``, ``tp``, ``fp``, ``tpr`` and ``fpr`` per model and distinct score."""
    return (
        _sweep_exact_thresholds(scored_df, keys, None)
        .filter("score IS NOT NULL")
        .select(
            *keys,
            F.col("score").alias("threshold"),
            "tp",
            "fp",
            F.try_divide("tp", "n_positive").alias("tpr"),
            F.try_divide("fp", "n_negative").alias("fpr"),
        )
    )


def evaluate(
    scored_df: DataFrame,
    keys: Sequence[str],
    threshold: float = SCORE_THRESHOLD,
    group_bound: int | None = None,
) -> DataFrame:
    """Compute each model's class totals, confusion counts and exact ``METRICS``.

    Pass ``group_bound``, a known upper bound on the rows per model, to avoid counting them.
    """
    totals_df = (
        _sweep_exact_thresholds(scored_df, keys, group_bound)
        .groupBy(*keys)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            _auc(),
            *_confusion_counts(threshold),
        )
    )
    return _with_precision_recall(totals_df).withColumn("gini", 2 * F.col("auc") - 1)


def approx_roc_curve(
    scored_df: DataFrame, keys: Sequence[str], auc_error: float = 0.005
) -> DataFrame:
    """Return exact ROC points at thresholds 0, 0.01, ... 1 and an ``auc`` within ``auc_error``.

    Only a bounded-size histogram per model is shuffled. Pairs in the same bin count as ties, which
    bounds the error. Models whose bound exceeds ``auc_error`` fall back to exact evaluation.
    Models missing either class are excluded.
    """
    nearest_step = f"int(floor(least(greatest(score, -1D), 2D) * {CURVE_STEPS} + 0.5))"
    step = f"least(greatest({nearest_step} - int(score < {nearest_step} / {CURVE_STEPS}), -1), {CURVE_STEPS})"
    logit = "CASE WHEN score <= 0 THEN -99 WHEN score >= 1 THEN 99 ELSE ln(score / (1 - score)) END"
    logit_bin = f"floor(least(greatest({logit}, -{_MAX_LOGIT}), {_MAX_LOGIT}) * {BINS_PER_LOGIT})"
    histogram_df = (
        _usable(scored_df, keys)
        .filter("score IS NOT NULL")
        .groupBy(*keys, F.expr(step).alias("step"), F.expr(logit_bin).alias("fine"))
        .agg(
            *_class_sums(),
            F.min("score").alias("score"),
            F.max("score").alias("top_score"),
        )
    )
    bins_df = _sweep_thresholds(
        histogram_df, keys, 2 * (_MAX_LOGIT * BINS_PER_LOGIT + CURVE_STEPS)
    )
    models_df = materialize(
        bins_df.groupBy(*keys, "n_positive", "n_negative")
        .agg(
            _auc(),
            _normalize_pair_count("if(score < top_score, positives, 0)").alias("error"),
            F.collect_list(F.struct("tp", "fp", "step")).alias("bins"),
        )
        .filter("auc IS NOT NULL")
    )
    high_error_df = models_df.filter(F.col("error") > auc_error).select(*keys)
    if not high_error_df.isEmpty():
        exact_df = evaluate(
            scored_df.join(high_error_df, list(keys), "left_semi"), keys
        )
        models_df = models_df.join(
            exact_df.select(*keys, F.col("auc").alias("exact")), list(keys), "left"
        )
        models_df = models_df.withColumn("auc", F.coalesce("exact", "auc"))
    return (
        models_df.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(CURVE_STEPS)))
        )
        .withColumn("reached", F.expr("array_max(filter(bins, b -> b.step >= point))"))
        .select(
            *keys,
            "point",
            (F.col("point") / CURVE_STEPS).alias("threshold"),
            F.expr("coalesce(reached.tp, 0) / n_positive AS tpr"),
            F.expr("coalesce(reached.fp, 0) / n_negative AS fpr"),
            "auc",
        )
    )


def select_winner(conditions: Sequence[Column]) -> Column:
    """Select the challenger if all conditions are true, or the champion if any is false or null."""
    return (
        F.when(reduce(and_, conditions), CHALLENGER)
        .otherwise(CHAMPION)
        .alias("best_model")
    )


def evaluate_challenger(
    rows: DataFrame, keys: Sequence[str], label: str, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return both models' ``METRICS``, ``cold_start`` and ``best_model`` for each group.

    The challenger must be strictly better on every metric to win. A champion with no valid scores
    is treated as a cold start, with all metrics set to 0.
    """
    metrics_df = evaluate(
        unpivot_scores_by_role(rows, keys, label), [*keys, "role"], threshold
    )
    is_cold_start = f"role = '{CHAMPION}' AND n_positive + n_negative = 0"
    pivoted_df = metrics_df.groupBy(*keys).agg(
        *(
            F.expr(
                f"max(if(role = '{role}', if({is_cold_start}, 0, {m}), NULL)) AS {role}_{m}"
            )
            for role in ROLES
            for m in METRICS
        ),
        F.expr(f"bool_or({is_cold_start}) AS cold_start"),
    )
    win_conditions = [
        F.col(f"{CHALLENGER}_{m}") > F.col(f"{CHAMPION}_{m}") for m in METRICS
    ]
    return pivoted_df.select("*", select_winner(win_conditions))
