"""Distribution distances: Hellinger for categorical features, earth mover's for numeric ones.

Both are aggregates over value counts, so all features and all checks share one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.comparison import Comparison
from modelyard.operators.ordered import OrderedGroups

DECIMALS = 6
HISTOGRAM_BINS = 100
# Outliers are trimmed at these percentiles of the distinct values pooled from both sides.
TRIM_PERCENTILES = (3, 97)


def _side_total_aggregates() -> list[Column]:
    return [
        F.expr(aggregate)
        for side in ("p", "q")
        for aggregate in (
            f"sum({side}) AS {side}_rows",
            f"sum(if(value IS NULL, 0, {side})) AS {side}_values",
            f"count(if({side} > 0, value, NULL)) AS {side}_distinct",
        )
    ]


def hellinger(overlap: Column, p_total: Column, q_total: Column) -> Column:
    """Compute the Hellinger distance from the sum of ``sqrt(p * q)`` over the category counts.

    The squared distance is 1 minus the Bhattacharyya coefficient, so neither per-category
    proportions nor a join with the totals is needed. Returns null if a side has no non-null values.
    """
    bhattacharyya = overlap / F.sqrt(p_total.cast("double") * q_total)
    distance = F.sqrt(F.greatest(1 - bhattacharyya, F.lit(0.0)))
    return F.when((p_total > 0) & (q_total > 0), F.round(distance, DECIMALS))


def count_overlap() -> Column:
    """Return the aggregate over value counts that computes ``overlap`` for ``hellinger``."""
    return F.expr("sum(if(value IS NULL, 0, sqrt(double(p) * q))) AS overlap")


def _with_hellinger(totals: DataFrame) -> DataFrame:
    distance = hellinger(F.col("overlap"), F.col("p_values"), F.col("q_values"))
    return totals.withColumn("hellinger", distance).drop("overlap")


def categorical_distances(comparison: Comparison) -> DataFrame:
    """Compute ``hellinger``, ``n_categories`` and each side's counts per check and feature."""
    grouped = comparison.text_counts().groupBy(*comparison.feature_keys)
    n_categories = F.count("value").alias("n_categories")
    return _with_hellinger(
        grouped.agg(*_side_total_aggregates(), count_overlap(), n_categories)
    )


def category_shares(comparison: Comparison) -> DataFrame:
    """Compute each category's counts, proportions and ``presence`` per check and feature."""
    keys = comparison.feature_keys
    counts = comparison.text_counts().filter("value IS NOT NULL")
    totals = counts.groupBy(*keys).agg(
        F.sum("p").alias("p_values"), F.sum("q").alias("q_values")
    )
    return counts.join(totals, keys, "left").selectExpr(
        *keys,
        "value AS category",
        "p AS p_count",
        "q AS q_count",
        "try_divide(p, p_values) AS p_share",
        "try_divide(q, q_values) AS q_share",
        "CASE WHEN q = 0 THEN 'new' WHEN p = 0 THEN 'gone' ELSE 'both' END AS presence",
    )


def rank_values(
    comparison: Comparison, counts: DataFrame | None = None
) -> OrderedGroups:
    """Rank numeric value counts by ascending value, adding ``position`` and ``n_distinct``."""
    values = OrderedGroups.of(
        comparison.number_counts() if counts is None else counts,
        comparison.feature_keys,
        [F.asc_nulls_last("value")],
        group_bound=comparison.extent.largest,
        n_groups=len(comparison.features),
    )
    is_not_null = F.col("value").isNotNull().cast("int")
    return values.accumulate("position", totals={"n_distinct": (F.sum, is_not_null)})


def _if_untrimmed_sql(expr: str, otherwise: str) -> str:
    """Build SQL that returns ``expr`` for ranked values in the trim bounds, else ``otherwise``."""
    low, high = (
        f"n_distinct * {percentile} DIV 100" for percentile in TRIM_PERCENTILES
    )
    in_bounds = f"value IS NOT NULL AND position > {low} AND position <= {high} + 1"
    return f"if({in_bounds}, {expr}, {otherwise})"


def _bounds() -> dict[str, tuple]:
    inlier_value = F.expr(_if_untrimmed_sql("value", "NULL"))
    return {"lo": (F.min, inlier_value), "hi": (F.max, inlier_value)}


def trim_bounds(comparison: Comparison) -> DataFrame:
    """Return the range (``lo``, ``hi``) after trimming outliers, per check and feature."""
    grouped = rank_values(comparison).rows.groupBy(*comparison.feature_keys)
    return grouped.agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in _bounds().items())
    )


def numeric_distances(comparison: Comparison) -> DataFrame:
    """Compute ``earth_mover``, ``lo``, ``hi``, ``hellinger`` and side counts per check and feature.

    ``earth_mover`` is the exact area between the two CDFs within the trimmed range, scaled to
    [0, 1]. It is 1 if the untrimmed ranges are disjoint, and null if a side has no values.
    Summation by parts avoids a lookahead to the next value: each value contributes its normalized
    position in the range times the decrease in the gap between the CDFs at that value.
    """
    p = _if_untrimmed_sql("p", "0")
    q = _if_untrimmed_sql("q", "0")
    # On a cold start there is no distance to compute, so presence counts are enough.
    counts = None if comparison.extent.two_sided else comparison.presence_counts()
    values = rank_values(comparison, counts).accumulate(
        running={"p_so_far": F.expr(p), "q_so_far": F.expr(q)},
        totals={
            "p_kept": (F.sum, F.expr(p)),
            "q_kept": (F.sum, F.expr(q)),
            **_bounds(),
        },
    )
    gap_before = f"abs((p_so_far - {p}) / p_kept - (q_so_far - {q}) / q_kept)"
    gap_after = "abs(p_so_far / p_kept - q_so_far / q_kept)"
    area_term = _if_untrimmed_sql(
        f"(value - lo) / (hi - lo) * ({gap_before} - {gap_after})", "0"
    )
    totals = values.rows.groupBy(*comparison.feature_keys).agg(
        *_side_total_aggregates(),
        count_overlap(),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.expr(
            f"sum(if(p_kept > 0 AND q_kept > 0 AND hi > lo, {area_term}, NULL)) AS area"
        ),
        F.expr(
            "min(if(p > 0, value, NULL)) > max(if(q > 0, value, NULL)) OR "
            "min(if(q > 0, value, NULL)) > max(if(p > 0, value, NULL)) AS disjoint"
        ),
    )
    is_comparable = F.col("disjoint").isNotNull()
    distance = (
        F.when(F.col("disjoint"), 1.0)
        .when(F.col("lo") == F.col("hi"), 0.0)
        .otherwise(F.round(F.abs("area"), DECIMALS))
    )
    metrics = {"earth_mover": distance, "lo": F.col("lo"), "hi": F.col("hi")}
    masked_metrics = {
        name: F.when(is_comparable, value) for name, value in metrics.items()
    }
    return _with_hellinger(totals).withColumns(masked_metrics).drop("area", "disjoint")


def histogram_bin(value: Column, lo: Column, hi: Column) -> Column:
    """Return a value's 1-based equal-width bin, or the underflow or overflow bin for outliers."""
    index = F.least(
        F.floor((value - lo) * HISTOGRAM_BINS / (hi - lo)), F.lit(HISTOGRAM_BINS - 1)
    )
    outlier_bin = F.when(value < lo, 0).when(value > hi, HISTOGRAM_BINS + 1)
    return outlier_bin.when(lo == hi, 1).otherwise(index + 1).cast("int")


def histograms(comparison: Comparison) -> DataFrame:
    """Compute both sides' equal-width histograms over the trimmed range, per check and feature."""
    value = F.col("value")
    lo = F.col("lo")
    hi = F.col("hi")
    return (
        rank_values(comparison)
        .accumulate(totals=_bounds())
        .rows.filter(value.between(lo, hi))
        .groupBy(
            *comparison.feature_keys,
            histogram_bin(value, lo, hi).alias("bin"),
            "lo",
            "hi",
        )
        .agg(F.sum("p").alias("p_count"), F.sum("q").alias("q_count"))
    )
