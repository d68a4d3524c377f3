"""Data quality checks that fail on a large row count change or any missing value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import (
    count_missing_values,
    is_missing_sql,
    ratio_or_zero,
    sql_string_literal,
)
from modelyard.operators.comparison import IS_CURRENT, Comparison


def quality_check(comparison: Comparison, max_row_gap: float) -> DataFrame:
    """Validate both sides' row and missing value counts, returning one row per check."""
    is_current = F.col(IS_CURRENT)
    n_missing = count_missing_values(comparison.rows, comparison.features)
    counts_df = comparison.rows.groupBy(*comparison.keys).agg(
        F.count_if(is_current).alias("p_rows"),
        F.count_if(~is_current).alias("q_rows"),
        F.sum(
            F.when(is_current, n_missing - len(comparison.absent)).otherwise(0)
        ).alias("p_missing"),
        F.sum(F.when(~is_current, n_missing).otherwise(0)).alias("q_missing"),
    )
    return apply_quality_rules(counts_df, max_row_gap)


def apply_quality_rules(counts_df: DataFrame, max_row_gap: float) -> DataFrame:
    """Add ``row_gap`` (percent of the larger row count), failure ``reasons`` and ``passed``."""
    min_rows = F.least("p_rows", "q_rows")
    max_rows = F.greatest("p_rows", "q_rows")
    reasons = F.array(
        F.when(F.col("row_gap") > max_row_gap, "row_count"),
        F.when(F.col("p_missing") > 0, "p_nulls"),
        F.when(F.col("q_missing") > 0, "q_nulls"),
    )
    return (
        counts_df.withColumn(
            "row_gap", ratio_or_zero(100 * (max_rows - min_rows), max_rows)
        )
        .withColumn("reasons", F.array_compact(reasons))
        .withColumn("passed", F.size("reasons") == 0)
    )


def missing_value_counts(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows, missing values and incomplete rows per group. Supports streaming DataFrames."""
    return (
        rows.select(*keys, count_missing_values(rows, columns).alias("missing"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("missing").alias("n_missing"),
            F.count_if(F.col("missing") > 0).alias("n_bad_rows"),
        )
        .withColumn("passed", F.col("n_missing") == 0)
    )


def missing_by_feature(comparison: Comparison) -> DataFrame:
    """Count each side's null or NaN values per check and feature.

    ``p_missing`` is null if the column is absent from the current data.
    """
    df = comparison.rows

    def build_counts_sql(name: str) -> str:
        is_missing = is_missing_sql(df, name)
        p_count = (
            "NULL"
            if name in comparison.absent
            else f"count_if({IS_CURRENT} AND {is_missing})"
        )
        q_count = f"count_if(NOT {IS_CURRENT} AND {is_missing})"
        return f"struct({sql_string_literal(name)}, bigint({p_count}) AS p_missing, {q_count} AS q_missing)"

    totals = F.expr(
        f"array({', '.join(map(build_counts_sql, comparison.features))})"
    ).alias("_totals")
    per_feature = F.inline("_totals").alias("feature", "p_missing", "q_missing")
    return (
        df.groupBy(*comparison.keys).agg(totals).select(*comparison.keys, per_feature)
    )
