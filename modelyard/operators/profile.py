"""Classify features as categorical or numerical based on their cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import quoted, sql_string_literal
from modelyard.operators.comparison import Comparison
from modelyard.operators.distances import categorical_distances
from modelyard.runtime import create_literal_df, get_shuffle_partition_count

CATEGORICAL = "categorical"
NUMERICAL = "numerical"

# A theta sketch keeps the 2^14 smallest hashes: exact below that, else about 0.8% standard error.
SKETCH_LOG_SIZE = 14


def preprocess_type(n_distinct: Column, threshold: int) -> Column:
    """Return the feature type used for encoding: categorical if ``n_distinct <= threshold``."""
    return F.when(n_distinct <= threshold, CATEGORICAL).otherwise(NUMERICAL)


def drift_type(is_string: Column, threshold: int) -> Column:
    """Return the feature type used to choose a drift metric.

    A feature is categorical if it is a string or its cardinality is below the threshold on either
    side of the comparison.
    """
    is_low_cardinality = F.least("p_distinct", "q_distinct") < threshold
    return F.when(is_string | is_low_cardinality, CATEGORICAL).otherwise(NUMERICAL)


def text_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` with string type."""
    dtypes = dict(rows.dtypes)
    return [name for name in columns if dtypes[name] == "string"]


def feature_types(comparison: Comparison, threshold: int) -> DataFrame:
    """Return the current data's exact distinct and null counts, plus both types, per feature."""
    is_string = F.col("feature").isin(
        text_columns(comparison.rows, comparison.features)
    )
    is_comparable = F.least("p_rows", "q_rows") > 0
    return categorical_distances(comparison).select(
        *comparison.feature_keys,
        F.col("p_distinct").alias("n_distinct"),
        (F.col("p_rows") - F.col("p_values")).alias("n_null"),
        preprocess_type(F.col("p_distinct"), threshold).alias("preprocess_type"),
        F.when(is_comparable, drift_type(is_string, threshold)).alias("drift_type"),
    )


def estimate_cardinality(
    rows: DataFrame, features: Sequence[str], threshold: int
) -> DataFrame:
    """Estimate each feature's cardinality and infer its type in a single scan.

    Only one sketch per task and column is shuffled. The sketches are exact well beyond any
    practical threshold, so estimation error does not affect the inferred type.
    """
    if threshold >= 2**SKETCH_LOG_SIZE:
        raise ValueError(
            f"a category threshold of {threshold} is beyond exact counting"
        )
    float_cols = {
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    }
    sketches = []
    for name in features:
        value_sql = (
            f"nanvl({quoted(name)}, NULL)" if name in float_cols else quoted(name)
        )
        hash_sql = f"if({value_sql} IS NULL, NULL, xxhash64({value_sql}))"
        sketch_sql = f"theta_sketch_agg({hash_sql}, {SKETCH_LOG_SIZE})"
        sketches.append(f"{sql_string_literal(name)}, count({value_sql}), {sketch_sql}")
    per_feature = F.expr(
        f"stack({len(features)}, {', '.join(sketches)}) AS (feature, n, sketch)"
    )
    n_distinct = F.expr(
        f"theta_sketch_estimate(theta_union_agg(sketch, {SKETCH_LOG_SIZE}))"
    )
    # Aggregate in two stages so that no single task receives the sketches of every input split.
    return (
        rows.withColumn(
            "_batch",
            F.spark_partition_id() % get_shuffle_partition_count(rows.sparkSession),
        )
        .groupBy("_batch")
        .agg(per_feature)
        .groupBy("feature")
        .agg(F.sum("n").alias("n_present"), n_distinct.alias("n_distinct"))
        .join(
            create_literal_df(rows.sparkSession, zip(features), "feature string"),
            "feature",
            "right",
        )
        .fillna(0)
        .withColumn("feature_type", preprocess_type(F.col("n_distinct"), threshold))
    )


def categorical_features(
    rows: DataFrame, features: Sequence[str], threshold: int
) -> list[str]:
    """Return the features to encode: all string columns and any low-cardinality columns."""
    profiles = estimate_cardinality(rows, features, threshold).collect()
    low_cardinality_cols = {
        row["feature"] for row in profiles if row["feature_type"] == CATEGORICAL
    }
    categorical_cols = low_cardinality_cols.union(text_columns(rows, features))
    return [name for name in features if name in categorical_cols]
