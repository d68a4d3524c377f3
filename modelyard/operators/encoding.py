"""Integer encoding of categories and IDs using append-only codes and dense vocabularies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import category_text
from modelyard.operators.ordered import OrderedGroups
from modelyard.operators.skew import fits_broadcast, skew_aware_left_join
from modelyard.runtime import materialize, union_all

MAPPING_SCHEMA = "feature string, category string, code int"
MAPPING_KEY = ["feature", "category"]
UNKNOWN_INDEX = 0


def _with_position(df: DataFrame, group_col: str, *order_cols: str) -> DataFrame:
    """Add ``position``, a 1-based row number per group, to materialized, distinct rows."""
    return (
        OrderedGroups.of(df, [group_col], order_cols, df.count())
        .accumulate("position")
        .rows
    )


def distinct_categories(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct (``feature``, ``category``) pairs for each combination of ``keys``."""
    category_cols = [category_text(name).alias(name) for name in features]
    return rows.unpivot(list(keys), category_cols, *MAPPING_KEY).distinct()


def extend_mapping(
    mapping: DataFrame, rows: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Append codes for unseen categories, or return ``mapping`` itself if there are none.

    New codes continue from the feature's maximum and are assigned in code point order, so they
    are independent of row order and partitioning, and models trained on existing codes stay valid.
    """
    unseen_df = materialize(
        distinct_categories(rows, features).join(mapping, MAPPING_KEY, "left_anti")
    )
    if unseen_df.isEmpty():
        return mapping
    max_codes_df = mapping.groupBy("feature").agg(F.max("code").alias("highest"))
    return mapping.unionByName(
        _with_position(unseen_df, *MAPPING_KEY)
        .join(max_codes_df, "feature", "left")
        .selectExpr(*MAPPING_KEY, "int(coalesce(highest, -1) + position) AS code")
    )


def backfill_category_codes(daily_df: DataFrame) -> DataFrame:
    """Build the mapping that daily runs would produce from each ``dt``'s categories.

    Includes ``first_dt``, the date each category was first seen.
    """
    # Cast to date: min() on a string would force a sort aggregate instead of a hash aggregate.
    first_seen_df = daily_df.groupBy(*MAPPING_KEY).agg(
        F.expr("string(min(date(dt))) AS first_dt")
    )
    ranked_df = _with_position(
        materialize(first_seen_df), "feature", "first_dt", "category"
    )
    return ranked_df.selectExpr(*MAPPING_KEY, "int(position - 1) AS code", "first_dt")


def encode(rows: DataFrame, mapping: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace feature values with their codes. Unmapped values become null."""
    can_broadcast = fits_broadcast(mapping)
    columns = rows.columns
    for name in features:
        codes_df = mapping.filter(F.col("feature") == name).select("category", "code")
        keyed_df = rows.withColumn(name, category_text(name))
        joined_df = skew_aware_left_join(
            keyed_df, codes_df.toDF(name, "_code"), name, known_to_fit=can_broadcast
        )
        rows = joined_df.drop(name).withColumnRenamed("_code", name)
    return rows.select(*columns)


def build_vocabularies(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Assign 1-based indices to the distinct non-null values of each named column.

    The result has ``vocabulary`` (the column name), ``id`` and ``index``.
    """
    id_dfs = (
        df.select(F.lit(name).alias("vocabulary"), F.col(name).alias("id"))
        for name, df in dfs_by_column.items()
    )
    distinct_df = materialize(union_all(id_dfs).dropna().distinct())
    return _with_position(distinct_df, "vocabulary", "id").withColumnRenamed(
        "position", "index"
    )


def get_vocabulary(vocab_df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    """Return one vocabulary as a lookup table from ``id_col`` to ``index_col``."""
    entries_df = vocab_df.filter(F.col("vocabulary") == id_col)
    return entries_df.select(F.col("id").alias(id_col), F.col("index").alias(index_col))


def with_index(
    rows: DataFrame, vocab_df: DataFrame, id_col: str, index_col: str
) -> DataFrame:
    """Add each row's vocabulary index, using ``UNKNOWN_INDEX`` for null or unknown IDs."""
    joined_df = skew_aware_left_join(
        rows, get_vocabulary(vocab_df, id_col, index_col), id_col
    )
    return joined_df.fillna({index_col: UNKNOWN_INDEX})
