"""Reproducible random splits, class counts and undersampling.

Rows with the same ID are assumed to be exact duplicates throughout this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import deterministic_uniform
from modelyard.operators.ordered import OrderedGroups
from modelyard.operators.skew import skew_aware_left_join, repeat_rows
from modelyard.runtime import materialize

TRAIN, VALIDATION = "train", "val"


def assign_split(
    rows: DataFrame, id_columns: Sequence[str], train_size: float, seed: int
) -> DataFrame:
    """Add a ``side`` column: training with probability ``train_size``, otherwise validation.

    The assignment is based on a hash of ``id_columns``, so duplicates always get the same split.
    """
    is_train = deterministic_uniform(seed, "split", *id_columns) < train_size
    return rows.withColumn("side", F.when(is_train, TRAIN).otherwise(VALIDATION))


def select_split(rows: DataFrame, split: str) -> DataFrame:
    """Filter to the given split and drop the ``side`` column."""
    return rows.filter(F.col("side") == split).drop("side")


def sample_for_tuning(
    rows: DataFrame, id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample at most ``size`` rows for tuning search parameters. Input IDs should be distinct.

    A pre-filter limits the rows emitted to about twice ``size``, regardless of the number of tasks.
    """
    random_value = deterministic_uniform(seed, "tuning", id_column)
    return (
        rows.filter(random_value * rows.count() < 2 * size)
        .orderBy(random_value)
        .limit(size)
    )


def class_distribution(
    rows: DataFrame, label: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, share, and rows to add or drop for balancing, per group and class."""
    grouped = rows.filter(F.col(label).isNotNull()).groupBy(*keys, label)
    class_counts = grouped.agg(F.count("*").alias("n_rows"))
    group_stats = class_counts.groupBy(*keys).agg(
        F.collect_list(F.struct(label, "n_rows")).alias("_classes"),
        F.sum("n_rows").alias("_all"),
        F.max("n_rows").alias("_most"),
        F.min("n_rows").alias("_fewest"),
    )
    return group_stats.select("*", F.inline("_classes")).select(
        *class_counts.columns,
        F.expr("n_rows / _all AS share"),
        F.expr("_most - n_rows AS rows_to_add"),
        F.expr("n_rows - _fewest AS rows_to_drop"),
    )


def undersample(
    rows: DataFrame, id_column: str, label: str, seed: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Undersample each class to the exact size of the smallest class in its group.

    Duplicates are sampled individually. Only the IDs are sorted; the other columns are joined back
    to the sampled rows afterwards. ``sample_no`` is the 1-based row number within each class.
    """
    strata = [*keys, label]
    class_counts = materialize(class_distribution(rows, label, keys))
    id_counts = rows.groupBy(*strata, id_column).agg(F.count("*").alias("_copies"))
    candidates = repeat_rows(id_counts, [id_column], F.col("_copies"), "_copy")
    candidates = candidates.withColumn(
        "_draw", deterministic_uniform(seed, "undersample", id_column, "_copy")
    )
    sort_keys = ["_draw", id_column, "_copy"]
    max_class_size = class_counts.agg(F.max("n_rows")).first()[0]
    ranked = (
        OrderedGroups.of(candidates, strata, sort_keys, max_class_size)
        .accumulate("sample_no")
        .rows
    )
    sampled = skew_aware_left_join(ranked, class_counts, *strata).filter(
        "sample_no <= n_rows - rows_to_drop"
    )
    sampled = materialize(sampled.select(id_column, "sample_no"))
    with_sample_no = skew_aware_left_join(
        rows, sampled.dropDuplicates([id_column]), id_column
    )
    distinct_rows = materialize(
        with_sample_no.filter("sample_no IS NOT NULL").drop("sample_no").distinct()
    )
    return skew_aware_left_join(sampled, distinct_rows, id_column).select(
        *rows.columns, "sample_no"
    )
