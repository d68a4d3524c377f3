"""Tests for skew-aware operators that distribute large groups and hot keys across partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.operators.ordered import OrderedGroups, largest_group_size
from modelyard.operators.skew import (
    skew_aware_left_join,
    measure_size_bytes,
    repeat_rows,
)
from modelyard.runtime import create_literal_df
from tests.helpers import collect_sorted_tuples


def get_max_partition_fraction(rows):
    sizes = [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def short_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("jvm_only", [False, True])
def test_accumulate_matches_pandas(spark, either_size, short_batches, jvm_only):
    rng = np.random.default_rng(0)
    keys = rng.choice(np.array(["hot"] * 7 + ["a", "b", None]), 900)
    weights = rng.integers(9, size=900)
    pdf = pd.DataFrame({"k": keys, "x": rng.permutation(900), "w": weights})
    df = spark.createDataFrame(pdf).repartition(5)
    max_group_size = largest_group_size(df, ["k"])
    result = (
        OrderedGroups.of(df, ["k"], [F.desc("x")], max_group_size, jvm_only=jvm_only)
        .accumulate("n", {"so_far": F.col("w")}, {"top": (F.max, F.col("x"))})
        .accumulate(totals={"all": (F.sum, F.col("n"))})
        .rows.toPandas()
    )
    expected = pdf.sort_values("x", ascending=False, ignore_index=True)
    groups = expected.groupby("k", dropna=False)
    group_size = groups["x"].transform("size")
    expected = expected.assign(
        n=groups.cumcount() + 1,
        so_far=groups["w"].cumsum(),
        top=groups["x"].transform("max"),
        all=group_size * (group_size + 1) // 2,
    )
    result = result.sort_values("x", ascending=False, ignore_index=True)
    pd.testing.assert_frame_equal(result, expected, check_like=True)


def test_single_group_is_distributed_across_partitions(spark, as_if_large):
    running_totals = OrderedGroups.of(spark.range(8_000), [], ["id"]).accumulate(
        running={"s": F.col("id")}
    )
    assert (
        get_max_partition_fraction(running_totals.rows.where("s = id * (id + 1) / 2"))
        < 0.5
    )
    assert running_totals.rows.where("s = id * (id + 1) / 2").count() == 8_000


def test_skew_aware_join_matches_left_join_and_distributes_hot_key(spark, either_size):
    key_expr = "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN string(id % 700) END AS k"
    skewed_df = spark.range(0, 8_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(500).selectExpr(
        "if(id = 0, 'hot', string(id)) AS k", "id AS code"
    )
    joined_df = skew_aware_left_join(skewed_df, lookup_df, "k")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "k", "left")
    )
    assert get_max_partition_fraction(joined_df) < 0.5


def test_measure_size_bytes_includes_nested_values(spark):
    nested_expr = (
        "array(struct(array_repeat(id, 1000), repeat('x', 2000)), NULL) AS `a.b`"
    )
    assert (
        100_000 < measure_size_bytes(spark.range(10).selectExpr(nested_expr)) < 105_000
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark, as_if_large):
    df = create_literal_df(
        spark, [("none", 0), ("few", 2), ("many", 4_001)], "k string, n int"
    )
    repeated_df = repeat_rows(df, ["k"], F.col("n"), "copy")
    expected = [("few", 0), ("few", 1)] + [("many", i) for i in range(4_001)]
    assert collect_sorted_tuples(repeated_df, "k", "copy") == expected
    assert get_max_partition_fraction(repeated_df) < 0.3
