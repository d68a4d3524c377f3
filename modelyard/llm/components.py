"""Connected components by alternating large-star and small-star steps.

The method is that of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step
adds edges, a chain takes a logarithmic number of rounds, and a node with very many neighbours only
meets aggregates that combine before the shuffle and joins that are salted.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import settle
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import get_shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """From two columns of node ids, each linked ``node`` and the smallest one that it reaches.

    Edges may repeat and point either way. Those with a null or two equal ends are ignored.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    edges = edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while True:
        edges = _materialize_as_table(edges.distinct())
        ends = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        extremes = F.min("other").alias("least"), F.max("other").alias("most")
        nodes = ends.groupBy("node").agg(*extremes)
        nodes = settle(nodes.withColumn("component", F.least("node", "least")))
        # Only stars are left once every node with a smaller neighbour has no other.
        if nodes.filter("least < node AND most > least").count() == 0:
            return nodes.select("node", "component")
        large = skew_aware_left_join(
            edges, nodes.selectExpr("node AS low", "component"), "low"
        )
        large = settle(large.selectExpr("high", "component AS low"))
        centres = settle(large.groupBy("high").agg(F.min("low").alias("centre")))
        others = (
            skew_aware_left_join(large, centres, "high")
            .filter("low != centre")
            .select("low", "centre")
        )
        edges = centres.union(others).toDF("high", "low")


def _materialize_as_table(rows: DataFrame) -> DataFrame:
    """A table, not a checkpoint: that would keep the size estimate, which every join squares."""
    path = f"{get_shared_dir(rows.sparkSession)}/edges-{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
