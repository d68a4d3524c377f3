"""Resolve large near-duplicate clusters up front to avoid pairwise comparisons in the Jaccard join.

A dense cluster (``crowd``) is a blocking key (``home``) that spans several blocks. Its centroid is
the set of tokens found in a majority of its sets. A near-duplicate whose edits removed the cluster's
key has another centroid token as its blocking key, and is also assigned to the cluster.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import blocks
from modelyard.llm.components import connected_components
from modelyard.llm.frames import settle
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import create_literal_df


def resolve_dense_clusters(
    records: DataFrame, threshold: Fraction, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Re-key resolved groups and mark them ``settled``. Return the records and intra-group links.

    Links to records outside a group are left to the join.
    """
    hot_keys = blocks.count_blocks(records).filter("n_blocks > 2")
    if not hot_keys.count():
        return records, create_literal_df(records.sparkSession, [], blocks.LINK_SCHEMA)
    centroid_tokens = _majority_tokens(
        skew_aware_left_join(records, hot_keys, "home").filter("n_blocks IS NOT NULL")
    )
    cluster_by_token = centroid_tokens.groupBy("token").agg(
        F.max(F.struct("n_members", "crowd"))["crowd"]
    )
    assigned = skew_aware_left_join(
        records, cluster_by_token.toDF("home", "crowd"), "home"
    )
    if count_links:
        grouped, links = _group_by_centroid(assigned, centroid_tokens, threshold)
    else:
        grouped, links = _group_by_connectivity(assigned, threshold)
    updates = {
        "home": F.expr("if(group_id IS NULL, home, xxhash64(group_id))"),
        "settled": F.col("group_id").isNotNull(),
    }
    return grouped.withColumns(updates).select(*records.columns), links


def _majority_tokens(members: DataFrame) -> DataFrame:
    tokens = members.select(
        F.col("home").alias("crowd"), F.explode("tokens").alias("token")
    )
    counts = settle(tokens.groupBy("crowd", "token").count())
    sizes = counts.filter("token = crowd").selectExpr("crowd", "count AS n_members")
    return settle(
        skew_aware_left_join(counts, sizes, "crowd").filter("2 * count > n_members")
    )


def _group_by_centroid(
    records: DataFrame, centroid_tokens: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Group sets that are guaranteed to be pairwise similar, so their links only need counting.

    Two sets containing a and b of the centroid's c tokens share at least a + b - c tokens. This
    meets the required overlap if each set satisfies its half of the inequality.
    """
    centroids = centroid_tokens.groupBy("crowd").agg(
        F.collect_list("token").alias("centre")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    score = 2 * F.size(F.array_intersect("tokens", "centre")).cast("long") - F.size(
        "centre"
    )
    group_id = F.when(
        score * (numerator + denominator) >= 2 * numerator * F.col("size"),
        F.col("crowd"),
    )
    grouped = skew_aware_left_join(records, centroids, "crowd").withColumn(
        "group_id", group_id
    )
    grouped = settle(grouped.drop("centre"))

    members = grouped.filter("group_id IS NOT NULL")
    totals = members.groupBy("group_id").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    links = skew_aware_left_join(members, totals, "group_id").selectExpr(
        "node", "root", "n - copies AS partners"
    )
    return grouped, settle(links)


def _group_by_connectivity(
    records: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Group sets that can be connected with a linear number of comparisons.

    Additional links within a group would not change the connected components.
    """
    members = records.filter("crowd IS NOT NULL").withColumn("home", F.col("crowd"))
    links = blocks.find_tree_links(members, threshold)
    groups = connected_components(links.select("node", "root")).toDF("node", "group_id")
    return settle(skew_aware_left_join(records, groups, "node")), links
