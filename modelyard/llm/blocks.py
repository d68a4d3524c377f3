"""Prefix-filtered similarity join that compares blocks of sets to avoid one row per set pair.

A record is a set with its ``node`` (smallest document id), ``copies``, ``size``, ``tokens`` (rarest
first) and prefix length ``n_prefix``. Records with the same blocking key (``home``, one of their
prefix tokens) are packed into blocks of bounded size. Each pair of blocks that shares a prefix
token becomes one row to verify. Each set belongs to one block, so no set pair is verified twice.

Links are returned as rows of a ``node``, a ``root`` reachable from it, and ``partners``, the number
of documents it links to within that block pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import unpack_lists
from modelyard.llm.frames import let, settle
from modelyard.llm.overlaps import (
    SortedSets,
    filter_similar_pairs,
    propagate_min_labels,
)
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import repartition_for_parallelism

# A block holds about this many sets or this many shingles, whichever is reached first.
BLOCK_SETS = 256
SHINGLES_PER_BLOCK = 256 * 1024
LINK_SCHEMA = "node long, root long, partners long"

_HASH_BITS = 57


def ranked_token(shingle: Column, frequency: Column) -> Column:
    """Build a shingle's sort key: log2 frequency in the high bits, hash in the low bits."""
    frequency_bits = F.shiftleft(F.ceil(F.log2(frequency)), _HASH_BITS)
    return frequency_bits + F.shiftrightunsigned(shingle, 64 - _HASH_BITS)


def with_blocking_keys(records: DataFrame) -> DataFrame:
    """Add the blocking key ``home``: the first token in the prefix's highest frequency bucket.

    Near-duplicates usually share this token. For a ``settled`` record, ``home`` instead identifies
    a group whose internal pairs need no verification.
    """

    def first_token_in_bucket(bucket: Column) -> Column:
        return F.filter(
            "tokens", lambda token: F.shiftright(token, _HASH_BITS) == bucket
        )[0]

    max_bucket = F.shiftright(F.get("tokens", F.col("n_prefix") - 1), _HASH_BITS)
    return records.withColumns(
        {"home": let(max_bucket, first_token_in_bucket), "settled": F.lit(False)}
    )


def count_blocks(records: DataFrame) -> DataFrame:
    """Return the number of blocks, ``n_blocks``, needed for each blocking key."""
    load = F.greatest(F.size("tokens") / SHINGLES_PER_BLOCK, F.lit(1 / BLOCK_SETS))
    return settle(records.groupBy("home").agg(F.ceil(F.sum(load)).alias("n_blocks")))


def find_links(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all links except those within a ``settled`` group."""
    homed = skew_aware_left_join(records, count_blocks(records), "home")
    return _verified(homed, _candidate_block_pairs(homed, threshold), threshold)


def find_tree_links(records: DataFrame, threshold: Fraction) -> DataFrame:
    """Find a subset of the links at linear cost.

    The blocks of a blocking key form a binary tree. Each is compared with itself and its parent.
    """
    block_counts = count_blocks(records)
    self_pairs = block_counts.selectExpr(
        "home AS x_home", "home AS y_home", "n_blocks AS x_blocks"
    )
    pairs = _block_pairs(self_pairs, "array_distinct(array(x_number, x_number div 2))")
    return _verified(
        skew_aware_left_join(records, block_counts, "home"), pairs, threshold
    )


def _candidate_block_pairs(homed: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join the blocking keys on prefix tokens, then expand the matches into block pairs."""
    prefix = F.posexplode(F.slice("tokens", 1, F.col("n_prefix"))).alias(
        "position", "token"
    )
    postings = homed.select("*", prefix).groupBy("token", "home", "n_blocks", "settled")
    max_remaining = F.max(F.size("tokens") - F.col("position")).alias("left_over")
    postings = settle(postings.agg(F.min("size").alias("size"), max_remaining))
    # The last predicate applies the length and positional filters to each key's best-case sets.
    numerator = threshold.numerator
    denominator = threshold.denominator
    join_condition = f"""
        x.token = y.token AND (x.home < y.home OR x.home = y.home AND NOT x.settled)
        AND least(x.left_over, y.left_over) * {numerator + denominator}L >= (x.size + y.size) * {numerator}
    """
    key_pairs = postings.alias("x").join(postings.alias("y"), F.expr(join_condition))
    key_pairs = key_pairs.select("x.home", "x.n_blocks", "y.home", "y.n_blocks")
    key_pairs = key_pairs.toDF("x_home", "x_blocks", "y_home", "y_blocks").distinct()
    return _block_pairs(
        key_pairs, "sequence(if(x_home = y_home, x_number, 0), y_blocks - 1)"
    )


def _block_pairs(key_pairs: DataFrame, y_numbers_sql: str) -> DataFrame:
    """Pair each block ``x`` of a blocking key with the blocks ``y`` listed by ``y_numbers_sql``."""
    left = repartition_for_parallelism(
        key_pairs.selectExpr("*", "explode(sequence(0, x_blocks - 1)) AS x_number")
    )
    pairs = left.selectExpr("*", f"explode({y_numbers_sql}) AS y_number")
    return pairs.selectExpr(
        "xxhash64(x_home, x_number) AS x", "xxhash64(y_home, y_number) AS y"
    )


def _verified(homed: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "n_blocks"))
    members = F.collect_list(F.struct("node", "copies", "size", "tokens"))
    blocks = settle(homed.groupBy(block_id).agg(members))
    for side in ("x", "y"):
        side_blocks = repartition_for_parallelism(
            blocks.toDF(side, f"{side}_sets"), side
        )
        pairs = repartition_for_parallelism(pairs, side).join(
            side_blocks.hint("merge"), side
        )
    is_cross_block = F.col("x") != F.col("y")
    sets = (
        F.when(is_cross_block, F.concat("x_sets", "y_sets"))
        .otherwise(F.col("x_sets"))
        .alias("sets")
    )
    candidates = pairs.select(sets, F.size("x_sets").alias("n_first"))
    return settle(
        candidates.mapInArrow(partial(_verify_batches, threshold), LINK_SCHEMA)
    )


def _verify_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = zip(batch["sets"], batch["n_first"].to_pylist(), strict=True)
        links = [
            _verify_block_pair(threshold, sets.values, n_first)
            for sets, n_first in candidates
        ]
        yield pa.record_batch(list(np.hstack(links)), ["node", "root", "partners"])


def _verify_block_pair(
    threshold: Fraction, members: pa.StructArray, n_first: int
) -> np.ndarray:
    """Find links between the first ``n_first`` members and the rest, or within a single block."""
    *scalars, tokens = members.flatten()
    nodes, copies, sizes = (column.to_numpy() for column in scalars)
    offsets, tokens = unpack_lists(tokens)
    x, y = np.triu_indices(len(nodes), 1)
    if n_first < len(nodes):
        is_cross_block = (x < n_first) & (y >= n_first)
        x, y = x[is_cross_block], y[is_cross_block]
    x, y = filter_similar_pairs(
        SortedSets(sizes, offsets, tokens.to_numpy()), x, y, threshold
    )
    partners = np.bincount(x, copies[y], len(nodes)) + np.bincount(
        y, copies[x], len(nodes)
    )
    links = np.stack(
        [nodes, propagate_min_labels(nodes, x, y), partners.astype(np.int64)]
    )
    return links[:, partners > 0]
