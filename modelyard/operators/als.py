"""Alternating least squares over user-item pairs, with explicit or implicit feedback.

MLlib's ALS gathers all pairs of an item in one task, which fails when the data is heavily skewed
towards a few popular items. This implementation partitions users into fixed blocks: each task
solves for its user factors and computes partial sums of the normal equations for the items those
users rated. Only the partial sums are shuffled, so an item costs one row per block regardless of
its popularity. Implicit feedback uses the loss of Hu, Koren and Volinsky (2008), with weighted
regularization.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import deterministic_uniform
from modelyard.functions.matrices import to_lists, to_matrix
from modelyard.operators.skew import fits_broadcast
from modelyard.runtime import materialize, get_fit_partition_count, union_all

# The (min, max) number of pairs per user block, and of items per item-solving task.
TASK_PAIR_RANGE = (50_000, 1_000_000)
TASK_ITEM_RANGE = (1_000, 20_000)
# Chunk size limits, in ids and in pairs, for building the normal equations.
_CHUNK_IDS, _CHUNK_PAIRS = 2_048, 100_000
_ITEM_SCHEMA = "item string, shard int, x array<double>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class FactorParams:
    """ALS hyperparameters.

    If ``confidence`` is set, feedback is implicit: unobserved pairs count as 0, and observed pairs
    as 1 with ``confidence`` as extra weight. Otherwise only the observed targets enter the loss.
    """

    regularization: float
    iterations: int = 4
    confidence: float | None = None

    def __post_init__(self) -> None:
        if (
            self.regularization <= 0
            or self.iterations < 1
            or (self.confidence or 0) < 0
        ):
            raise ValueError(f"invalid factorization settings: {self}")


class _Block(NamedTuple):
    """One task's user and item ids, its pairs as indices into them, and its user factors."""

    users: pa.Array
    items: pa.Table
    user_places: np.ndarray
    item_places: np.ndarray
    targets: np.ndarray
    vectors: np.ndarray


BlockFunction = Callable[[_Block], Batches]
BlockPass = Callable[[DataFrame, BlockFunction, str], DataFrame]


def factorize(
    pairs: DataFrame, rank: int, params: FactorParams, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return user and item factors (``features``) for distinct (user, item, ``target``) rows.

    Item factors are initialized from a hash of the item id. If they are small enough to broadcast,
    every block receives all of them; otherwise each block receives only those of its own items.
    Both strategies give the same result.
    """
    user_col, item_col, _ = pairs.columns
    pairs = pairs.toDF("user", "item", "target")
    item_counts = materialize(pairs.groupBy("item").count())
    n_items, n_pairs = item_counts.agg(F.count("*"), F.sum("count")).first()
    n_blocks = get_fit_partition_count(
        pairs.sparkSession, n_pairs or 0, *TASK_PAIR_RANGE
    )
    n_shards = get_fit_partition_count(pairs.sparkSession, n_items, *TASK_ITEM_RANGE)

    def init_factor(dim: Column) -> Column:
        return (deterministic_uniform(seed, "factor", "item", dim) - 0.5) * math.sqrt(
            12 / rank
        )

    initial = F.transform(F.sequence(F.lit(1), F.lit(rank)), init_factor).alias("x")
    items = item_counts.select(
        "item", F.pmod(F.hash("item"), n_shards).alias("shard"), initial
    )
    make_pass = (
        _make_all_items_pass if fits_broadcast(items) else _make_local_items_pass
    )
    pairs = pairs.withColumn("block", F.pmod(F.hash("user"), n_blocks))
    map_blocks = make_pass(pairs, n_blocks, params)
    for _ in range(params.iterations):
        sums = map_blocks(
            items, partial(_partial_item_equations, params, n_shards), _ITEM_SCHEMA
        )
        by_shard = sums.repartitionById(n_shards, "shard")
        items = by_shard.mapInArrow(partial(_solve_items, rank), _ITEM_SCHEMA)
    items = materialize(items)
    users = map_blocks(items, _user_vectors, "user string, x array<double>")
    features = F.col("x").cast("array<float>")
    return (
        users.select("user", features).toDF(user_col, "features"),
        items.select("item", features).toDF(item_col, "features"),
    )


def _make_all_items_pass(
    pairs: DataFrame, n_blocks: int, params: FactorParams
) -> BlockPass:
    blocks = materialize(pairs.repartitionById(n_blocks, "block"))

    def map_blocks(items: DataFrame, func: BlockFunction, schema: str) -> DataFrame:
        vectors = items.toArrow()

        def process_block(batches: Batches) -> Batches:
            if batches := list(batches):
                block_pairs = pa.Table.from_batches(batches)
                yield from func(
                    _solve_users(
                        block_pairs,
                        vectors,
                        _gram_matrix(to_matrix(vectors["x"])),
                        params,
                    )
                )

        return blocks.mapInArrow(process_block, schema)

    return map_blocks


def _make_local_items_pass(
    pairs: DataFrame, n_blocks: int, params: FactorParams
) -> BlockPass:
    pairs = materialize(pairs)
    item_blocks = materialize(pairs.select("item", "block").distinct())

    def compute_partial_grams(batches: Batches) -> Batches:
        for batch in batches:
            gram = _gram_matrix(to_matrix(batch["x"])).ravel()
            yield pa.record_batch({"cell": np.arange(len(gram)), "value": gram})

    def map_blocks(items: DataFrame, func: BlockFunction, schema: str) -> DataFrame:
        items = materialize(items)
        cells = items.mapInArrow(
            compute_partial_grams, "cell long, value double"
        ).groupBy("cell")
        gram = np.array([value for _, value in sorted(cells.sum("value").collect())])

        def process_block(batches: Batches) -> Batches:
            if batches := list(batches):
                rows = pa.Table.from_batches(batches)
                is_pair = pc.field("x").is_null()
                block_pairs = rows.filter(is_pair)
                vectors = rows.filter(~is_pair)
                yield from func(_solve_users(block_pairs, vectors, gram, params))

        combined = union_all([pairs, item_blocks.join(items, "item")])
        return combined.repartitionById(n_blocks, "block").mapInArrow(
            process_block, schema
        )

    return map_blocks


def _solve_users(
    pairs: pa.Table, items: pa.Table, gram: np.ndarray, params: FactorParams
) -> _Block:
    users = pairs["user"].combine_chunks().dictionary_encode()
    item_indices = pc.index_in(pairs["item"], items["item"].combine_chunks()).to_numpy()
    user_indices = users.indices.to_numpy()
    targets = pairs["target"].to_numpy()
    item_vectors = to_matrix(items["x"])
    rank = item_vectors.shape[1]
    implicit_gram = gram.reshape(rank, -1) * (params.confidence is not None)
    vectors = np.empty((len(users.dictionary), rank))
    for chunk, pair_indices in _group_by_degree(user_indices):
        terms = item_vectors[item_indices[pair_indices]], targets[pair_indices]
        if pair_indices.shape[1] < rank:
            vectors[chunk] = _solve_woodbury(*terms, implicit_gram[:, :-1], params)
        else:
            vectors[chunk] = _solve(_normal_equations(*terms, params) + implicit_gram)
    interactions = user_indices, item_indices, targets
    return _Block(
        users.dictionary, items.select(["item", "shard"]), *interactions, vectors
    )


def _solve_woodbury(
    factors: np.ndarray,
    targets: np.ndarray,
    implicit_gram: np.ndarray,
    params: FactorParams,
) -> np.ndarray:
    """Solve the normal equations with one unknown per pair, using the Woodbury identity."""
    _, degree, rank = factors.shape
    alpha = params.confidence
    lhs_weight, rhs_weight = (1, 1) if alpha is None else (alpha, alpha + 1)
    inverse = np.linalg.inv(
        implicit_gram + params.regularization * degree * np.eye(rank)
    )
    transformed = factors @ inverse
    dual = np.linalg.solve(
        lhs_weight * (transformed @ factors.mT) + np.eye(degree),
        rhs_weight * targets[..., None],
    )
    return (dual.mT @ transformed)[:, 0]


def _user_vectors(block: _Block) -> Batches:
    vectors = to_lists(block.vectors.ravel(), len(block.users))
    yield pa.record_batch({"user": block.users, "x": vectors})


def _partial_item_equations(
    params: FactorParams, n_shards: int, block: _Block
) -> Batches:
    """Yield the block's partial sums of the normal equations for each of its items.

    For implicit feedback, also yield the Gram term common to all items, as one row per shard with
    a null item.
    """
    for chunk, pair_indices in _group_by_degree(block.item_places):
        factors = block.vectors[block.user_places[pair_indices]]
        equations = _normal_equations(factors, block.targets[pair_indices], params)
        item, shard = (
            column.combine_chunks() for column in block.items.take(chunk).columns
        )
        sums = to_lists(equations.ravel(), len(chunk))
        yield pa.record_batch({"item": item, "shard": shard, "x": sums})
    if params.confidence is not None:
        grams = to_lists(
            np.tile(_gram_matrix(block.vectors).ravel(), n_shards), n_shards
        )
        shards = np.arange(n_shards, dtype=np.int32)
        null_items = pa.nulls(n_shards, pa.string())
        yield pa.record_batch({"item": null_items, "shard": shards, "x": grams})


def _solve_items(rank: int, batches: Batches) -> Batches:
    sums, shard = {}, None
    for batch in batches:
        shard = batch["shard"][0]
        for item, partial_sum in zip(batch["item"].to_pylist(), to_matrix(batch["x"])):
            sums[item] = sums.get(item, 0) + partial_sum
    gram = sums.pop(None, 0)
    if sums:
        vectors = _solve(
            (np.array(list(sums.values())) + gram).reshape(-1, rank, rank + 1)
        )
        columns = [
            list(sums),
            pa.repeat(shard, len(sums)),
            to_lists(vectors.ravel(), len(sums)),
        ]
        yield pa.record_batch(columns, ["item", "shard", "x"])


def _group_by_degree(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of ids with equal degree (pair count), plus a row of pair indices per id."""
    order = np.argsort(ids, kind="stable")
    degrees = np.bincount(ids)
    offsets = degrees.cumsum() - degrees
    for degree in np.unique(degrees[degrees > 0]):
        group_ids = np.flatnonzero(degrees == degree)
        chunk_size = min(_CHUNK_IDS, math.ceil(_CHUNK_PAIRS / degree))
        for chunk in np.split(group_ids, range(chunk_size, len(group_ids), chunk_size)):
            yield chunk, order[offsets[chunk, None] + np.arange(degree)]


def _normal_equations(
    factors: np.ndarray, targets: np.ndarray, params: FactorParams
) -> np.ndarray:
    """Build each id's augmented normal equations from the fixed factors of its observed pairs."""
    _, degree, rank = factors.shape
    equations = factors.mT @ np.concatenate([factors, targets[..., None]], axis=2)
    if params.confidence is not None:
        equations *= params.confidence + (np.arange(rank + 1) == rank)
    equations[:, range(rank), range(rank)] += params.regularization * degree
    return equations


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return the Gram matrix (the unobserved-pair term), zero-padded to the augmented shape."""
    return np.pad(vectors.T @ vectors, ((0, 0), (0, 1)))


def _solve(equations: np.ndarray) -> np.ndarray:
    return np.linalg.solve(equations[:, :, :-1], equations[:, :, -1:])[:, :, 0]
