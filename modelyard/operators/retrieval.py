"""Top-k item retrieval by inner product, and hit rate evaluation against user ratings.

Each task multiplies matrices and keeps only the top ``k``, avoiding a user-item cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from modelyard import runtime
from modelyard.functions.columns import inner_product
from modelyard.functions.matrices import top_k_indices, row_blocks, to_lists, to_matrix
from modelyard.operators.embeddings import Embeddings
from modelyard.operators.metrics import CHALLENGER, CHAMPION, ROLES, select_winner
from modelyard.operators.skew import skew_aware_left_join, measure_size_bytes

# The cutoffs (k) at which hit rates are measured.
HIT_DEPTHS = (1, 5, 10, 50, 100)
# Scores within this relative tolerance differ only by summation order and are treated as tied.
TIE_TOLERANCE = 1e-13

ArrowRows = pa.Table | pa.RecordBatch


def build_top_k_array(
    items: pa.Table, indices: np.ndarray, scores: np.ndarray
) -> pa.ListArray:
    """Build the ``best`` column: a list per user of each selected item's ``score`` and metadata."""
    metadata = items.drop_columns("embedding")
    columns = [
        column.take(indices.ravel()).combine_chunks() for column in metadata.columns
    ]
    names = ["score", *metadata.column_names]
    return to_lists(
        pa.StructArray.from_arrays([scores.ravel(), *columns], names), len(indices)
    )


def top_k_schema(users: DataFrame, items: DataFrame) -> StructType:
    """Return the search result schema: the user columns except ``embedding``, plus ``best``."""
    entry_schema = StructType().add("score", "double")
    for field in items.drop("embedding").schema:
        entry_schema.add(field.name, field.dataType)
    return StructType(list(users.drop("embedding").schema)).add(
        "best", ArrayType(entry_schema)
    )


def sort_by_score_desc(entries_sql: str) -> Column:
    """Sort ``best`` entries by descending score, then by their other fields."""
    comparator = (
        "if(a.score = b.score, int(a > b) - int(a < b), int(sign(b.score - a.score)))"
    )
    return F.expr(f"array_sort({entries_sql}, (a, b) -> {comparator})")


def sort_for_tie_breaking(items: pa.Table) -> pa.Table:
    """Sort items by their metadata columns, so that tied scores resolve to the first item."""
    sort_keys = [
        (name, "ascending") for name in items.column_names if name != "embedding"
    ]
    return (items.sort_by(sort_keys) if sort_keys else items).combine_chunks()


def _search_top_k(users: ArrowRows, items: pa.Table, k: int) -> ArrowRows:
    user_vectors = to_matrix(users["embedding"])
    item_vectors = to_matrix(items["embedding"])
    indices = np.zeros((len(users), min(k, len(items))), dtype=np.int64)
    scores = np.empty(indices.shape)
    for block in row_blocks(len(users), len(items)) if indices.size else ():
        block_scores = user_vectors[block] @ item_vectors.T
        if items.num_columns == 1:
            # The items have no metadata, so only the top scores are needed, not their indices.
            block_scores.partition(-indices.shape[1], axis=1)
            scores[block] = np.sort(block_scores[:, -indices.shape[1] :], axis=1)[
                :, ::-1
            ]
        else:
            indices[block] = top_k_indices(block_scores, indices.shape[1])
            scores[block] = np.take_along_axis(block_scores, indices[block], axis=1)
    return users.drop_columns("embedding").append_column(
        "best", build_top_k_array(items, indices, scores)
    )


def search_shards(
    users: DataFrame, items: DataFrame, k: int, n_users: int
) -> DataFrame:
    """Run a sharded top-k search over an item table that is too large to broadcast.

    Both inputs need a ``shard`` column, and ``users`` has one row per user and shard. Users are
    also split into blocks, so a task handles one block and one shard even for a hot shard. The
    per-shard results are then merged for each user.
    """
    n_blocks = max(math.ceil(n_users / runtime.TASK_ROWS), 1)
    group_keys = ["shard", "_block"]
    schema = top_k_schema(users.drop("shard"), items.drop("shard"))
    users = users.withColumn(
        "_block", F.pmod(F.hash(users.columns[0]), F.lit(n_blocks))
    )
    items = items.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_top_k(
            block.drop_columns(group_keys),
            sort_for_tie_breaking(shard.drop_columns(group_keys)),
            k,
        )

    blocks, shards = (
        runtime.repartition_for_parallelism(df, *group_keys).groupBy(*group_keys)
        for df in (users, items)
    )
    shard_results = blocks.cogroup(shards).applyInArrow(search_block, schema)
    merged = F.slice(sort_by_score_desc("flatten(collect_list(best))"), 1, k)
    return shard_results.groupBy(*schema.names[:-1]).agg(merged.alias("best"))


class ExactSearch:
    """Exact top-k search over items with an ``embedding`` column.

    If the items fit within the broadcast limit, they are broadcast once and searches need no shuffle.
    """

    def __init__(self, items: DataFrame, k: int) -> None:
        self._items, self._k = items, k
        self._n_shards = math.ceil(measure_size_bytes(items) / runtime.BROADCAST_BYTES)
        if self._n_shards <= 1:
            self._shared = items.sparkSession.sparkContext.broadcast(
                sort_for_tie_breaking(items.toArrow())
            )

    def best(self, users: DataFrame) -> DataFrame:
        """Replace each distinct user's ``embedding`` with their top-k items in ``best``."""
        if self._n_shards > 1:
            return self._best_by_shard(runtime.materialize(users))
        broadcast_items, k = self._shared, self._k

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_search_top_k(batch, broadcast_items.value, k) for batch in batches)

        return users.mapInArrow(search_batches, top_k_schema(users, self._items))

    def _best_by_shard(self, users: DataFrame) -> DataFrame:
        # Many items may share one vector, so shard by row position rather than by content.
        shard = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(self._n_shards))
        items = runtime.materialize(self._items.withColumn("shard", shard))
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self._n_shards - 1)))
        return search_shards(
            users.withColumn("shard", all_shards), items, self._k, users.count()
        )


def catalog_vectors(model: Embeddings, catalog: DataFrame) -> DataFrame:
    """Return the distinct catalog items with the model's ``embedding`` for each."""
    return runtime.materialize(model.items.of_distinct(catalog).drop("known"))


def to_ranked_rows(results: DataFrame) -> DataFrame:
    """Explode search results into one row per user and 1-based ``rank``."""
    exploded = results.select("*", F.posexplode("best").alias("_place", "_entry"))
    return exploded.select(
        *results.drop("best").columns, F.expr("_place + 1 AS rank"), "_entry.*"
    )


def to_wide_rows(results: DataFrame, item_column: str, k: int) -> DataFrame:
    """Flatten search results into one row per user with columns ``product_1`` to ``product_k``."""
    product_columns = {
        f"product_{i + 1}": F.get("best", i)[item_column] for i in range(k)
    }
    return results.withColumns(product_columns).drop("best")


def top_candidates(
    model: Embeddings, users: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return each distinct user's top ``k`` catalog items with ``rank``, ``score`` and ``known``."""
    search = ExactSearch(catalog_vectors(model, catalog), k)
    return to_ranked_rows(search.best(model.users.of_distinct(users)))


def count_rated_pairs(
    model: Embeddings, ratings: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count ratings per group, user and item, and materialize the result for reuse across models."""
    id_columns = [model.users.id_column, model.items.id_column]
    pairs = (
        ratings.dropna(subset=id_columns)
        .groupBy(*keys, *id_columns)
        .agg(F.count("*").alias("_n"))
    )
    return runtime.materialize(pairs)


def hit_counts(
    model: Embeddings, pairs: DataFrame, catalog: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_ratings`` and its ``hits`` at each cutoff in ``HIT_DEPTHS``.

    ``pairs`` is the output of ``count_rated_pairs``. A rating is a hit at k if its item scores at
    least as high as the user's k-th best catalog item. The catalog is searched once per user,
    regardless of how many ratings the user has.
    """
    user_column = model.users.id_column
    search = ExactSearch(
        catalog_vectors(model, catalog).select("embedding"), max(HIT_DEPTHS)
    )
    users = model.users.of_distinct(pairs).select(
        user_column, "embedding", F.expr("embedding AS _user")
    )
    thresholds = F.array(*(F.get("best", k - 1)["score"] for k in HIT_DEPTHS))
    user_thresholds = runtime.materialize(
        search.best(users).select(user_column, "_user", thresholds.alias("_bars"))
    )
    pairs = skew_aware_left_join(pairs, user_thresholds, user_column)
    hits_sql = ", ".join(
        f"coalesce(sum(if(_own < _bars[{i}] - {TIE_TOLERANCE} * abs(_own), 0, _n)), 0)"
        for i in range(len(HIT_DEPTHS))
    )
    return (
        model.items.attach(pairs, "_item")
        .withColumn("_own", inner_product("_user", "_item"))
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(_n), 0) AS n_ratings"),
            F.expr(f"array({hits_sql}) AS hits"),
        )
    )


def evaluate_retrieval(
    challenger: Embeddings,
    champion: Embeddings | None,
    ratings: DataFrame,
    catalog: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_ratings``, challenger and champion hit counts, and ``best_model`` per group.

    The challenger wins if it is no worse at any cutoff. A missing champion gets zero hits.
    """
    pairs = count_rated_pairs(challenger, ratings, keys)
    counts = hit_counts(challenger, pairs, catalog, keys).withColumn(
        "role", F.lit(CHALLENGER)
    )
    if champion:
        champion_counts = hit_counts(champion, pairs, catalog, keys)
        counts = counts.unionByName(champion_counts.withColumn("role", F.lit(CHAMPION)))
    cutoff_indices = range(len(HIT_DEPTHS))
    zero_hits_sql = f"array_repeat(0L, {len(HIT_DEPTHS)})"
    hits_by_role = counts.groupBy(*keys, "n_ratings").agg(
        *(
            F.expr(f"max(if(role = '{role}', hits, {zero_hits_sql})) AS {role}_hits")
            for role in ROLES
        )
    )
    win_conditions = [
        F.expr(f"challenger_hits[{i}] >= champion_hits[{i}]") for i in cutoff_indices
    ]
    return hits_by_role.select("*", select_winner(win_conditions))
