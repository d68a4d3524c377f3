"""Approximate (IVF) index over item embeddings. Each query probes a subset of k-means cells."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.functions.matrices import top_k_indices, row_blocks, to_lists, to_matrix
from modelyard.operators import retrieval
from modelyard.operators.sampling import sample_for_tuning
from modelyard.operators.skew import fits_broadcast
from modelyard.sources.store import Table


@dataclass(frozen=True)
class IndexParams:
    """Index build parameters. All items are indexed regardless of these settings.

    The probe count is tuned on ``tuning_users`` sampled users to reach the target ``recall`` of
    their exact top-k items. ``max_cells`` caps the cell statistics, which are sent to every task.
    """

    recall: float = 0.92
    max_cells: int = 4096
    tuning_users: int = 1024
    iterations: int = 6


@dataclass(frozen=True)
class CellStats:
    """IDs, sizes and centroids of the non-empty cells.

    ``reach`` estimates how far a cell's best item outscores its centroid for a unit-norm query.
    """

    ids: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, stats_df: DataFrame) -> CellStats:
        """Collect the cell statistics to the driver."""
        table = stats_df.toArrow().sort_by("cell")
        sizes = table["size"].to_numpy()
        reach = np.sqrt(table["variance"].to_numpy() * 2 * np.log(sizes))
        return cls(table["cell"].to_numpy(), sizes, to_matrix(table["centre"]), reach)

    def most_promising(self, queries: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the IDs of each query's top ``n_probes`` cells by expected maximum score."""
        scores = queries @ self.centres.T + np.outer(
            np.linalg.norm(queries, axis=1), self.reach
        )
        return self.ids[top_k_indices(scores, n_probes)]


@dataclass(frozen=True)
class ItemIndex:
    """A saved index that returns the top ``k`` items from ``probes`` cells, with exact scores."""

    items: DataFrame
    cells: CellStats
    probes: int
    k: int

    @staticmethod
    def build(
        path: str,
        items_df: DataFrame,
        users_df: DataFrame,
        k: int,
        seed: int,
        params: IndexParams = IndexParams(),
    ) -> None:
        """Build an index over ``items_df`` (ID and ``embedding``) and save it to ``path``."""
        spark = items_df.sparkSession
        clustered_df = Table(spark, f"{path}/items").replace(
            _cluster_items(items_df, seed, params)
        )
        stats_df = runtime.materialize(_compute_cell_stats(clustered_df))
        n_probes = _estimate_probe_count(
            clustered_df, CellStats.of(stats_df), users_df, k, seed, params
        )
        # Cells are non-empty, so probing k cells yields at least k candidates.
        Table(spark, f"{path}/cells").replace(stats_df, probes=max(n_probes, k), k=k)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ItemIndex:
        """Load an index saved by ``build``."""
        cells_table = Table(spark, f"{path}/cells")
        items_df = Table(spark, f"{path}/items").read()
        return cls(
            items_df, CellStats.of(cells_table.read()), **cells_table.version().notes
        )

    def best(self, users_df: DataFrame) -> DataFrame:
        """Replace each distinct user's ``embedding`` with ``best``, their top-k items."""
        if self.probes >= len(self.cells.ids):
            return retrieval.ExactSearch(self.items.drop("cell"), self.k).best(users_df)
        if fits_broadcast(self.items):
            return self._best_in_place(users_df)
        return self._best_by_shard(runtime.materialize(users_df))

    def _best_in_place(self, users_df: DataFrame) -> DataFrame:
        cells = self.cells
        n_probes = self.probes
        k = self.k
        sorted_items = retrieval.sort_for_tie_breaking(self.items.toArrow())
        broadcast_items = users_df.sparkSession.sparkContext.broadcast(sorted_items)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            item_cells = broadcast_items.value["cell"].to_numpy()
            items = broadcast_items.value.drop_columns("cell")
            vectors = to_matrix(items["embedding"])
            for batch in batches:
                queries = to_matrix(batch["embedding"])
                probed_cells = cells.most_promising(queries, n_probes)
                top_k = retrieval.build_top_k_array(
                    items, *_search_cells(queries, probed_cells, vectors, item_cells, k)
                )
                yield batch.drop_columns("embedding").append_column("best", top_k)

        top_k_df = users_df.mapInArrow(
            search_partition, retrieval.top_k_schema(users_df, self.items.drop("cell"))
        )
        return top_k_df.withColumn("best", retrieval.sort_by_score_desc("best"))

    def _best_by_shard(self, users_df: DataFrame) -> DataFrame:
        """Shuffle users to their probed cells, sharding any cell too large for one task."""
        cells, n_probes = self.cells, self.probes

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probed_cells = cells.most_promising(
                    to_matrix(batch["embedding"]), n_probes
                )
                yield batch.append_column(
                    "cell", to_lists(probed_cells.ravel(), len(batch))
                )

        shards_per_cell = np.bincount(
            cells.ids, np.ceil(cells.sizes / runtime.TASK_ROWS)
        )
        n_shards = F.expr(
            f"array({', '.join(f'{n:.0f}' for n in shards_per_cell)})[cell]"
        )
        queries_df = users_df.mapInArrow(
            assign_cells, f"{users_df.schema.toDDL()}, cell array<int>"
        )
        queries_df = queries_df.withColumn("cell", F.explode("cell"))
        queries_df = queries_df.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        items_df = self.items.withColumn(
            "shard", F.pmod(F.hash(self.items.columns[0]), n_shards)
        )
        shard_id = F.col("shard") * (int(self.cells.ids.max()) + 1) + F.col("cell")
        queries_df, items_df = (
            df.withColumn("shard", shard_id).drop("cell")
            for df in (queries_df, items_df)
        )
        return retrieval.search_shards(queries_df, items_df, self.k, users_df.count())


def _cluster_items(items_df: DataFrame, seed: int, params: IndexParams) -> DataFrame:
    """Assign each item to a k-means cell.

    Embeddings are deduplicated before fitting because all unknown items share the same one.
    """
    features = array_to_vector("embedding").alias("features")
    distinct_df = runtime.materialize(
        items_df.select("embedding").distinct().select(features)
    )
    n_vectors = distinct_df.count()
    n_cells = min(2 * math.isqrt(n_vectors), params.max_cells)
    if n_cells >= n_vectors:
        return items_df.withColumn("cell", F.lit(0))
    kmeans = KMeans(k=n_cells, initMode="random", maxIter=params.iterations, seed=seed)
    model = kmeans.setPredictionCol("cell").fit(distinct_df)
    return model.transform(items_df.select("*", features)).drop("features")


def _compute_cell_stats(items_df: DataFrame) -> DataFrame:
    """Compute each cell's ``size``, centroid (``centre``) and mean per-dimension ``variance``."""
    return (
        items_df.select("cell", F.posexplode("embedding").alias("axis", "x"))
        .groupBy("cell", "axis")
        .agg(
            F.count("*").alias("size"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("variance"),
        )
        .groupBy("cell", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centre"
            ),
            F.avg("variance").alias("variance"),
        )
    )


def _estimate_probe_count(
    items_df: DataFrame,
    cells: CellStats,
    users_df: DataFrame,
    k: int,
    seed: int,
    params: IndexParams,
) -> int:
    """Estimate how many cells to probe to reach the target recall on a sample of users."""
    user_col = users_df.columns[0]
    nonzero_users_df = users_df.filter(F.exists("embedding", lambda x: x != 0))
    sample_df = sample_for_tuning(nonzero_users_df, user_col, params.tuning_users, seed)
    sample_df = sample_df.select(
        user_col, "embedding", F.col("embedding").alias("query")
    )
    exact_top_k = (
        retrieval.ExactSearch(items_df, k)
        .best(sample_df)
        .select("query", "best.cell")
        .toArrow()
    )
    if not (len(exact_top_k) and len(cells.ids)):
        return len(cells.ids)
    ranked_cells = cells.most_promising(to_matrix(exact_top_k["query"]), len(cells.ids))
    ranks = (
        ranked_cells[:, None] == to_matrix(exact_top_k["cell"], np.int32)[:, :, None]
    ).argmax(axis=2)
    return int(np.quantile(ranks, params.recall, method="higher")) + 1


def _search_cells(
    queries: np.ndarray,
    probed_cells: np.ndarray,
    vectors: np.ndarray,
    item_cells: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each query's top ``k`` vectors within its probed cells."""
    top_indices = np.zeros((len(queries), k), dtype=np.int64)
    top_scores = np.full((len(queries), k), -np.inf)
    for cell in np.unique(probed_cells):
        item_idx = np.flatnonzero(item_cells == cell)
        query_idx = np.nonzero(probed_cells == cell)[0]
        for block in row_blocks(len(query_idx), len(item_idx)):
            block_idx = query_idx[block]
            candidate_scores = np.hstack(
                [top_scores[block_idx], queries[block_idx] @ vectors[item_idx].T]
            )
            candidate_idx = np.hstack(
                [top_indices[block_idx], np.tile(item_idx, (len(block_idx), 1))]
            )
            top_positions = top_k_indices(candidate_scores, k)
            top_indices[block_idx] = np.take_along_axis(
                candidate_idx, top_positions, axis=1
            )
            top_scores[block_idx] = np.take_along_axis(
                candidate_scores, top_positions, axis=1
            )
    return top_indices, top_scores
