"""Approximate nearest neighbour search within groups, using locality-sensitive hashing (LSH).

To avoid all-pairs comparison, rows are compared only within cells of bounded size. A small group
is a single cell. Larger groups are sorted by random-hyperplane signature, which keeps nearby rows
together, and split into equal-sized cells, so dense regions and duplicates cannot cause skew. The
search repeats with independent orderings until most of a group's neighbours have been found more
than once. As in capture-recapture estimation, few neighbours found only once implies few missed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.functions.columns import quoted, deterministic_uniform
from modelyard.functions.matrices import top_k_indices, row_blocks, to_lists, to_matrix
from modelyard.operators.ordered import OrderedGroups
from modelyard.operators.skew import skew_aware_left_join
from modelyard.runtime import materialize, repartition_for_parallelism, union_all

SIGNATURE_BITS = 62
# Number of hashed dimensions per categorical column, used only for the LSH hyperplanes.
CATEGORY_AXES = 32

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchParams:
    """Accuracy and cost settings for the nearest neighbour search.

    A group is searched until its estimated recall reaches ``recall``; otherwise the search stops
    with a warning after ``max_attempts``. ``cell_rows`` is the maximum cell size, and about
    ``plane_rows`` rows are sampled from each group to generate its hyperplanes.
    """

    recall: float = 0.9
    cell_rows: int = 4096
    plane_rows: int = 1024
    max_attempts: int = 20

    def __post_init__(self) -> None:
        sizes_valid = (
            2 <= self.cell_rows < 2**15
            and self.plane_rows >= 64
            and self.max_attempts > 0
        )
        if not (0 < self.recall < 1 and sizes_valid):
            raise ValueError(f"invalid search settings: {self}")

    @property
    def single_find_share(self) -> float:
        """Expected fraction of found neighbours hit only once at ``recall``, given Poisson hits."""
        return -(1 - self.recall) * math.log(1 - self.recall) / self.recall


def as_point(
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    mismatch: Column | None = None,
) -> Column:
    """Build the ``point`` struct column. ``mismatch`` is the distance between unequal categories."""
    numeric_sql = ", ".join(quoted(name) for name in numeric)
    categorical_sql = ", ".join(f"xxhash64({quoted(name)})" for name in categorical)
    return F.struct(
        F.expr(f"CAST(array({numeric_sql}) AS array<double>) AS numbers"),
        F.expr(f"CAST(array({categorical_sql}) AS array<bigint>) AS categories"),
        (F.lit(1.0) if mismatch is None else mismatch).alias("mismatch"),
    ).alias("point")


def _unpack_points(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numeric, categories, mismatch = points.flatten()
    return to_matrix(numeric), to_matrix(categories, np.int64), mismatch.to_numpy()


def _nearest_in_cell(points: pa.StructArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of each point's ``k`` nearest other points."""
    numeric, hashes, mismatch = _unpack_points(points)
    codes = [
        np.unique(column, return_inverse=True)[1].astype(np.int16)
        for column in hashes.T
    ]
    penalty = mismatch[0] ** 2
    centred = np.clip(numeric - np.median(numeric, axis=0), -1e150, 1e150)
    # A single matrix product gives 2 a.b - b.b, which decreases as the distance from a to b grows.
    queries = np.column_stack([2 * centred, -np.ones(len(points))])
    targets = np.column_stack([centred, (centred**2).sum(axis=1)]).T.copy()
    indices = np.empty((len(points), k), dtype=np.int64)
    for block in row_blocks(len(points), len(points)):
        similarity = queries[block] @ targets
        if codes:
            similarity -= penalty * sum(
                (code[block, None] != code).view(np.uint8) for code in codes
            )
        np.fill_diagonal(similarity[:, block], -np.inf)
        indices[block] = top_k_indices(similarity, k)
    n_mismatches = (hashes[indices] != hashes[:, None]).sum(axis=2)
    squared_distances = ((numeric[indices] - numeric[:, None]) ** 2).sum(axis=2)
    return indices, np.sqrt(squared_distances + penalty * n_mismatches)


def _search_cells(
    points: DataFrame, cell: Sequence[str], id_column: str, k: int, n_places: int
) -> DataFrame:
    def search_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by(id_column)
        indices, distances = _nearest_in_cell(
            table["point"].combine_chunks(), min(k, len(table) - 1)
        )
        pairs = table.drop_columns("point").take(
            np.repeat(np.arange(len(table)), indices.shape[1])
        )
        pairs = pairs.append_column(
            "neighbour_id", table[id_column].take(indices.ravel())
        )
        return pairs.append_column("distance", pa.array(distances.ravel()))

    points = points.select(*cell, id_column, "point")
    id_type = points.schema[id_column].dataType
    schema = (
        points.drop("point")
        .schema.add("neighbour_id", id_type)
        .add("distance", "double")
    )
    return (
        repartition_for_parallelism(points, *cell, n_rows=n_places)
        .groupBy(*cell)
        .applyInArrow(search_cell, schema)
    )


def _to_euclidean_vectors(points: pa.StructArray) -> np.ndarray:
    """Encode mixed-type points as Euclidean vectors that approximately preserve distances."""
    numeric, hashes, mismatch = _unpack_points(points)
    one_hot = np.eye(CATEGORY_AXES)[hashes % CATEGORY_AXES].reshape(len(points), -1)
    return np.hstack([numeric, one_hot * mismatch[:, None] / math.sqrt(2)])


def _compute_signatures(
    points: DataFrame, id_column: str, params: SearchParams, seed: int, n_places: int
) -> DataFrame:
    """Compute one random-hyperplane ``_signature`` per point and ``_ordering``.

    Each group is hashed in chunks of bounded size. Every chunk receives the same sample of the
    group, so all of them use the same hyperplanes.
    """

    def hash_chunk(chunk: pa.Table, sample_table: pa.Table) -> pa.Table:
        sample = _to_euclidean_vectors(
            sample_table.sort_by(id_column)["point"].combine_chunks()
        )
        n_planes = sample_table["_orderings"][0].as_py() * SIGNATURE_BITS
        pair_indices = np.random.default_rng(seed).integers(
            len(sample), size=(2, n_planes)
        )
        normals = (sample[pair_indices[0]] - sample[pair_indices[1]]).T
        offsets = np.median(sample @ normals, axis=0)
        signatures = [np.zeros(0, np.int64)]
        for batch in filter(len, chunk.to_batches(params.cell_rows)):
            bits = _to_euclidean_vectors(batch["point"]) @ normals > offsets
            signatures.append(
                bits.reshape(-1, SIGNATURE_BITS) @ (1 << np.arange(SIGNATURE_BITS))
            )
        return chunk.select(passthrough_cols).append_column(
            "_all", to_lists(np.hstack(signatures), len(chunk))
        )

    passthrough_cols = ["_group", "_rows", id_column]
    n_chunks = F.ceil(F.col("_rows") / runtime.TASK_ROWS)
    random_value = deterministic_uniform(seed, "planes", id_column)
    sample_df = points.filter(random_value * F.col("_rows") < params.plane_rows)
    inputs = (
        points.withColumn("_chunk", F.pmod(F.xxhash64(id_column), n_chunks)),
        sample_df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))),
    )
    inputs = (
        repartition_for_parallelism(df, "_group", "_chunk", n_rows=n_places)
        for df in inputs
    )
    # Re-alias the columns to avoid ambiguous references, as both inputs share the same lineage.
    chunks, samples = (
        df.toDF(*df.columns).groupBy("_group", "_chunk") for df in inputs
    )
    schema = f"{points.select(*passthrough_cols).schema.toDDL()}, _all array<bigint>"
    signatures_df = chunks.cogroup(samples).applyInArrow(hash_chunk, schema)
    return signatures_df.select(
        *passthrough_cols, F.posexplode("_all").alias("_ordering", "_signature")
    )


def _assign_cells(
    points: DataFrame, id_column: str, params: SearchParams, seed: int, n_places: int
) -> DataFrame:
    """Assign each point of a multi-cell group to one ``_cell`` per ``_ordering``."""
    signatures_df = materialize(
        _compute_signatures(points, id_column, params, seed, n_places)
    )
    order_by = ["_signature", id_column]
    ordered = OrderedGroups.of(
        signatures_df, ["_group", "_ordering"], order_by, n_rows=n_places
    )
    cell_id = F.expr(
        f"(_place - 1) DIV ceil(_rows / ceil(_rows / {params.cell_rows})) AS _cell"
    )
    cells_df = ordered.accumulate("_place").rows.select(id_column, "_ordering", cell_id)
    cells_df, points = (
        repartition_for_parallelism(df, id_column, n_rows=n_places)
        for df in (cells_df, points)
    )
    return cells_df.join(points, id_column)


def nearest_neighbours(
    points: DataFrame,
    id_column: str,
    k: int,
    seed: int,
    keys: Sequence[str] = (),
    params: SearchParams = SearchParams(),
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours in its group: ``neighbour_id``, ``distance``, ``rank``.

    ``points`` must have one row per id and a column built by ``as_point``. It is scanned several
    times, so it should be stored or materialized. Distances are exact; ties go to the smaller id.
    """

    def select_top_k(pairs_df: DataFrame, *tie_breakers: str) -> DataFrame:
        by_distance = Window.partitionBy(id_column).orderBy(
            "distance", *tie_breakers, "neighbour_id"
        )
        return pairs_df.withColumn("rank", F.row_number().over(by_distance)).filter(
            F.col("rank") <= k
        )

    points = points.select(
        *keys, id_column, "point", F.xxhash64(F.lit(0), *keys).alias("_group")
    )
    n_cells = F.col("_rows") / params.cell_rows
    groups_df = points.groupBy("_group").agg(F.count("*").alias("_rows"))
    groups_df = materialize(
        groups_df.withColumn("_orderings", 2 + F.ceil(F.log2(n_cells)))
    )
    has_large_groups, n_points = groups_df.agg(
        F.bool_or(n_cells > 1), F.sum("_rows")
    ).first()
    assignments_per_group = F.col("_rows") * F.when(
        n_cells > 1, F.col("_orderings")
    ).otherwise(1)

    pair_cols = [*keys, "_group", id_column, "neighbour_id", "distance"]
    cell_keys = [*keys, "_group", "_ordering", "_cell"]
    converged_dfs, pending_dfs = [], []
    for attempt in range(params.max_attempts):
        n_places = groups_df.agg(F.sum(assignments_per_group)).first()[0] or 0
        members_df = skew_aware_left_join(points, groups_df, "_group")
        cell_dfs = [
            members_df.filter(n_cells <= 1).selectExpr(
                "*", "0 AS _ordering", "0 AS _cell"
            )
        ]
        if has_large_groups:
            large_groups_df = members_df.filter(n_cells > 1)
            cell_dfs.append(
                _assign_cells(
                    large_groups_df, id_column, params, seed + attempt, n_places
                )
            )
        pairs_df = _search_cells(union_all(cell_dfs), cell_keys, id_column, k, n_places)
        if not has_large_groups:
            pairs_df = repartition_for_parallelism(
                pairs_df.select(*pair_cols), id_column, n_rows=k * n_places
            )
            return select_top_k(pairs_df).drop("_group")
        pairs_df = pairs_df.select(
            *pair_cols, F.expr("1L AS _finds"), F.lit(attempt).alias("_since")
        )
        hit_aggs = F.sum("_finds").alias("_finds"), F.min("_since").alias("_since")
        merged_df = repartition_for_parallelism(
            union_all([pairs_df, *pending_dfs]), id_column, n_rows=k * n_places
        )
        merged_df = merged_df.groupBy(*pair_cols).agg(*hit_aggs)
        top_k_df = materialize(select_top_k(merged_df, "_since")).drop("rank")
        # Single hits are spread evenly across attempts, so extrapolate from the latest attempt. Its
        # hits exclude pairs that only tie with earlier ones, which could prevent convergence.
        is_single_hit = F.expr(
            f"int(_finds = 1 AND _since = {attempt} AND distance > 0)"
        )
        unconverged_df = top_k_df.groupBy("_group").agg(
            (F.avg(is_single_hit) * (attempt + 1)).alias("share")
        )
        unconverged_df = unconverged_df.filter(
            F.col("share") > params.single_find_share
        )
        groups_df = materialize(
            groups_df.filter(n_cells > 1).join(unconverged_df, "_group", "left_semi")
        )
        top_k_df = skew_aware_left_join(top_k_df, groups_df, "_group")
        converged_dfs.append(top_k_df.filter("_rows IS NULL"))
        pending_dfs = [top_k_df.filter("_rows IS NOT NULL")]
        if groups_df.isEmpty():
            break
    else:
        _log.warning(
            "%d groups may fall short of recall %s", groups_df.count(), params.recall
        )
    pairs_df = union_all([*converged_dfs, *pending_dfs]).select(*pair_cols)
    return select_top_k(
        repartition_for_parallelism(pairs_df, id_column, n_rows=k * n_points)
    ).drop("_group")
