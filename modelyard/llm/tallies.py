"""Count shingles and find the segments containing them, without shuffling one row per shingle.

Text segments are grouped into chunks. Each chunk's distinct shingles are packed into arrays and
shuffled as one row per key bucket, so a shingle that occurs in every segment causes no skew.
Global counts for shingles that occur more than once are then joined back to their chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.llm.arrays import (
    arrow_lists,
    arrow_structs,
    sizes_to_offsets,
    run_start_mask,
    parent_indices,
)
from modelyard.llm.frames import settle
from modelyard.llm.postings import Batches
from modelyard.sources.workspace import Workspace

# Target number of shingles per chunk. A bucket holds at most twice as many.
CHUNK_SHINGLES = 1 << 19

_COUNT_FIELDS = ("key", "count", "first")
_COUNTS_SCHEMA = (
    "chunk long, bucket int, key array<long>, count array<long>, first array<long>"
)


class SharedShingles:
    """Index of repeated shingles, with each one's ``count`` and ``first`` containing document.

    Input segments may be stored in any order. Each has a ``doc_id``, an ``origin``, its
    ``shingles``, and a ``serial`` that increments by one per row within a file.
    """

    def __init__(self, stretches: DataFrame, workspace: Workspace) -> None:
        n_rows, n_shingles = stretches.selectExpr(
            "count(*)", "sum(size(shingles))"
        ).first()
        n_chunks = math.ceil((n_shingles or 1) / CHUNK_SHINGLES)
        chunk_id = F.expr(f"serial DIV {n_rows // n_chunks + 1}")
        self._stretches = stretches.withColumn("chunk", chunk_id).drop("serial")
        self._n_tasks = max(
            runtime.get_shuffle_partition_count(stretches.sparkSession),
            math.ceil(n_chunks / 2),
        )
        partials = self._stretches.select("chunk", "doc_id", "shingles")
        partials = partials.mapInArrow(
            partial(_partition_counts, self._n_tasks), _COUNTS_SCHEMA
        )
        buckets = partials.repartitionById(self._n_tasks, "bucket").groupBy("bucket")
        self.tallies = settle(
            buckets.applyInArrow(_aggregate_bucket, _COUNTS_SCHEMA), workspace
        )

    def map_counted(
        self, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk's segments that share shingles with an earlier document.

        The segments include a ``shared`` column with the position of each such shingle and its
        number of other occurrences.
        """

        def process_chunk(stretches: pa.Table, tallies: pa.Table) -> pa.Table:
            return func(_with_counts(stretches, tallies))

        chunks = self._by(self._stretches, "chunk").cogroup(
            self._by(self.tallies, "chunk")
        )
        return chunks.applyInArrow(process_chunk, schema)

    def holders_of(self, keys: DataFrame) -> DataFrame:
        """Return one row per requested ``key`` and containing segment (repeated shingles only)."""
        counts = self._by(self.tallies.select("bucket", "chunk", "key"), "bucket")
        bucket = F.expr(
            f"int((shiftrightunsigned(key, 32) * {self._n_tasks}) >> 32) AS bucket"
        )
        buckets = counts.cogroup(
            self._by(keys.distinct().select(bucket, "key"), "bucket")
        )
        matched_keys = self._by(
            buckets.applyInArrow(_wanted, "chunk long, key array<long>"), "chunk"
        )
        chunks = self._by(
            self._stretches.select("chunk", "doc_id", "origin", "shingles"), "chunk"
        )
        return chunks.cogroup(matched_keys).applyInArrow(
            _find_segments_with_keys, "doc_id long, origin long, key long"
        )

    def _by(self, rows: DataFrame, key: str) -> GroupedData:
        return rows.repartition(self._n_tasks, key).groupBy(key)


def _bounds(lists: pa.ChunkedArray) -> np.ndarray:
    return sizes_to_offsets(np.asarray(pc.list_value_length(lists)))


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def _lookup_indices(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known``, or -1 if it is missing."""
    return np.asarray(pc.index_in(keys, pa.array(known)).fill_null(-1))


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct keys in bucket order, with their total count and minimum document ID."""
    order = np.argsort(keys.view(np.uint64))
    starts = np.flatnonzero(run_start_mask(keys[order]))
    totals = np.add.reduceat(counts[order], starts), np.minimum.reduceat(
        doc_ids[order], starts
    )
    return [keys[order[starts]], *totals]


def _partition_counts(n_buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk_id in batch["chunk"].unique():
            rows = batch.filter(pc.equal(batch["chunk"], chunk_id))
            doc_ids = np.asarray(rows["doc_id"])[
                parent_indices(_bounds(rows["shingles"]))
            ]
            partials = _merge_counts(
                _flatten(rows["shingles"]), np.ones_like(doc_ids), doc_ids
            )
            buckets = ((partials[0].view(np.uint64) >> 32) * n_buckets >> 32).astype(
                np.int32
            )
            starts = np.flatnonzero(run_start_mask(buckets))
            lists = (
                arrow_lists(np.append(starts, len(buckets)), column)
                for column in partials
            )
            columns = [pa.repeat(chunk_id, len(starts)), buckets[starts], *lists]
            yield pa.record_batch(columns, ["chunk", "bucket", *_COUNT_FIELDS])


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    partials = [_flatten(bucket[name]) for name in _COUNT_FIELDS]
    totals = np.stack(_merge_counts(*partials))
    totals = totals[:, totals[1] > 1]
    indices = _lookup_indices(partials[0], totals[0])
    offsets, indices = (
        sizes_to_offsets(indices >= 0)[_bounds(bucket["key"])],
        indices[indices >= 0],
    )
    lists = (arrow_lists(offsets, column[indices]) for column in totals)
    aggregated = pa.table(
        [bucket["chunk"], bucket["bucket"], *lists], bucket.column_names
    )
    return aggregated.filter(np.diff(offsets) > 0)


def _with_counts(stretches: pa.Table, tallies: pa.Table) -> pa.Table:
    keys, counts, first_doc_ids = (_flatten(tallies[name]) for name in _COUNT_FIELDS)
    offsets = _bounds(stretches["shingles"])
    key_idx = _lookup_indices(_flatten(stretches["shingles"]), keys)
    row_idx = parent_indices(offsets)
    hits = np.flatnonzero(key_idx >= 0)
    hits = hits[
        first_doc_ids[key_idx[hits]] < np.asarray(stretches["doc_id"])[row_idx[hits]]
    ]
    shared = arrow_structs(
        place=hits - offsets[row_idx[hits]], n_others=counts[key_idx[hits]] - 1
    )
    offsets = np.searchsorted(hits, offsets)
    result = stretches.drop_columns("chunk").append_column(
        "shared", arrow_lists(offsets, shared)
    )
    return result.filter(np.diff(offsets) > 0)


def _wanted(tallies: pa.Table, asked: pa.Table) -> pa.Table:
    keys = _flatten(tallies["key"])
    is_requested = _lookup_indices(keys, np.asarray(asked["key"])) >= 0
    offsets = sizes_to_offsets(is_requested)[_bounds(tallies["key"])]
    matched = pa.table(
        {"chunk": tallies["chunk"], "key": arrow_lists(offsets, keys[is_requested])}
    )
    return matched.filter(np.diff(offsets) > 0)


def _find_segments_with_keys(stretches: pa.Table, wanted: pa.Table) -> pa.Table:
    keys = _flatten(stretches["shingles"])
    row_idx = parent_indices(_bounds(stretches["shingles"]))
    hits = np.flatnonzero(_lookup_indices(keys, _flatten(wanted["key"])) >= 0)
    hits = hits[np.argsort(keys[hits], kind="stable")]
    hits = hits[run_start_mask(keys[hits], row_idx[hits])]
    matched_segments = stretches.select(["doc_id", "origin"]).take(row_idx[hits])
    return matched_segments.append_column("key", pa.array(keys[hits]))
