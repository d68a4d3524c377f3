"""Find duplicate hashed keys at corpus scale.

A corpus yields about one key per word, and nearly all are unique. Shuffling one row per key would
cost many times the corpus size. Instead, keys are packed into arrays, one row per text chunk and key
bucket, and reference their owner (the source record) only by its index in the chunk. Duplicate keys
are then regrouped by chunk and joined back to their owners.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.llm.arrays import (
    arrow_lists,
    sizes_to_offsets,
    chunk_slices,
    run_end_mask,
    run_start_mask,
    parent_indices,
    mix64,
    unpack_lists,
)

# Target number of postings that one task sorts in memory; determines the bucket count.
BUCKET_POSTINGS = 3_000_000
_CHUNK_BYTES = 4 << 20
# Minimum size counted per text, so that an index within a chunk fits in 16 bits.
_MIN_TEXT_BYTES = 256

Batches = Iterator[pa.RecordBatch]


class Postings(NamedTuple):
    """Postings grouped by owner, with one struct per owner.

    ``bounds`` holds each owner's offsets into ``values``: the 64-bit ``key`` and any payload arrays.
    """

    owners: pa.StructArray
    bounds: np.ndarray
    values: Mapping[str, np.ndarray]


PostingsExtractor = Callable[[pa.RecordBatch], Postings]


def find_repeated_postings(
    docs: DataFrame,
    extract: PostingsExtractor,
    n_postings: int,
    owner_schema: str,
    payload: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each owner's fields and, as parallel arrays, its postings with a duplicate key.

    ``extract`` maps each row with a ``text`` column to at most one owner and produces about
    ``n_postings`` postings in total. ``payload`` gives the SQL types of all values except ``key``.

    Only a key's first occurrence in each chunk goes to that key's bucket. The rest are known
    duplicates and are salted across all buckets, so even a hot key found in a third of the
    documents does not overload a task.
    """
    types = {"key": "long", **(payload or {})}
    values_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in types.items()
    )
    packed_schema = f"chunk long, owners array<struct<{owner_schema}>>, place array<smallint>, {values_schema}"
    bucketed_schema = f"{packed_schema}, known array<boolean>, bucket int"
    n_buckets = max(
        runtime.get_shuffle_partition_count(docs.sparkSession),
        math.ceil(n_postings / BUCKET_POSTINGS),
    )
    return (
        # Sort so that a retried task produces the same chunks regardless of input row order.
        docs.sortWithinPartitions(F.xxhash64(*docs.columns))
        .mapInArrow(partial(_partition_postings, extract, n_buckets), bucketed_schema)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(_filter_repeated_keys, packed_schema)
        .repartition(n_buckets, "chunk")
        .groupBy("chunk")
        .applyInArrow(_group_by_owner, f"{owner_schema}, {values_schema}")
    )


def _partition_postings(
    extract: PostingsExtractor, n_buckets: int, batches: Batches
) -> Batches:
    chunk_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for rows in chunk_slices(np.maximum(sizes, _MIN_TEXT_BYTES), _CHUNK_BYTES):
            chunk_id += 1
            if (postings := extract(batch[rows])).bounds[-1]:
                yield _build_bucket_batch(postings, chunk_id, n_buckets)


def _build_bucket_batch(
    postings: Postings, chunk: int, n_buckets: int
) -> pa.RecordBatch:
    keys = postings.values["key"]
    is_duplicate, needs_salt = _repeats(keys)
    indices = np.arange(len(keys))
    partition_hash = mix64(
        (keys + needs_salt * (chunk + (indices << 12))).view(np.uint64)
    )
    sort_keys = np.sort(
        ((partition_hash >> 32) * n_buckets >> 32).astype(np.int64) << 32 | indices
    )
    order = sort_keys & 0xFFFFFFFF
    buckets = (sort_keys >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(buckets))
    owner_indices = parent_indices(postings.bounds).astype(np.int16)
    values = {"place": owner_indices, **postings.values, "known": is_duplicate}
    # Store the owners on just one arbitrary row of the chunk.
    has_owners = np.arange(len(starts)) == np.random.default_rng(chunk).integers(
        len(starts)
    )
    return pa.record_batch(
        {
            "chunk": np.full(len(starts), chunk),
            "owners": arrow_lists(
                sizes_to_offsets(has_owners * len(postings.owners)), postings.owners
            ),
            **{
                n: arrow_lists(np.append(starts, len(keys)), v[order])
                for n, v in values.items()
            },
            "bucket": buckets[starts],
        }
    )


def _filter_repeated_keys(batches: Batches) -> Batches:
    batches = list(batches)
    keys = [batch["key"].flatten().to_numpy() for batch in batches]
    is_duplicate = _repeats(np.concatenate([np.zeros(0, np.int64), *keys]))[0]
    for batch, batch_start in zip(
        batches, sizes_to_offsets([len(batch_keys) for batch_keys in keys])
    ):
        offsets, known_duplicates = unpack_lists(batch["known"])
        keep_mask = (
            np.asarray(known_duplicates)
            | is_duplicate[batch_start : batch_start + len(known_duplicates)]
        )
        offsets = sizes_to_offsets(keep_mask)[offsets]
        columns = {name: batch[name] for name in ("chunk", "owners")}
        for name in batch.drop_columns([*columns, "known", "bucket"]).schema.names:
            columns[name] = arrow_lists(
                offsets, batch[name].flatten().filter(keep_mask)
            )
        is_nonempty = np.diff(offsets) + batch["owners"].value_lengths().to_numpy() > 0
        yield pa.record_batch(columns).filter(is_nonempty)


def _group_by_owner(rows: pa.Table) -> pa.Table:
    owners, owner_indices, *values = (
        pc.list_flatten(c).combine_chunks() for c in rows.columns[1:]
    )
    order = np.argsort(owner_indices, kind="stable")
    unique_indices, counts = np.unique(owner_indices, return_counts=True)
    value_lists = [
        arrow_lists(sizes_to_offsets(counts), column.take(order)) for column in values
    ]
    names = [*owners.type.names, *rows.column_names[3:]]
    return pa.table([*owners.take(unique_indices).flatten(), *value_lists], names)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of duplicate keys: all occurrences, and all but the first of each key."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate = np.zeros(len(keys), bool)
    in_duplicate_run = ~(is_run_start & run_end_mask(is_run_start))
    is_duplicate[order[in_duplicate_run]] = True
    is_later_duplicate = is_duplicate.copy()
    is_later_duplicate[
        np.minimum.reduceat(
            order[in_duplicate_run], np.flatnonzero(is_run_start[in_duplicate_run])
        )
    ] = False
    return is_duplicate, is_later_duplicate
