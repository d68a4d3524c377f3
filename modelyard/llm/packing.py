"""Pack documents into variable-length training sequences with best-fit decreasing bin packing.

A document is split only if it exceeds the maximum sequence length. Pieces are placed longest first,
each in the open sequence with the least remaining capacity that fits it. If none fits, a new
sequence is opened with the lowest cost per token among the lengths that fit. Finally, each sequence
is resized to the cheapest length that holds its contents.

Best fit is sequential, so it runs per shard: a contiguous range of documents with a bounded number
of pieces. Each shard leaves at most a few sequences underfilled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.llm.frames import quoted_col, settle
from modelyard.operators.ordered import OrderedGroups


def training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192)
) -> dict[int, float]:
    """Return each length's cost in tokens: fixed overhead + length + quadratic attention term."""
    return {length: 256 + length + length**2 / 16_384 for length in lengths}


@dataclass(frozen=True)
class PackingSettings:
    """Packing configuration. ``costs`` maps each allowed length to its cost per sequence."""

    costs: Mapping[int, float] = field(default_factory=training_costs)
    shard_pieces: int = 20_000

    def __post_init__(self) -> None:
        if (
            not self.costs
            or min(*self.costs, *self.costs.values(), self.shard_pieces) <= 0
        ):
            raise ValueError(
                "lengths, costs and shard_pieces must be given and positive"
            )


def pack_documents(
    docs: DataFrame,
    length: str,
    settings: PackingSettings = PackingSettings(),
    doc_id: str = "doc_id",
    order: Sequence[str] = (),
) -> DataFrame:
    """Assign every token of every document to exactly one sequence.

    Returns one row per piece: ``doc_id``, the piece's ``doc_offset`` and ``n_tokens``, its
    ``sequence_id`` and ``sequence_offset``, and that sequence's ``capacity`` and ``n_filled``.
    Shards are ordered by the ``order`` columns, then by id. Sequence ids increase in that order,
    with gaps, so interleaved input stays interleaved. The same order breaks ties in piece length.

    Rows are deduplicated by id, including null, keeping the maximum length. A document without a
    positive length produces one row with 0 tokens and no sequence. Other columns are ignored, and
    empty input produces empty output.
    """
    sort_key = F.struct(
        *(quoted_col(name).alias(f"key{n}") for n, name in enumerate([*order, doc_id]))
    )
    doc_lengths = docs.select(
        quoted_col(doc_id),
        F.greatest(quoted_col(length), F.lit(0)).cast("long"),
        sort_key,
    )
    doc_lengths = doc_lengths.toDF("doc_id", "length", "place").groupBy("doc_id")
    doc_lengths = settle(
        doc_lengths.agg(F.max("length").alias("length"), F.min("place").alias("place"))
    )

    max_length = F.lit(max(settings.costs)).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, max_length)
    pieces = doc_lengths.filter("length > 0").withColumn(
        "doc_offset", F.explode(starts)
    )
    pieces = (
        OrderedGroups.of(pieces, [], ["place", "doc_offset"])
        .accumulate(number="number")
        .rows
    )
    n_tokens = F.least(F.col("length") - F.col("doc_offset"), max_length).alias(
        "n_tokens"
    )
    shard = F.expr(f"(number - 1) div {settings.shard_pieces}").alias("shard")
    pieces = pieces.select("doc_id", "doc_offset", n_tokens, "number", shard)

    def pack_shard(table: pa.Table) -> pa.Table:
        return _pack_shard(table.sort_by("number"), settings.costs)

    schema = pieces.select("doc_id", "doc_offset", "n_tokens").schema.toNullable()
    for name in ("sequence_id", "sequence_offset", "capacity", "n_filled"):
        schema = schema.add(name, "long")
    packed = (
        runtime.repartition_for_parallelism(pieces, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    empty_docs = doc_lengths.filter("length = 0").selectExpr(
        "doc_id", "0L AS doc_offset", "0L AS n_tokens"
    )
    return runtime.union_all([packed, empty_docs])


def assemble_sequences(
    pieces: DataFrame,
    docs: DataFrame,
    tokens: str,
    padding: int,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Build sequences from the output of ``pack_documents`` and one row of tokens per document.

    Returns one row per sequence: ``sequence_id``, the ``doc_ids`` and ``offsets`` of its pieces,
    and the padded ``tokens``.
    """
    doc_tokens = docs.select(quoted_col(doc_id), quoted_col(tokens)).toDF(
        "owner", "tokens"
    )
    assigned = pieces.filter("sequence_id IS NOT NULL")
    assigned = assigned.join(doc_tokens, F.col("doc_id").eqNullSafe(F.col("owner")))
    piece_tokens = F.slice(
        "tokens", F.col("doc_offset").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    parts = F.sort_array(
        F.collect_set(
            F.struct("sequence_offset", "doc_id", piece_tokens.alias("tokens"))
        )
    )
    sequences = assigned.groupBy("sequence_id", "capacity", "n_filled").agg(
        parts.alias("parts")
    )
    pad_tokens = F.array_repeat(
        F.lit(padding), (F.col("capacity") - F.col("n_filled")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.sequence_offset").alias("offsets"),
        F.concat(F.flatten("parts.tokens"), pad_tokens).alias("tokens"),
    )


def pack_best_fit(
    sizes: np.ndarray, costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index (in creation order) and offset within that sequence."""
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    seq_indices, offsets = np.empty((2, len(sizes)), np.int64)
    open_sequences: list[tuple[int, int]] = []
    filled: list[int] = []
    for piece_idx in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece_idx])
        best_fit_idx = bisect_left(open_sequences, (size, 0))
        if best_fit_idx < len(open_sequences):
            remaining, seq_idx = open_sequences.pop(best_fit_idx)
        else:
            remaining = next(
                length for length in lengths_by_unit_cost if length >= size
            )
            seq_idx = len(filled)
            filled.append(0)
        seq_indices[piece_idx], offsets[piece_idx] = seq_idx, filled[seq_idx]
        filled[seq_idx] += size
        if remaining > size:
            insort(open_sequences, (remaining - size, seq_idx))
    return seq_indices, offsets


def _pack_shard(pieces: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    sizes = pieces["n_tokens"].to_numpy()
    seq_indices, offsets = pack_best_fit(sizes, costs)
    filled = np.bincount(seq_indices, sizes).astype(np.int64)
    lengths_by_cost = np.array(
        sorted(costs, key=lambda length: (costs[length], length))
    )
    capacities = lengths_by_cost[(lengths_by_cost >= filled[:, None]).argmax(axis=1)]
    # Use the earliest piece's row number as the sequence id, since it is unique across shards.
    sequence_ids = pieces["number"].to_numpy()[
        np.unique(seq_indices, return_index=True)[1]
    ]
    placement = {
        "sequence_id": sequence_ids[seq_indices],
        "sequence_offset": offsets,
        "capacity": capacities[seq_indices],
        "n_filled": filled[seq_indices],
    }
    return pa.table(
        {name: pieces[name] for name in ("doc_id", "doc_offset", "n_tokens")}
        | placement
    )
