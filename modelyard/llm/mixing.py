"""Mix sources to target weights using proportionate-fair (Pfair) scheduling, entirely in Spark SQL.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. For share w,
block j (zero-based) is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot is assigned the released block with the earliest deadline. This keeps every source less
than one block from its target share after any number of slots.

Shares are never rounded, and each source is scheduled by its own share, regardless of the number of
sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.llm.deadlines import assign_slots
from modelyard.llm.frames import quoted_col, settle
from modelyard.operators.ordered import OrderedGroups
from modelyard.operators.skew import skew_aware_left_join, repeat_rows

# Prevents floating-point error in a share such as 0.3 from shifting a release or deadline.
_TOLERANCE = 1e-12
# Prevents 64-bit overflow in the slots of a near-zero share.
_MAX_TIME = 2**62


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``block_size`` uses the same unit as the lengths, and ``seed`` determines each source's document
    order. A source with less than one slot in every ``resolution`` is considered rare. This does
    not change its share, only how it is handled at the end of the mix.
    """

    block_size: int = 2_048
    resolution: int = 3_600
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_size < 1 or self.resolution < 1:
            raise ValueError("block_size and resolution must be positive")


def capped_weights(
    docs: DataFrame, length: str, max_share: float, source: str = "source"
) -> DataFrame:
    """Return (source, weight) rows, weighted by size and capped at ``max_share`` of the corpus."""
    sizes = docs.groupBy(quoted_col(source).alias("source"))
    sizes = sizes.agg(F.sum(F.greatest(quoted_col(length), F.lit(0))).alias("size"))
    cap = max_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    return sizes.select("source", F.least("size", F.lit(float(cap))).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    length: str,
    settings: MixSettings = MixSettings(),
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign each document part a position in the mixed stream.

    Returns one row per document and block it overlaps: ``doc_id``, ``source``, ``target_share``,
    ``block`` with its ``release``, ``deadline`` and ``slot``, the part's ``block_offset``,
    ``doc_offset`` and ``length``, and ``selected``. The mix ends at the first slot that a source
    cannot fill; later parts keep their slots but are not selected. Exhausting a rare source does
    not end the mix. Because its next slot may be far off, parts that start within its share of the
    mix are selected even if their slot is past the end. A source's last block may be partial.

    A null source is treated as a regular source. Rows are deduplicated by source and id, including
    nulls, keeping the maximum length. A document without a positive length, or from a source
    without a positive weight, gets one unselected row with no slot. Deadline ties are broken by
    source sort order. Other columns are ignored, and empty input produces empty output.
    """
    rows = docs.select(
        quoted_col(doc_id), quoted_col(source), F.greatest(quoted_col(length), F.lit(0))
    )
    rows = rows.toDF("doc_id", "source", "length").groupBy("source", "doc_id")
    rows = settle(rows.agg(F.max("length").cast("long").alias("length")))
    if isinstance(weights, Mapping):
        weights = _build_weights_df(docs, weights)
    sources = _compute_source_shares(rows, weights, settings.resolution)

    block_size = F.lit(settings.block_size)
    block = F.col("block")
    schedule = settle(
        assign_slots(_build_block_jobs(sources, block_size), ["stream", "block"])
    )
    n_slots = (
        schedule.filter("missing")
        .agg(F.coalesce(F.min("slot"), F.lit(_MAX_TIME)))
        .first()[0]
    )

    sort_key = F.xxhash64(F.lit(settings.seed), "doc_id")
    rows = rows.withColumns({"stream": F.struct("source"), "draw": sort_key})
    ordered = OrderedGroups.of(rows, ["stream"], ["draw", "doc_id"], jvm_only=True)
    with_offsets = ordered.accumulate(running={"end": F.col("length")}).rows
    with_offsets = skew_aware_left_join(
        with_offsets, sources.select("stream", "share", "rare"), "stream"
    )
    start = F.col("end") - F.col("length")
    blocks = F.sequence(_div(start, block_size), _div(F.col("end") - 1, block_size))
    is_scheduled = (F.col("length") > 0) & F.col("share").isNotNull()
    parts = with_offsets.withColumn(
        "block", F.explode_outer(F.when(is_scheduled, blocks))
    )
    parts = skew_aware_left_join(parts, schedule.drop("missing"), "stream", "block")
    part_start = F.greatest(start, block * block_size)
    part_end = F.least("end", (block + 1) * block_size)
    within_rare_quota = F.col("rare") & (
        part_start < F.col("share") * n_slots * block_size
    )
    return parts.select(
        "doc_id",
        "source",
        F.coalesce("share", F.lit(0.0)).alias("target_share"),
        "block",
        "release",
        "deadline",
        "slot",
        (part_start - block * block_size).alias("block_offset"),
        (part_start - start).alias("doc_offset"),
        (part_end - part_start).alias("length"),
        (is_scheduled & ((F.col("slot") < n_slots) | within_rare_quota)).alias(
            "selected"
        ),
    )


def _build_weights_df(
    docs: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    sources = F.lit(list(weights)).cast("array<string>").alias("source")
    values = (
        F.lit([float(w) for w in weights.values()])
        .cast("array<double>")
        .alias("weight")
    )
    return docs.sparkSession.range(1).select(F.inline(F.arrays_zip(sources, values)))


def _compute_source_shares(
    rows: DataFrame, weights: DataFrame, resolution: int
) -> DataFrame:
    """Compute ``stream``, ``share`` and ``rare`` for sources with positive length and weight."""
    weights = weights.filter(is_finite("weight") & (F.col("weight") > 0))
    weights = weights.groupBy(F.col("source").alias("name")).agg(
        F.max("weight").alias("weight")
    )
    source_lengths = (
        rows.groupBy("source").agg(F.sum("length").alias("length")).filter("length > 0")
    )
    sources = settle(
        source_lengths.join(weights, F.col("source").eqNullSafe(F.col("name")))
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 1
    share = F.col("weight") / total_weight
    is_rare = share * resolution * (1 + _TOLERANCE) < 1
    # Wrap the source in a struct to make the join key null-safe.
    stream = F.struct("source").alias("stream")
    return sources.select(stream, "length", share.alias("share"), is_rare.alias("rare"))


def _build_block_jobs(sources: DataFrame, block_size: Column) -> DataFrame:
    """Compute block releases and deadlines, adding a ``missing`` sentinel per non-rare source."""
    n_blocks = _ceil_div(F.col("length"), block_size)
    block = F.col("block")
    blocks = repeat_rows(
        sources, ["stream"], n_blocks + (~F.col("rare")).cast("int"), "block"
    )

    def to_slot_time(block_count: Column) -> Column:
        return F.least(F.try_divide(block_count, "share"), F.lit(float(_MAX_TIME)))

    return blocks.select(
        "stream",
        "block",
        F.floor(to_slot_time(block * (1 + _TOLERANCE))).alias("release"),
        F.ceil(to_slot_time((block + 1) * (1 - _TOLERANCE))).alias("deadline"),
        (block == n_blocks).alias("missing"),
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _div(dividend + divisor - 1, divisor)
