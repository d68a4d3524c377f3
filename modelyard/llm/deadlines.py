"""Earliest-deadline-first scheduling of unit-time jobs in Spark SQL, without iterating over slots.

The slots a set of jobs occupies depend only on release times, and no job waits for a lower-priority
one. The higher-priority half can therefore be scheduled independently, leaving the remaining slots
to the other half. Both halves are bisected recursively until each job has its own slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.llm.frames import settle
from modelyard.operators.ordered import OrderedGroups

# Releases sort before slots at the same time, because a job can run as soon as it is released.
_EVENT_ORDER = ("time", "is_slot", "rank")
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def assign_slots(jobs: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``slot`` to jobs with a ``release`` and a ``deadline``.

    The ``tiebreakers`` columns must uniquely identify a job.
    """
    ranked = (
        OrderedGroups.of(jobs, [], ["deadline", *tiebreakers], jvm_only=True)
        .accumulate("rank")
        .rows
    )
    ranked = settle(ranked.withColumn("rank", F.col("rank") - 1))
    releases = ranked.selectExpr("release AS time", "false AS is_slot", "rank")
    events = releases.unionByName(_find_occupied_slots(releases))

    # Compute each slot's job rank one bit at a time, starting with the most significant bit.
    bits = range(max(ranked.count() - 1, 0).bit_length())[::-1]
    high_bits = [bit for bit in bits if 4 << bit > runtime.TASK_ROWS]
    if high_bits:
        events = events.repartitionByRange(*_EVENT_ORDER)
        events = settle(events.withColumn("slice", F.spark_partition_id()))
    for bit in high_bits:
        events = _bisect_groups(events, bit, _across_slices)
    low_bits = bits[len(high_bits) :]
    events = runtime.repartition_for_parallelism(
        events.withColumn("slice", F.shiftright("rank", len(low_bits))), "slice"
    )
    for bit in low_bits:
        events = _bisect_groups(events, bit, _with_running_aggregate)
    slots = settle(events).filter("is_slot").selectExpr("rank", "time AS slot")
    return ranked.join(slots, "rank").drop("rank")


def _find_occupied_slots(releases: DataFrame) -> DataFrame:
    """Find the occupied slots by scheduling the jobs in FIFO order."""
    queue = (
        OrderedGroups.of(releases, [], ["time", "rank"], jvm_only=True)
        .accumulate("place")
        .rows
    )
    queue = queue.selectExpr(
        "*", "0 AS group", f"place div {runtime.TASK_ROWS} AS slice"
    )
    queue = _across_slices(queue, "lead", F.min, F.col("place") - F.col("time"))
    return queue.selectExpr("place - lead AS time", "true AS is_slot", "0L AS rank")


def _bisect_groups(
    events: DataFrame, bit: int, running_agg: Callable[..., DataFrame]
) -> DataFrame:
    """Set ``bit`` in a slot's rank if no job in its group's higher-priority half is pending."""
    step = F.expr(f"if(is_slot, -1, 1 - getbit(rank, {bit}))")
    events = events.withColumns({"group": F.shiftright("rank", bit + 1), "step": step})
    events = running_agg(events, "balance", F.sum, F.col("step"))
    events = running_agg(events, "lowest", F.min, F.col("balance") - F.col("step"))
    rank_expr = f"rank + if(balance < lowest, {1 << bit}L, 0) AS rank"
    return events.selectExpr("time", "is_slot", rank_expr, "slice")


def _with_running_aggregate(
    rows: DataFrame, name: str, total: Callable, value: Column
) -> DataFrame:
    """Add the running ``F.sum`` or ``F.min`` of a value within each group and slice."""
    window = (
        Window.partitionBy("slice", "group")
        .orderBy(*_EVENT_ORDER)
        .rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    return rows.withColumn(name, total(value).over(window))


def _across_slices(
    rows: DataFrame, name: str, total: Callable, value: Column
) -> DataFrame:
    """Add a running aggregate across all slices of each group. Slices must be in time order."""
    preceding = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    slices = rows.groupBy("slice", "group").agg(total(value).alias("carried"))
    slices = slices.withColumn("carried", total("carried").over(preceding))
    rows = _with_running_aggregate(rows, name, total, value).join(
        slices, ["slice", "group"]
    )
    merge_expr = (
        f"{name} + coalesce(carried, 0)"
        if total is F.sum
        else f"least({name}, carried)"
    )
    return settle(rows.withColumn(name, F.expr(merge_expr)).drop("carried"))
