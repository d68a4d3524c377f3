"""Row numbers and running sums within groups of any size.

A window function processes each group in a single task, which fails for very large groups, such
as a full day of a feature or a third of a table. Large groups are therefore range-partitioned into
slices. Running sums are computed per slice and offset by the totals of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard import runtime
from modelyard.operators.skew import fits_broadcast

RunningSums = Mapping[str, Column]
Totals = Mapping[str, tuple[Callable[[Column], Column], Column]]
RowFilter = Callable[[DataFrame], DataFrame]

_SLICE = "_slice"
_SERIAL = "_serial"
_IS_SLICE_START = "_opens_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def largest_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    if not keys:
        return rows.count()
    largest = rows.groupBy(*keys).count().orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]
    _sliced: bool
    _sums_in_place: bool = False
    _keep: RowFilter | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        group_bound: int | None = None,
        n_groups: int = 1,
        jvm_only: bool = False,
        n_rows: int = 0,
        keep: RowFilter | None = None,
    ) -> OrderedGroups:
        """Group ``rows`` by ``keys`` and sort by ``order_by``, which must be unique within a group.

        ``group_bound`` is a guaranteed upper bound on the rows per group. If it fits in one task,
        plain window functions are used and range partitioning is skipped. The per-task limit is
        ten times higher when ``n_groups`` is at least the number of shuffle partitions.
        By default, running sums over slices are computed in Python without another shuffle;
        ``jvm_only`` uses a window function instead, at the cost of a second shuffle.
        ``n_rows``, if given, determines the number of slices. ``keep`` is a callback that persists
        the slices instead of checkpointing them, and implies ``jvm_only``.
        """
        fully_parallel = bool(keys) and n_groups >= runtime.get_shuffle_partition_count(
            rows.sparkSession
        )
        if group_bound is not None and group_bound <= runtime.TASK_ROWS * (
            10 if fully_parallel else 1
        ):
            return cls(
                (
                    runtime.repartition_for_parallelism(rows, *keys)
                    if fully_parallel
                    else rows
                ),
                keys,
                order_by,
                False,
            )
        n_slices = (
            [runtime.get_shuffle_partition_count(rows.sparkSession, n_rows)]
            if n_rows
            else []
        )
        partitioned_df = rows.repartitionByRange(*n_slices, *keys, *order_by)
        partitioned_df = partitioned_df.sortWithinPartitions(*keys, *order_by)
        position_cols = {
            _SLICE: F.spark_partition_id(),
            _SERIAL: F.monotonically_increasing_id(),
        }
        # Range boundaries are sampled, so materialize once to give every consumer the same slices.
        sliced_df = (keep or runtime.materialize)(
            partitioned_df.withColumns(position_cols)
        )
        return cls(sliced_df, keys, order_by, True, not (jvm_only or keep), keep)

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added by ``accumulate``."""
        return self._rows.drop(_SLICE, _SERIAL)

    def accumulate(
        self,
        number: str | None = None,
        running: RunningSums | None = None,
        totals: Totals | None = None,
    ) -> OrderedGroups:
        """Add row numbers, running sums and group-level aggregates.

        ``number`` names the 1-based row number column. ``running`` maps output names to non-null
        integer expressions, summed up to and including the current row. ``totals`` maps output
        names to an aggregate (``F.sum``, ``F.min`` or ``F.max``) and the expression to apply it to
        over the whole group.
        """
        if self._sliced:
            return self._across_slices(number, running or {}, totals or {})
        return replace(
            self, _rows=self._within_task(number, running or {}, totals or {})
        )

    def _within_task(
        self, number: str | None, running: RunningSums, totals: Totals
    ) -> DataFrame:
        group_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        running_window = group_window.rowsBetween(_FIRST, 0)
        full_window = group_window.rowsBetween(_FIRST, _LAST)
        new_cols = {
            name: F.sum(value).over(running_window) for name, value in running.items()
        }
        new_cols |= {
            name: agg_fn(value).over(full_window)
            for name, (agg_fn, value) in totals.items()
        }
        if number:
            new_cols[number] = F.row_number().over(group_window).cast("long")
        return self._rows.withColumns(new_cols)

    def _across_slices(
        self, number: str | None, running: RunningSums, totals: Totals
    ) -> OrderedGroups:
        slice_keys = [_SLICE, *self._keys]
        slice_stats_df = self._rows.groupBy(*slice_keys).agg(
            F.count("*").alias("_size"),
            F.min(_SERIAL).alias(_SERIAL),
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items()),
        )
        # For each group, this window processes at most one row per shuffle partition.
        group_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        running_window = group_window.rowsBetween(_FIRST, 0)
        full_window = group_window.rowsBetween(_FIRST, _LAST)
        offsets = {
            name: F.sum(name).over(running_window) - F.col(name) for name in running
        }
        offsets |= {
            name: agg_fn(F.col(name)).over(full_window)
            for name, (agg_fn, _) in totals.items()
        }
        if number:
            offsets[number] = (
                F.sum("_size").over(running_window)
                - F.col("_size")
                - F.col(_SERIAL)
                + 1
            )
        slice_stats_df = slice_stats_df.select(
            *(F.col(name).alias(f"_of_{name}") for name in slice_keys),
            F.col(_SERIAL).alias(_IS_SLICE_START),
            *(offset.alias(name) for name, offset in offsets.items()),
        )
        slice_stats_df = (self._keep or runtime.materialize)(slice_stats_df)
        can_broadcast = fits_broadcast(slice_stats_df)
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in slice_keys
        ]
        df = self._rows.join(
            slice_stats_df.hint("broadcast" if can_broadcast else "merge"),
            join_condition,
            "left",
        )
        df = df.drop(*(f"_of_{name}" for name in slice_keys))

        # Only a broadcast join preserves the existing partitioning and sort order.
        in_place = self._sums_in_place and can_broadcast
        if in_place and running:
            sum_cols = {
                f"_own_{name}": value.cast("long") for name, value in running.items()
            }
            df = df.withColumns(
                {**sum_cols, _IS_SLICE_START: F.col(_IS_SLICE_START) == F.col(_SERIAL)}
            )
            df = df.mapInArrow(partial(_sum_within_slices, list(sum_cols)), df.schema)
            local_values = {name: F.col(f"_own_{name}") for name in running}
        else:
            slice_window = (
                Window.partitionBy(*slice_keys)
                .orderBy(*self._order)
                .rowsBetween(_FIRST, 0)
            )
            local_values = {
                name: F.sum(value).over(slice_window) for name, value in running.items()
            }
        local_values |= {number: F.col(_SERIAL)} if number else {}
        df = df.withColumns(
            {name: F.col(name) + value for name, value in local_values.items()}
        )
        df = df.drop(_IS_SLICE_START, *(f"_own_{name}" for name in running))
        return replace(self, _rows=df, _sums_in_place=in_place)


def _sum_within_slices(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the named columns with running sums that reset at the start of each slice."""
    carry = dict.fromkeys(names, 0)
    for batch in batches:
        is_start = np.append(True, batch[_IS_SLICE_START])
        start_indices = np.maximum.accumulate(is_start * np.arange(len(is_start)))
        for name in names:
            values = np.append(carry[name], batch[name])
            cumulative = values.cumsum()
            running_sums = (cumulative - (cumulative - values)[start_indices])[1:]
            carry[name] = running_sums[-1]
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(running_sums)
            )
        yield batch
