"""Incremental sinks whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import materialize
from modelyard.sources.store import Table

# Number of parts in one tier that are compacted into a single part in the next tier.
FAN_IN = 8


def append_batch(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append ``combine(rows)``, unless this batch or a later one is already committed.

    Uses tiered compaction, so after n batches both the number of parts and the number of times
    each row has been rewritten are O(log n).
    """
    version = table.version() if table.exists() else None
    parts, batch_count = (
        (list(version.parts), version.number + 1) if version else ([], 1)
    )
    if parts and batch_id <= int(parts[-1]):
        return
    n_retained = len(parts)
    while batch_count % FAN_IN == 0:
        batch_count = batch_count // FAN_IN
        n_retained = n_retained - (FAN_IN - 1)
    if parts_to_compact := parts[n_retained:]:
        rows = rows.unionByName(table.read(parts=parts_to_compact))
    table.append(combine(rows), str(batch_id), replacing=parts_to_compact)


def overwrite_days(table: Table, rows: DataFrame) -> None:
    """Overwrite only the daily partitions present in ``rows``. ``dt`` may be any string."""
    table.replace_parts(rows.withColumn("day", F.md5("dt")), "day")


def upsert_counts(table: Table, updates_df: DataFrame, count_column: str) -> DataFrame:
    """Upsert increased running counts and return all rows of the affected daily partitions."""
    updates_df = materialize(updates_df)
    affected_parts = [
        row[0] for row in updates_df.select(F.md5("dt")).distinct().collect()
    ]
    if table.exists():
        combined_df = updates_df.unionByName(table.read(parts=affected_parts))
        updates_df = combined_df.groupBy(*combined_df.drop(count_column).columns).agg(
            F.max(count_column).alias(count_column)
        )
    overwrite_days(table, updates_df)
    return table.read(parts=affected_parts)
