"""Incremental maintenance of category mappings and time series tables from streams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators.encoding import MAPPING_SCHEMA, encode, extend_mapping
from modelyard.operators.series import SeriesLayout, deduplicate_observations
from modelyard.sources.store import Table
from modelyard.streaming.inbox import build_foreach_batch_writer
from modelyard.streaming.sinks import append_batch


def encode_stream(
    stream: DataFrame,
    features: Sequence[str],
    mapping_table: Table,
    encoded_table: Table,
) -> DataStreamWriter:
    """Append encoded rows to ``encoded_table``, adding unseen categories to ``mapping_table``.

    The mapping is committed before the rows that use it, so every stored code can be decoded. A
    retried batch reuses the existing codes.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        mapping_df = mapping_table.update(
            lambda current_df: extend_mapping(current_df, rows, features),
            MAPPING_SCHEMA,
        )
        append_batch(encoded_table, encode(rows, mapping_df, features), batch_id)

    return build_foreach_batch_writer(stream, encoded_table, write_batch)


@dataclass(frozen=True)
class LatestValueTable:
    """A merge-on-read table with one value per series and time step, stored as deduplicated deltas.

    Each batch writes only its own rows. Reads and compaction apply the same precedence rules to old
    and new rows, so neither batch order nor a repeated batch changes the result.
    """

    deltas: Table
    layout: SeriesLayout
    precedence: Sequence[str] = ()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch of observations. Batch IDs must be increasing."""
        observations_df = rows.select(*self.layout.columns, *self.precedence)
        append_batch(self.deltas, observations_df, batch_id, self._settled)

    def follow(self, stream: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts each micro-batch. The table itself is the only state."""
        return build_foreach_batch_writer(stream, self.deltas, self.upsert)

    def read(self, schema: str) -> DataFrame:
        """Return current values, or an empty DataFrame with ``schema`` before the first batch."""
        return self._settled(self.deltas.read_or_empty(schema))

    def _settled(self, rows: DataFrame) -> DataFrame:
        return deduplicate_observations(rows, self.layout, self.precedence)
