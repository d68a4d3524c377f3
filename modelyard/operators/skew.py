"""Joins and row expansion that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from modelyard import runtime

# Keys above this fraction of the rows are salted, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001

_INDEX_ENTRY_BYTES = 48


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size, including nested values and an index entry per row."""
    row_bytes = _content_bytes(F.struct("*"), df.schema) + _INDEX_ENTRY_BYTES
    return df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0


def _content_bytes(value: Column, data_type: DataType) -> Column | int:
    """Return a value's size in bytes beyond its 8-byte slot, as an ``int`` for fixed-size types."""
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value).cast("long"), F.lit(0))
    if isinstance(data_type, StructType):
        field_sizes = (
            _content_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, 8 + 8 * len(data_type))
    if not isinstance(data_type, ArrayType):
        return 0
    element_bytes = _content_bytes(value[0], data_type.elementType)
    if isinstance(element_bytes, int):
        total = F.array_size(value).cast("long") * (8 + element_bytes)
    else:
        sizes = F.transform(
            value, lambda element: _content_bytes(element, data_type.elementType)
        )
        total = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda acc, size: acc + 8 + size
        )
    return F.coalesce(total + 16, F.lit(0))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame's measured size is within the broadcast limit."""
    return measure_size_bytes(df) <= runtime.BROADCAST_BYTES


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, known_to_fit: bool = False
) -> DataFrame:
    """Left-join potentially skewed rows to a lookup table with one row per join key.

    The lookup table is broadcast if it fits. Otherwise, hot keys are salted to spread their rows
    across tasks, and the matching lookup rows are replicated for each salt value.
    """
    if known_to_fit or fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    key_hash = F.xxhash64(*keys)
    is_hot_key = key_hash.isin(
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    n_salts = runtime.get_shuffle_partition_count(rows.sparkSession)
    salted_rows = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % n_salts).otherwise(0)
    )
    max_salt = F.when(is_hot_key, n_salts - 1).otherwise(0)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    # Force a sort-merge join, or Spark might broadcast the lookup based on its compressed size.
    return salted_rows.join(salted_lookup.hint("merge"), [*keys, "_salt"], "left").drop(
        "_salt"
    )


def repeat_rows(
    rows: DataFrame, id_columns: Sequence[str], n_copies: Column, index_column: str
) -> DataFrame:
    """Repeat each row with a 0-based copy index, splitting large repeat counts across tasks."""
    block_size = F.lit(runtime.TASK_ROWS).cast("long")
    with_counts = rows.withColumn("_times", n_copies.cast("long")).filter("_times > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, block_size)
    blocks = runtime.repartition_for_parallelism(
        with_counts.withColumn("_start", F.explode(starts)), *id_columns, "_start"
    )
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + block_size, "_times") - 1
    )
    return blocks.withColumn(index_column, F.explode(copy_indices)).drop(
        "_times", "_start"
    )
