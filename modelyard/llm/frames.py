"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard import runtime
from modelyard.functions.columns import quoted
from modelyard.llm.words import text_chunks
from modelyard.operators.skew import skew_aware_left_join
from modelyard.sources.folders import Folder
from modelyard.sources.tables import ROW_GROUP_BYTES
from modelyard.sources.workspace import Workspace

# Keep Arrow batches small: each batch sent to Python is held in several off-heap copies.
SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
_SHUFFLE_CLEANUP = ("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
_STEP_SETTINGS = dict([SMALL_BATCHES, _SHUFFLE_CLEANUP])


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    path = f"{data_dir}/{name}.parquet"
    rows = spark.read.parquet(path)
    if 0 < (Folder(spark, path).single_file_bytes() or 0) <= ROW_GROUP_BYTES:
        return rows.repartition(spark.sparkContext.defaultParallelism)
    return rows


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quoted(name))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the given columns as ``doc_id`` (long) and ``text`` (string)."""
    selected = docs.select(
        quoted_col(id_col).cast("long"), quoted_col(text_col).cast("string")
    )
    return selected.toDF("doc_id", "text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing = {column.lower() for column in rows.columns}
    while name in existing:
        name += "_"
    return name


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def settle(rows: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Checkpoint rows to the shared directory and let Spark clean up the upstream shuffle files.

    Those files are never needed again, so a job's peak disk usage is that of its largest step.
    Pass a ``workspace`` to store temporary results there instead.
    """
    with runtime.configured(rows.sparkSession, _STEP_SETTINGS):
        # A DataFrame captures these settings at creation, so select("*") creates a new one.
        return (workspace.store if workspace else runtime.materialize)(rows.select("*"))


def attach(
    rows: DataFrame, join_key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join a (key, value) lookup table, adding the value as ``name`` (null if unmatched)."""
    key_col = unique_column_name(rows, f"{name}_key")
    joined = skew_aware_left_join(
        rows.withColumn(key_col, join_key), lookup.toDF(key_col, name), key_col
    )
    return joined.drop(key_col)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_text_udf(
    func: Callable[..., pa.Array], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF over chunks of bounded size, returning one struct per row."""

    def in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(c[rows] for c in columns)) for rows in text_chunks(columns[0])
        ]
        return pa.concat_arrays(results)

    udf = F.arrow_udf(in_chunks, StructType.fromDDL(schema))
    # Marked nondeterministic only to stop the optimizer from re-evaluating it in a later filter.
    return udf.asNondeterministic()(text.cast("string"), *extra_cols)


def sample_texts(rows: DataFrame, rate: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by ``text`` hash, each with probability ``rate``."""
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(2**53) / rate
    sampled = rows.filter(sample_key < 1).distinct()
    return runtime.repartition_for_parallelism(
        sampled.orderBy(sample_key, *rows.columns).limit(max_rows)
    )
