"""Spark session setup, checkpointing, and the size thresholds used to plan operator execution."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum rows from one group that a single task processes. Larger groups are split.
TASK_ROWS = 100_000
# Target rows per partition for a shuffle of known size. Bounds per-task sorts and aggregations.
SHUFFLE_ROWS = 250_000
# Maximum measured size of a broadcast table, in bytes. Larger tables are shuffled.
BROADCAST_BYTES = 32 * 1024 * 1024

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication state retains every processed ID and would not fit on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A job runs a hundred or so small queries; these settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended settings and any caller overrides."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("modelyard")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for DataFrames built and evaluated in this context."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder for the life of the process. A
    cluster without it is an error, because a machine's own disk is lost with the machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="modelyard-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_shuffle_partition_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the configured shuffle partition count, scaled up for core count and ``n_rows``."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(
        spark.sparkContext.defaultParallelism,
        configured_partitions,
        math.ceil(n_rows / SHUFFLE_ROWS),
    )


def get_fit_partition_count(
    spark: SparkSession, n_rows: int, fewest_rows: int, most_rows: int
) -> int:
    """Return the partition count for an iterative fit: one per core, subject to the row bounds."""
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_rows // fewest_rows
    )
    return max(2, target_partitions, math.ceil(n_rows / most_rows))


def repartition_for_parallelism(
    rows: DataFrame, *keys: str, n_rows: int = 0
) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores, by key or round-robin.

    A subsequent window or aggregation on the same keys reuses this shuffle. Pass ``n_rows``, the
    number of rows the tasks will process, to scale the partition count and keep task size bounded.
    """
    return rows.repartition(
        get_shuffle_partition_count(rows.sparkSession, n_rows), *keys
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
