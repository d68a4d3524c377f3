"""Helpers for reading file streams and replaying stored tables through streaming jobs.

The jobs in this package return a configured writer. Start it with any trigger to keep it running,
or pass it to ``run_available_now`` on a schedule. Checkpoints are stored under the target table's
path, so a restarted job resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from modelyard.sources.folders import Folder
from modelyard.sources.store import Store, Table

BatchWriter = Callable[[DataFrame, int], object]


def read_inbox(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or any of its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    target: Table,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` for each micro-batch.

    The last batch may be reprocessed after a restart.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", f"{target.path}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    store: Store,
    rows: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job by feeding it stored rows, unchanged, in several batches.

    The job processes each batch and then stops, as it would on a schedule.
    """
    staging = Folder(store.spark, store.new_folder("staging"))
    batched_df = rows.withColumn(
        "delivery", F.monotonically_increasing_id() % n_batches
    )
    batched_df.write.partitionBy("delivery").parquet(staging.path)
    inbox = Folder(store.spark, store.new_folder("inbox"))
    inbox.create()
    writer = job(read_inbox(store.spark, inbox.path, rows.schema))
    for batch_index, partition_dir in enumerate(staging.names()):
        inbox.receive(f"{staging.path}/{partition_dir}", str(batch_index))
        run_available_now(writer)
