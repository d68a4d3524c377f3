"""Intermediate results that are deleted from the shared directory once no longer needed."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import get_shared_dir


class Workspace:
    """Temporary storage that keeps a job's disk usage from growing with each iteration.

    Each result is written to a new directory, and only those directories are ever deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._shared = get_shared_dir(spark)
        self._folders: dict[DataFrame | RDD, Callable[[], str | None]] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet. The result is readable until it is discarded."""
        path = f"{self._shared}/work-{uuid4().hex}"
        rows.write.parquet(path, mode="errorifexists", compression="zstd")
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized_df] = lambda: path
        return materialized_df

    def checkpoint(self, rdd: RDD) -> RDD:
        """Mark a new RDD to be checkpointed when it is first computed."""
        if rdd.is_checkpointed:
            raise ValueError(
                "the RDD already has a checkpoint, which is not this workspace's"
            )
        rdd.checkpoint()
        self._folders[rdd] = rdd.getCheckpointFile
        return rdd

    def discard(self, *results: DataFrame | RDD) -> None:
        """Delete the given results. Raise KeyError for any not owned by this workspace."""
        for result in results:
            if path := self._folders.pop(result)():
                hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                    path
                )
                hadoop_path.getFileSystem(
                    self._spark._jsc.hadoopConfiguration()
                ).delete(hadoop_path, True)

    def close(self) -> None:
        """Delete all remaining results."""
        self.discard(*self._folders)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()
