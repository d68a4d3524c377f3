"""List directories and read and write small JSON records through the Hadoop FileSystem API."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._entry(name))

    def single_file_bytes(self) -> int | None:
        """Return the file size in bytes, or ``None`` if the path is a directory."""
        status = self._files.getFileStatus(self._root)
        return status.getLen() if status.isFile() else None

    def read_record(self, name: str) -> dict[str, Any]:
        """Read a JSON record written by ``add_record``."""
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically. Raise ``FileExistsError`` if ``name`` already exists."""
        temp_name = f".{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.receive(f"{self.path}/{temp_name}", name)

    def receive(self, source_path: str, name: str) -> None:
        """Move a completed file or directory into this directory as ``name`` in a single rename."""
        self.create()
        if self.has(name) or not self._files.rename(
            self._hadoop_path(source_path), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self._root, name)
