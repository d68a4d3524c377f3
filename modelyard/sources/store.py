"""Versioned table storage: plain data files plus one commit record per version.

Spark's overwrite mode deletes before it writes, so an interrupted job would lose the table, and a
table cannot be rebuilt from itself. Here every write goes to a new directory and becomes visible
only once a commit record references it. Readers see the old or the new version, and nothing is
ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.functions.columns import sql_string_literal
from modelyard.runtime import create_literal_df, get_shared_dir
from modelyard.sources.folders import Folder

DEFAULT_PART = "all"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot: its directories by part name, schema and commit metadata."""

    number: int
    parts: Mapping[str, str]
    schema: StructType
    notes: Mapping[str, Any]


AuditHook = Callable[[str, Version], None]


@dataclass(frozen=True)
class Table:
    """A versioned table stored under one path.

    ``audit`` is called with the path and each new version just before the commit, and may raise to
    abort it. Writes use optimistic concurrency: if two writers start from the same version, the
    second to commit fails with FileExistsError.
    """

    spark: SparkSession
    path: str
    audit: AuditHook | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._commits.has("1.json")

    def version(self, version_number: int | None = None) -> Version:
        """Return a version's metadata, defaulting to the latest. Versions start at 1."""
        version_number = version_number or self._newest_number()
        if not self._commits.has(f"{version_number}.json"):
            raise FileNotFoundError(f"no committed table at {self.path}")
        record = self._commits.read_record(f"{version_number}.json")
        schema = StructType.fromJson(record["schema"])
        return Version(version_number, record["parts"], schema, record["notes"])

    def read(
        self, version_number: int | None = None, parts: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to the given parts."""
        return self._read(self.version(version_number), parts)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there are no commits."""
        return (
            self.read() if self.exists() else create_literal_df(self.spark, [], schema)
        )

    def replace(
        self, rows: DataFrame, folders_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Commit ``rows`` as the next version and return a DataFrame over the written files."""
        return self._replace(self._newest_number(), rows, folders_by, notes)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | str,
        **notes: Any,
    ) -> DataFrame:
        """Apply ``transform`` to the current rows and commit the result.

        A new table starts as an empty DataFrame with ``schema``. For an existing table, the write
        is skipped if ``transform`` returns the same DataFrame object it was given.
        """
        base_version = self._newest_number()
        current_df = (
            self.read(base_version)
            if base_version
            else create_literal_df(self.spark, [], schema)
        )
        updated_df = transform(current_df)
        return (
            current_df
            if base_version and updated_df is current_df
            else self._replace(base_version, updated_df, (), notes)
        )

    def clear(self, schema: str) -> None:
        """Commit an empty version."""
        self._commit(
            Version(self._newest_number() + 1, {}, StructType.fromDDL(schema), {})
        )

    def append(self, rows: DataFrame, part: str, replacing: Sequence[str] = ()) -> None:
        """Append ``rows`` as a named part and drop the parts listed in ``replacing``.

        Does nothing if the part already exists, so retries are idempotent.
        """
        base_version, parts = self._current_parts()
        if part not in parts:
            retained_parts = {
                name: folder for name, folder in parts.items() if name not in replacing
            }
            self._commit(
                Version(
                    base_version + 1,
                    {**retained_parts, part: self._write(rows)},
                    rows.schema,
                    {},
                )
            )

    def point_to(self, source: Table) -> None:
        """Commit a shallow clone of ``source``, which must be in the same parent directory."""
        version = source.version()
        name = source.path.rpartition("/")[2]
        parts = {part: f"../{name}/{folder}" for part, folder in version.parts.items()}
        self._commit(replace(version, number=self._newest_number() + 1, parts=parts))

    def folder_of(self, version: Version, part: str = DEFAULT_PART) -> str:
        """Return the path of a part's data directory."""
        folder = version.parts[part]
        if folder.startswith("../"):
            return self.path.rpartition("/")[0] + folder.removeprefix("..")
        return f"{self.path}/{folder}"

    def replace_parts(self, rows: DataFrame, partition_column: str) -> None:
        """Overwrite only the partitions present in ``rows``, in a single commit."""
        base_version, parts = self._current_parts()
        folder = self._write(rows, [partition_column])
        partition_dirs = Folder(self.spark, f"{self.path}/{folder}").names()
        new_parts = {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs
        }
        self._commit(
            Version(
                base_version + 1,
                {**parts, **new_parts},
                rows.drop(partition_column).schema,
                {},
            )
        )

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")

    def _newest_number(self) -> int:
        """Return the latest version number, or 0 if there are no commits.

        Version numbers are contiguous, so an exponential search avoids listing every commit.
        """
        latest, step = 0, 1
        while step:
            if self._commits.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _current_parts(self) -> tuple[int, Mapping[str, str]]:
        version_number = self._newest_number()
        return version_number, (
            self.version(version_number).parts if version_number else {}
        )

    def _replace(
        self,
        base_version: int,
        rows: DataFrame,
        folders_by: Sequence[str],
        notes: Mapping[str, Any],
    ) -> DataFrame:
        version = Version(
            base_version + 1,
            {DEFAULT_PART: self._write(rows, folders_by)},
            rows.schema,
            notes,
        )
        self._commit(version)
        return self._read(version)

    def _write(self, rows: DataFrame, folders_by: Sequence[str] = ()) -> str:
        folder = uuid4().hex
        rows.write.partitionBy(*folders_by).parquet(f"{self.path}/{folder}")
        return folder

    def _commit(self, version: Version) -> None:
        if self.audit:
            self.audit(self.path, version)
        schema = version.schema.jsonValue()
        record = {"parts": version.parts, "schema": schema, "notes": version.notes}
        self._commits.add_record(f"{version.number}.json", record)

    def _read(self, version: Version, parts: Sequence[str] | None = None) -> DataFrame:
        selected_parts = [
            name for name in version.parts if parts is None or name in parts
        ]
        if not selected_parts:
            return create_literal_df(self.spark, [], version.schema)
        folders = (self.folder_of(version, name) for name in selected_parts)
        return self.spark.read.schema(version.schema).parquet(*folders)


@dataclass(frozen=True)
class Store:
    """A root directory on shared storage and the catalog database its tables are registered in.

    Published table names are persisted in the directory and registered in the session catalog when
    the store is opened, so they are available across sessions even without a metastore.
    """

    spark: SparkSession
    root: str
    database: str = "modelyard"
    audit: AuditHook | None = None

    def __post_init__(self) -> None:
        # Use an absolute path: the catalog and registries would resolve a relative one incorrectly.
        object.__setattr__(self, "root", Folder(self.spark, self.root).absolute_path())
        for name in Folder(self.spark, f"{self.root}/published").names():
            self._enter(name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared directory."""
        name = f"modelyard_{uuid4().hex}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet. The name may contain slashes."""
        return Table(self.spark, f"{self.root}/{name}", self.audit)

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name``."""
        return f"{self.root}/{name}/{uuid4().hex}"

    def publish(self, rows: DataFrame, name: str, *aliases: str, **notes: Any) -> Table:
        """Write ``rows`` once and publish them under each name, replacing any existing table."""
        for table_name in (name, *aliases):
            self._catalog_location(table_name)
        table = self.files_of(name)
        table.replace(rows, **notes)
        for alias in aliases:
            self.files_of(alias).point_to(table)
        for table_name in (name, *aliases):
            self._enter(table_name)
        return table

    def files_of(self, name: str) -> Table:
        """Return the versioned table backing a published name."""
        return self.table(f"published/{name}")

    def catalog_name(self, name: str) -> str:
        """Return the qualified catalog name, sanitizing ``name`` to letters, digits and ``_``."""
        return f"{self.database}.{re.sub(r'[^0-9a-z]', '_', name.lower())}"

    def published(self, name: str) -> DataFrame:
        """Read a published table's latest version via the catalog, whichever session wrote it."""
        self._enter(name)
        self.spark.catalog.refreshTable(self.catalog_name(name))
        return self.spark.table(self.catalog_name(name))

    def _enter(self, name: str) -> None:
        """Register the external table at its latest version's location. Old files are retained."""
        table = self.files_of(name)
        qualified_name = self.catalog_name(name)
        if not table.exists():
            return
        version = table.version()
        folder = table.folder_of(version)
        location = self._catalog_location(name)
        if location == folder:
            return
        if location is None:
            root = sql_string_literal(self.root)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {root}"
            )
        elif (
            self.spark.table(qualified_name).schema.simpleString()
            == version.schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {sql_string_literal(folder)}"
            )
            return
        else:
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.catalog.createTable(
            qualified_name, folder, "parquet", version.schema
        )

    def _catalog_location(self, name: str) -> str | None:
        """Return the table's catalog location, if any. Raise ValueError if it is not external."""
        qualified_name = self.catalog_name(name)
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        metadata = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {qualified_name}").collect()
        )
        if metadata.get("Type") != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is not an external table; replacing it would lose data"
            )
        return metadata["Location"]
