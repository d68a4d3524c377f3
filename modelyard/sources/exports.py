"""Export predictions to downstream systems as Parquet, CSV or JSON files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.runtime import run_concurrently, materialize
from modelyard.sources.folders import Folder

# Options that preserve whitespace, quotes, line breaks and empty strings on a round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Schema sidecar file in each export directory. The leading underscore makes file readers skip it.
SCHEMA_FILENAME = "_schema.json"

ExportHook = Callable[[DataFrame, date], None]


@dataclass(frozen=True)
class FileExport:
    """Export hook that applies an optional transform and writes predictions by run date.

    Plain data files are staged, then moved to ``<root>/<format>/<run date>`` once complete.
    Re-exporting a date replaces only that directory. Nothing is deleted: the previous export is
    archived under ``<root>/_replaced``, and an existing non-export directory raises an error.
    """

    root: str
    formats: Sequence[str] = ("parquet",)
    transform: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self) -> None:
        if not self.formats or set(self.formats) - set(FORMAT_OPTIONS):
            raise ValueError(
                f"formats must be among {sorted(FORMAT_OPTIONS)}, not {self.formats}"
            )

    def __call__(self, predictions: DataFrame, run_date: date) -> None:
        spark = predictions.sparkSession
        export_df = self.transform(predictions) if self.transform else predictions
        if len(self.formats) > 1:
            export_df = materialize(export_df)
        run_concurrently(
            spark,
            *(partial(self._write, export_df, fmt, run_date) for fmt in self.formats),
        )

    def folder(self, file_format: str, run_date: date) -> str:
        """Return the export directory for the given format and run date."""
        return f"{self.root}/{file_format}/{run_date}"

    def read(self, spark: SparkSession, file_format: str, run_date: date) -> DataFrame:
        """Read an export using the schema saved at write time."""
        export_dir = Folder(spark, self.folder(file_format, run_date))
        schema = StructType.fromJson(export_dir.read_record(SCHEMA_FILENAME))
        return spark.read.load(
            export_dir.path, file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def _write(self, rows: DataFrame, file_format: str, run_date: date) -> None:
        spark = rows.sparkSession
        export_id = f"{file_format}-{run_date}-{uuid4().hex}"
        format_dir = Folder(spark, f"{self.root}/{file_format}")
        export_dir = Folder(spark, self.folder(file_format, run_date))
        if format_dir.has(str(run_date)) and not export_dir.has(SCHEMA_FILENAME):
            raise FileExistsError(f"{export_dir.path} is not an earlier export")
        staging_dir = Folder(spark, f"{self.root}/_drafts/{export_id}")
        rows.write.save(staging_dir.path, file_format, **FORMAT_OPTIONS[file_format])
        staging_dir.add_record(SCHEMA_FILENAME, rows.schema.jsonValue())
        if export_dir.has(SCHEMA_FILENAME):
            Folder(spark, f"{self.root}/_replaced").receive(export_dir.path, export_id)
        format_dir.receive(staging_dir.path, str(run_date))
