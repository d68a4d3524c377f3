"""Base classes for all jobs: settings, resumable steps, table naming and the model registry."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.dates import Period, as_date, format_run_timestamp
from modelyard.operators.registry import apply_training_runs, get_champions
from modelyard.runtime import run_concurrently, create_literal_df
from modelyard.sources.exports import ExportHook
from modelyard.sources.folders import Folder
from modelyard.sources.imports import Sources, import_dataset, run_statement
from modelyard.sources.store import Store, Table

RUNNERS = ("prod", "dev")

Result = dict[str, Any]

_log = logging.getLogger(__name__)


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is. This is the default ``preprocess`` hook."""
    return rows


@dataclass(frozen=True, kw_only=True)
class JobSettings:
    """Settings common to all jobs.

    ``runner`` separates development tables from production tables. ``statements`` are SQL
    statements that prepare tables before the import, and ``preprocess`` is a user-defined
    transformation applied after it. ``export`` is called last, with the predictions and run date.
    """

    project: str
    runner: str = "prod"
    commit: str = ""
    train_size: float = 0.8
    statements: Sequence[str] = ()
    preprocess: Callable[[DataFrame], DataFrame] = unchanged
    export: ExportHook | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z0-9]+(-[a-z0-9]+)*", self.project):
            raise ValueError(
                f"project must be lower-case words joined by '-': {self.project!r}"
            )
        if self.runner not in RUNNERS:
            raise ValueError(f"runner must be one of {RUNNERS}, not {self.runner!r}")
        if not 0 < self.train_size < 1:
            raise ValueError(
                f"train_size must lie between 0 and 1, not {self.train_size}"
            )

    def job_id(self, started_at: datetime, prefix: str = "") -> str:
        """Return the job ID for the run with the given start time."""
        return f"{self.project}-{prefix}{format_run_timestamp(started_at)}"

    def table_name(self, kind: str, started_at: datetime | None = None) -> str:
        """Return the name of the latest ``kind`` table, or of one run's if given its start time."""
        base_name = f"{self.runner}_{kind}_{self.project}"
        return (
            f"{base_name}_{format_run_timestamp(started_at)}"
            if started_at
            else base_name
        )


class Run:
    """One run of a job. Subclasses define ``execute`` as a sequence of ``step`` calls.

    A run is identified by its project and start time, which defaults to the current UTC time. To
    resume an interrupted run, recreate it with the same ``started_at``: completed steps are
    skipped, and partial writes from an incomplete step are never visible.
    """

    registry_schema: str
    job_prefix = ""

    def __init__(
        self,
        store: Store,
        sources: Sources,
        settings: JobSettings,
        run_date: date | str,
        started_at: datetime | None = None,
    ) -> None:
        self.store = store
        self.spark = store.spark
        self.sources = sources
        self.settings = settings
        self.run_date = as_date(run_date)
        start = started_at or datetime.now(timezone.utc)
        self.started_at = start.replace(microsecond=0, tzinfo=None)
        self.job_id = settings.job_id(self.started_at, self.job_prefix)
        self._home = f"runs/{settings.runner}/{self.job_id}"
        self._steps = Folder(self.spark, f"{store.root}/{self._home}/log/steps")
        self.attempt = self._begin_attempt()
        self.registry = store.table(settings.table_name("registry"))
        if not self.registry.exists():
            self.reset_registry()

    def _begin_attempt(self) -> int:
        attempts = Folder(self.spark, f"{self.store.root}/{self._home}/log/attempts")
        record = {"run_date": str(self.run_date)}
        attempt_number = len(attempts.names()) + 1
        if attempt_number > 1 and attempts.read_record("1.json") != record:
            raise ValueError(
                f"{self.job_id} was started for another run date than {self.run_date}"
            )
        attempts.add_record(f"{attempt_number}.json", record)
        return attempt_number

    def reset_registry(self) -> None:
        """Clear the project's registry to force a cold start. Earlier versions remain readable."""
        self.registry.clear(self.registry_schema)

    def step(self, name: str, action: Callable[[], Result | None]) -> Result:
        """Run a step unless an earlier attempt completed it. Returns its small logged result."""
        for filename in self._steps.names():
            if filename.startswith(f"{name}."):
                return self._steps.read_record(filename)["result"]
        _log.info("%s, attempt %d: %s", self.job_id, self.attempt, name)
        record = {"step": name, "attempt": self.attempt, "result": action() or {}}
        self._steps.add_record(f"{name}.{self.attempt}.json", record)
        return record["result"]

    def completions(self) -> DataFrame:
        """Return the run log, with one row of ``step`` and ``attempt`` per step completion."""
        return self.spark.read.schema("step string, attempt int").json(self._steps.path)

    def output(self, name: str) -> Table:
        """Return this run's output table with the given name."""
        return self.store.table(f"{self._home}/{name}")

    def import_datasets(self, queries: Mapping[str, str], period: Period) -> None:
        """Run the setup statements, then write each query's result to its named output table."""
        for statement in self.settings.statements:
            run_statement(self.spark, statement, self.sources)
        imports = (
            partial(import_dataset, self.output(name), query, self.sources, period)
            for name, query in queries.items()
        )
        run_concurrently(self.spark, *imports)

    def new_model_path(self) -> str:
        """Return a unique model directory, so that a partially saved model is never loaded."""
        return self.store.new_folder(f"models/{self.job_id}")

    def publish(self, kind: str, rows: DataFrame) -> str:
        """Publish rows as this run's dated table and as the latest table. Returns their path."""
        names = self.settings.table_name(
            kind, self.started_at
        ), self.settings.table_name(kind)
        return self.store.publish(rows, *names, run_date=str(self.run_date)).path

    def export(self, predictions: DataFrame) -> None:
        """Pass the predictions to the export hook, if one is configured."""
        if self.settings.export:
            self.settings.export(predictions, self.run_date)

    def read_or_like(self, path: str | None, current_df: DataFrame) -> DataFrame:
        """Read the table at ``path``, or return an empty DataFrame with ``current_df``'s schema."""
        if not path:
            return create_literal_df(self.spark, [], current_df.schema)
        return Table(self.spark, path).read_or_empty(current_df.schema)

    def outcome(self, results: Result, schema: str) -> DataFrame:
        """Return the run date and step results as one row, null where a step did not run."""
        struct = StructType.fromDDL(schema)
        values = {**results, "run_date": self.run_date}
        return create_literal_df(
            self.spark, [[values.get(name) for name in struct.names]], struct
        )


class ChampionChallengerRun(Run):
    """A run of a project that has a single production model, which challengers may replace."""

    def champion(self) -> Row | None:
        """Return the current production entry from the registry, or None if there is none."""
        registry = self.registry.read()
        value_cols = registry.drop("project_name", "src_run_dt").columns
        # Sort model paths first so that tie-breaking is consistent with other registry lookups.
        columns = sorted(value_cols, key=lambda name: not name.endswith("model_path"))
        return (
            get_champions(registry, "project_name", columns)
            .filter("n_production > 0")
            .first()
        )

    def own_entry(self) -> Row | None:
        """Return this run's registry entry, or None if it is not registered yet."""
        return self.registry.read().filter(F.col("train_job_id") == self.job_id).first()

    def register(self, won: bool, **fields: str | int) -> None:
        """Add this run's model to the registry. This operation is idempotent."""
        entry = create_literal_df(
            self.spark,
            [
                (
                    self.settings.project,
                    self.started_at,
                    self.job_id,
                    self.settings.commit,
                    won,
                )
            ],
            "project_name string, src_run_dt timestamp_ntz, train_job_id string, "
            "commit_short_sha string, won boolean",
        ).withColumns({name: F.lit(value) for name, value in fields.items()})
        self.registry.update(
            lambda rows: apply_training_runs(rows, entry), self.registry_schema
        )
