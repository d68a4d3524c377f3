"""Per-series forecasting: backtest drifted series, refit the best models, publish and register."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import is_date_sharded
from modelyard.functions.dates import Period, lookback_period
from modelyard.operators import forecasting, series
from modelyard.operators.accuracy import ERROR_METRICS
from modelyard.operators.comparison import compare
from modelyard.operators.drift import DriftPolicy, drift_report, retrain_decision
from modelyard.operators.forecasting import Models
from modelyard.operators.registry import (
    SERIES_SCHEMA,
    apply_series_winners,
    get_champions,
)
from modelyard.operators.series import SeriesLayout
from modelyard.plans.runs import JobSettings, Result, Run
from modelyard.runtime import (
    run_concurrently,
    configured,
    repartition_for_parallelism,
    union_all,
)
from modelyard.sources.store import Table

REGISTERED_METRICS = ("mape", "wmape")
REGISTERED_TABLES = ("train", "val", "prediction")
REFIT, REUSED = "refit", "reused"


@dataclass(frozen=True, kw_only=True)
class ForecastSettings(JobSettings):
    """Settings for a forecasting project.

    After ``preprocess`` the data must have the ``layout`` columns and the ``precedence`` columns
    used to deduplicate observations. ``skip_date_shards`` excludes series whose name ends in a
    date. Missing time steps are interpolated, unless a ``gap_value`` such as 0 is given.
    ``models`` maps each candidate model to its settings, in tie-breaking order. The series are
    fitted in ``waves`` equal batches, each committed separately, so a failure loses at most one.
    """

    import_query: str
    layout: SeriesLayout = SeriesLayout()
    precedence: Sequence[str] = ()
    skip_date_shards: bool = False
    gap_value: float | None = None
    history_months: int = 12
    horizon: int = 180
    min_length: int = 38
    models: Models = field(
        default_factory=lambda: {"smoothing": {}, "trend_season": {}}
    )
    metric: str = "mape"
    drift: DriftPolicy = DriftPolicy(category_threshold=1, numerical_drift=0.00001)
    registry_rows: int = 7
    waves: int = 1

    def __post_init__(self) -> None:
        super().__post_init__()
        forecasting.bind_models(self.models, self.layout)
        if self.metric not in ERROR_METRICS:
            raise ValueError(
                f"metric must be one of {ERROR_METRICS}, not {self.metric!r}"
            )
        for name in (
            "history_months",
            "horizon",
            "min_length",
            "registry_rows",
            "waves",
        ):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )


def build_registry_entries(
    winners: DataFrame,
    settings: ForecastSettings,
    started_at: datetime,
    paths: Mapping[str, str],
) -> DataFrame:
    """Convert leaderboard winners to registry entries with the run's metadata and table paths."""
    return winners.select(
        F.col(settings.layout.key).alias("sku"),
        F.lit(str(started_at)).cast("timestamp_ntz").alias("src_run_dt"),
        F.lit(settings.commit).alias("commit_short_sha"),
        "model",
        *REGISTERED_METRICS,
        *(F.lit(paths[kind]).alias(f"{kind}_bq_path") for kind in REGISTERED_TABLES),
        F.lit(settings.job_id(started_at)).alias("job_id"),
    )


class ForecastRun(Run):
    """Import, fill gaps, check drift per series, fit in batches, publish, register and export."""

    registry_schema = SERIES_SCHEMA
    settings: ForecastSettings

    def execute(self) -> DataFrame:
        """Run or resume the job. Returns the published historical values and forecasts."""
        self.step("import", self._import)
        self.step("prepare", self._prepare)
        self.step("drift", self._check)
        self.step("fit", self._fit)
        paths = self.step("publish", self._publish)
        self.step("register", lambda: self._register(paths))
        predictions = Table(self.spark, paths["prediction"]).read()
        self.step("export", lambda: self.export(predictions))
        return predictions

    @property
    def period(self) -> Period:
        """The date range of the history to import."""
        return lookback_period(self.run_date, self.settings.history_months)

    def _import(self) -> None:
        self.import_datasets({"import": self.settings.import_query}, self.period)

    def _prepare(self) -> None:
        settings = self.settings
        layout = self.settings.layout
        df = settings.preprocess(self.output("import").read())
        keyed_df = df.withColumn(layout.key, F.col(layout.key).cast("string"))
        if settings.skip_date_shards:
            keyed_df = keyed_df.filter(~is_date_sharded(layout.key))
        deduped_df = series.deduplicate_observations(
            keyed_df.filter(F.col(layout.key) != ""), layout, settings.precedence
        )
        filled_df = series.fill_gaps(
            deduped_df, layout, self.run_date, settings.gap_value
        )
        self.output("series").replace(
            series.pack_series(filled_df, layout, settings.min_length)
        )

    @cached_property
    def _serving(self) -> DataFrame:
        """The production registry entry for each series, with ``sku`` renamed to the series key."""
        columns = ["model", "train_bq_path", "val_bq_path"]
        champions = get_champions(self.registry.read(), "sku", columns).dropna()
        return champions.withColumnRenamed("sku", self.settings.layout.key)

    @cached_property
    def _earlier_runs(self) -> list[dict[str, Table]]:
        """The tables of the runs referenced by production entries, excluding expired runs."""
        run_refs = self._serving.select(
            "src_run_dt", "train_bq_path", "val_bq_path"
        ).distinct()
        runs = [
            {
                "board": self.store.files_of(
                    self.settings.table_name("board", started_at)
                ),
                "train": Table(self.spark, train_path),
                "val": Table(self.spark, val_path),
            }
            for started_at, train_path, val_path in run_refs.collect()
        ]
        return [run for run in runs if all(table.exists() for table in run.values())]

    def _previous(self, kinds: Sequence[str], series_df: DataFrame) -> DataFrame:
        """Read each given series' rows from the run that registered its production model."""
        key = self.settings.layout.key
        run_key = "train_bq_path"
        run_dfs = (
            run[kind].read().withColumn(run_key, F.lit(run["train"].path))
            for run in self._earlier_runs
            for kind in kinds
        )
        champions = self._serving.join(series_df, key, "left_semi")
        return (
            union_all(run_dfs)
            .join(champions, [key, run_key], "left_semi")
            .drop(run_key)
        )

    def _check(self) -> None:
        """Write the drift report, marking each series for refit or reuse.

        A backtest is reused if the series covers the same time steps, has not drifted and its
        production model is still a candidate.
        """
        layout = self.settings.layout
        policy = self.settings.drift
        key = layout.key
        series_df = self.output("series").read()
        report = series_df.select(key, "start")
        if not self._earlier_runs:
            cold_start_cols = {
                "action": F.lit(REFIT),
                "model": F.lit(None).cast("string"),
            }
            self.output("drift_report").replace(report.withColumns(cold_start_cols))
            return
        previous_df = self._previous(["train", "val"], series_df)
        comparison = compare(
            series_df.select(key, F.explode("history").alias(layout.value)),
            previous_df.select(key, layout.value),
            keys=[key],
            row_bound=2 * layout.most_steps(self.period),
        )
        decisions = retrain_decision(drift_report(comparison, policy), [key], policy)
        previous_starts = previous_df.groupBy(key).agg(
            F.min(layout.time).alias("previous_start")
        )
        for lookup_df in (
            decisions,
            previous_starts,
            self._serving.select(key, "model"),
        ):
            report = report.join(lookup_df, key, "left")
        is_stable = F.expr("start = previous_start AND p_rows = q_rows AND NOT retrain")
        action = F.when(
            is_stable & F.col("model").isin(list(self.settings.models)), REUSED
        )
        self.output("drift_report").replace(
            report.withColumn("action", action.otherwise(REFIT))
        )

    def _fit(self) -> None:
        """Fit the series with no stored result, in equal batches that are committed separately."""
        key = self.settings.layout.key
        n_batches = self.settings.waves
        results = self.output("results")
        key_hash = F.hash(key).alias("ticket")
        pending_df = self.output("drift_report").read().select(key, "action", "model")
        if results.exists():
            pending_df = pending_df.join(results.read(), key, "left_anti")
        probabilities = [batch / n_batches for batch in range(1, n_batches)]
        bounds = probabilities and pending_df.select(key_hash).approxQuantile(
            "ticket", probabilities, 0.01 / n_batches
        )
        for batch, (low, high) in enumerate(pairwise([-math.inf, *bounds, math.inf])):
            batch_df = (
                self.output("series")
                .read()
                .filter((key_hash > low) & (key_hash <= high))
            )
            with configured(self.spark, forecasting.FIT_SPARK_CONF):
                results.append(
                    self._results(batch_df.join(pending_df, key)),
                    part=f"{self.attempt}.{batch}",
                )

    def _results(self, batch_df: DataFrame) -> DataFrame:
        settings = self.settings
        layout = self.settings.layout
        models = self.settings.models
        refit_df = batch_df.filter(F.col("action") == REFIT).drop("model")
        best_models = forecasting.backtest(
            refit_df, layout, models, settings.train_size, settings.metric
        )
        if self._earlier_runs:
            reused_df = batch_df.filter(F.col("action") == REUSED)
            best_models = union_all(
                [best_models, repartition_for_parallelism(reused_df)]
            )
        forecast = forecasting.forecast_future(
            best_models, layout, models, settings.horizon
        )
        return forecast.withColumn("attempt", F.lit(self.attempt))

    def _publish(self) -> Result:
        layout = self.settings.layout
        results = self.output("results").read()
        refit_df, reused_df = (
            results.filter(F.col("action") == action) for action in (REFIT, REUSED)
        )
        tables = {
            "board": forecasting.leaderboard_rows(refit_df, layout),
            "train": forecasting.training_rows(refit_df, layout),
            "val": forecasting.validation_rows(refit_df, layout, self.settings.models),
        }
        if self._earlier_runs:
            for kind, df in tables.items():
                tables[kind] = union_all([df, self._previous([kind], reused_df)])
        tables["prediction"] = forecasting.prediction_rows(results, layout)
        writes = (partial(self.publish, kind, df) for kind, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def _register(self, paths: Result) -> None:
        best_models = Table(self.spark, paths["board"]).read().filter("is_best")
        entries = build_registry_entries(
            best_models, self.settings, self.started_at, paths
        )
        update_fn = partial(
            apply_series_winners, winners=entries, keep=self.settings.registry_rows
        )
        self.registry.update(update_fn, self.registry_schema)
