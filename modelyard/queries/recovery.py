"""Fault injection queries: fail a job between a table write and its commit, resume, and report."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.plans.classification import TrainingRun
from modelyard.plans.forecasting import REGISTERED_TABLES, ForecastRun
from modelyard.plans.projects import FRAUD, GROWTH
from modelyard.queries import inputs
from modelyard.queries.inputs import FORECAST_START, SERIES_PERIOD
from modelyard.runtime import union_all
from modelyard.sources.store import Store, Version


class Stopped(Exception):
    """Raised to simulate a job failure."""


def with_commit_failure(
    store: Store, table_name: str, version_number: int = 1
) -> Store:
    """Return a copy of the store that raises ``Stopped`` before committing the given version."""

    def fail_before_commit(path: str, version: Version) -> None:
        if path.endswith(f"/{table_name}") and version.number == version_number:
            raise Stopped(path)

    return replace(store, audit=fail_before_commit)


def training_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a fraud training run at its snapshot step, rerun twice, and return one row per step."""
    store = Store.scratch(spark)
    sources = inputs.sources(spark, data_dir, "card_transactions")
    settings = replace(FRAUD, balance=None)
    run_date = "2022-06-16"
    started_at = inputs.nightly_start(run_date)
    failing_store = with_commit_failure(store, settings.table_name("train", started_at))
    for attempt_store in (failing_store, store, store):
        run = TrainingRun(attempt_store, sources, settings, run_date, started_at)
        with suppress(Stopped):
            run.execute()
    outputs = {step: run.output(step) for step in ("import", "preprocess", "split")}
    row_counts = union_all(
        table.read().agg(F.lit(step).alias("step"), F.count("*").alias("n_rows"))
        for step, table in (outputs | {"register": run.registry}).items()
    )
    return (
        run.completions()
        .groupBy("step")
        .agg(
            F.min("attempt").alias("finished_in"),
            F.count("*").cast("int").alias("completions"),
        )
        .join(row_counts, "step", "left")
    )


def forecast_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a forecasting run after its first batch, resume it, and count the rows per series."""
    store = Store.scratch(spark)
    sources = inputs.snapshot_sources(spark, data_dir)
    with suppress(Stopped):
        failing_store = with_commit_failure(store, "results", 2)
        settings = replace(GROWTH, waves=2)
        ForecastRun(
            failing_store, sources, settings, SERIES_PERIOD.end, FORECAST_START
        ).execute()
    run = ForecastRun(store, sources, GROWTH, SERIES_PERIOD.end, FORECAST_START)
    run.execute()
    train, val, prediction = (
        store.published(GROWTH.table_name(k)) for k in REGISTERED_TABLES
    )
    dfs_by_kind = {
        "train": train,
        "val": val,
        "forecast": prediction.filter(F.col("snapshot_date") > SERIES_PERIOD.end),
        "registry": run.registry.read().selectExpr("sku AS table_name"),
    }
    combined_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    totals = combined_df.groupBy("table_name").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
            for kind in dfs_by_kind
        ),
        F.sum("row_count").alias("value_sum"),
    )
    return totals.join(
        run.output("results").read().select("table_name", "attempt"), "table_name"
    )
