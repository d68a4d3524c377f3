"""Lookup and update queries for the model registries written by previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import parse_run_timestamp
from modelyard.operators import registry
from modelyard.operators.accuracy import select_best_models
from modelyard.operators.metrics import CHALLENGER, evaluate_challenger
from modelyard.plans.forecasting import REGISTERED_TABLES, build_registry_entries
from modelyard.plans.projects import FRAUD, GROWTH, INCOME
from modelyard.queries.forecasting import external_model_leaderboard
from modelyard.queries.inputs import FORECAST_START, INCOME_DAYS, PAYMENT_DAYS, RUN_KEYS
from modelyard.runtime import materialize
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

PREDICTION_TIMESTAMP = "2022-07-09T06_00_00"


def _read_classifier_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.parse_histories(read_table(spark, data_dir, "classifier_registry"))


def _save_registry(registry_df: DataFrame) -> DataFrame:
    return (
        Store.scratch(registry_df.sparkSession).table("registry").replace(registry_df)
    )


def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the champion model for each project that is registered or has a pending run."""
    model_columns = ["train_job_id", "model_path"]
    champions = registry.get_champions(
        _read_classifier_registry(spark, data_dir), "project_name", model_columns
    )
    pending_projects = (
        read_table(spark, data_dir, "validation_scores")
        .select("project_name")
        .distinct()
    )
    return (
        pending_projects.join(champions, "project_name", "full")
        .fillna(0)
        .withColumn("cold_start", F.col("n_entries") == 0)
        .select(
            "project_name",
            "n_entries",
            "n_production",
            "cold_start",
            "src_run_dt",
            *model_columns,
        )
    )


def previous_dataset_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths and sizes of each production model's training and prediction datasets."""
    id_columns = {
        "card_transactions": FRAUD.id_column,
        "income_records": INCOME.id_column,
    }
    tables = {
        name: (read_table(spark, data_dir, name), column)
        for name, column in id_columns.items()
    }
    datasets = registry.production_datasets(_read_classifier_registry(spark, data_dir))
    return registry.dataset_sizes(datasets, tables)


def registry_training_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all pending training runs, add them to the registry, and save it."""
    scores = read_table(spark, data_dir, "validation_scores")
    job_id = F.concat_ws("-", *RUN_KEYS)
    runs = evaluate_challenger(scores, RUN_KEYS, "class_label").select(
        "project_name",
        parse_run_timestamp("run_stamp").alias("src_run_dt"),
        job_id.alias("train_job_id"),
        F.concat(F.lit("models/"), job_id).alias("model_path"),
        (F.col("best_model") == CHALLENGER).alias("won"),
    )
    valid_runs = materialize(runs).filter("src_run_dt IS NOT NULL")
    updated_df = _save_registry(
        registry.apply_training_runs(
            _read_classifier_registry(spark, data_dir), valid_runs
        )
    )
    return updated_df.select(
        "project_name", "src_run_dt", "train_job_id", "model_path", "tag"
    )


def registry_prediction_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a prediction run on the latest daily partition per project and save the registry."""
    is_fraud = F.col("project_name").startswith(FRAUD.project)
    path = F.when(is_fraud, f"card_transactions/dt={PAYMENT_DAYS[-1]}")
    path = path.otherwise(f"income_records/dt={INCOME_DAYS[-1]}")
    job_id = F.concat("project_name", F.lit(f"-pred-{PREDICTION_TIMESTAMP}"))
    return _save_registry(
        registry.record_prediction(
            _read_classifier_registry(spark, data_dir), path, job_id
        )
    ).select(
        "project_name",
        "src_run_dt",
        "train_job_id",
        "tag",
        "pred_bq_path",
        "pred_bq_paths",
        "pred_job_id",
        "pred_job_ids",
    )


def series_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each series' best external model to production and save the series registry."""
    best_models = select_best_models(
        external_model_leaderboard(spark, data_dir), "table_name", [GROWTH.metric]
    )
    paths = {
        kind: GROWTH.table_name(kind, FORECAST_START) for kind in REGISTERED_TABLES
    }
    new_entries = build_registry_entries(
        materialize(best_models), GROWTH, FORECAST_START, paths
    )
    entries = read_table(spark, data_dir, "series_registry")
    updated_df = _save_registry(
        registry.apply_series_winners(entries, new_entries, GROWTH.registry_rows)
    )
    return updated_df.select("sku", "src_run_dt", "tag", "model", "mape", "job_id")


def series_registry_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the registry with only the latest entries per series, and count the dropped rows."""
    entries = read_table(spark, data_dir, "series_registry")
    retained_df = materialize(
        registry.keep_latest_entries(entries, GROWTH.registry_rows)
    )
    _save_registry(retained_df.drop("position"))
    n_dropped = F.greatest(F.count("*") - GROWTH.registry_rows, F.lit(0)).alias(
        "n_dropped"
    )
    return retained_df.join(entries.groupBy("sku").agg(n_dropped), "sku").select(
        "sku",
        "position",
        "src_run_dt",
        "tag",
        "model",
        "mape",
        "wmape",
        "job_id",
        "n_dropped",
    )
