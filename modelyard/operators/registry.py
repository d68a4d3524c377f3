"""Model registry schemas and state transitions, implemented as pure DataFrame transformations.

A registry has one row per trained model. The row tagged production is the champion of its project
or series; all others are archived.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import parse_string_list
from modelyard.runtime import union_all

PRODUCTION, ARCHIVED = "production", "archived"

CLASSIFIER_SCHEMA = (
    "project_name string, src_run_dt timestamp_ntz, tag string, commit_short_sha string, "
    "model_path string, train_bq_path string, train_job_id string, pred_bq_path string, "
    "pred_bq_paths array<string>, pred_job_id string, pred_job_ids array<string>"
)
SERIES_SCHEMA = (
    "sku string, src_run_dt timestamp_ntz, tag string, commit_short_sha string, model string, "
    "mape double, wmape double, train_bq_path string, val_bq_path string, "
    "prediction_bq_path string, job_id string"
)
RECOMMENDER_SCHEMA = (
    "project_name string, src_run_dt timestamp_ntz, tag string, commit_short_sha string, "
    "user_bq_path string, catalog_bq_path string, train_bq_path string, train_job_id string, "
    "retrieval_model_path string, ranking_model_path string, user_vocabulary_path string, "
    "catalog_vocabulary_path string, embedding_dimension int"
)
HISTORIES = ("pred_bq_paths", "pred_job_ids")
DATASET_PATHS = {"train": "train_bq_path", "pred": "pred_bq_path"}


def _is_production() -> Column:
    return F.col("tag") == PRODUCTION


def _latest_production_entry(columns: Sequence[str]) -> Column:
    """Select the latest production entry with an aggregate, reducing hot keys before the shuffle."""
    return F.max(F.when(_is_production(), F.struct("src_run_dt", *columns)))


def get_champions(registry: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each key's ``n_entries``, ``n_production`` and champion ``src_run_dt`` and columns.

    The champion is the latest production row. Ties are broken by ``columns``, in descending order.
    """
    return (
        registry.groupBy(key)
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(_is_production()).alias("n_production"),
            _latest_production_entry(columns).alias("champion"),
        )
        .select(key, "n_entries", "n_production", "champion.*")
    )


def production_datasets(registry: DataFrame) -> DataFrame:
    """Return the champion's ``path`` for each project and ``dataset`` (training or prediction)."""
    paths = [
        _latest_production_entry([c])[c].alias(dataset)
        for dataset, c in DATASET_PATHS.items()
    ]
    latest_paths = registry.groupBy("project_name").agg(*paths)
    return latest_paths.unpivot("project_name", list(DATASET_PATHS), "dataset", "path")


def extract_partition_date(path: Column, table: str) -> Column:
    """Extract the date from a ``<table>/dt=<date>`` path, or return null for any other path."""
    prefix = f"{table}/dt="
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1)))


def dataset_sizes(
    datasets: DataFrame, tables: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Add ``n_rows``, ``n_ids`` and ``cold_start`` for the date partition at each ``path``.

    ``tables`` maps table names to (DataFrame, ID column) pairs. Unknown paths are treated as empty.
    """
    path_id_dfs = (
        df.select(F.concat(F.lit(f"{name}/dt="), "dt"), id_column).toDF("path", "id")
        for name, (df, id_column) in tables.items()
    )
    sizes = (
        union_all(path_id_dfs)
        .join(datasets, "path", "left_semi")
        .groupBy("path")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_ids"))
    )
    with_sizes = datasets.join(sizes, "path", "left").fillna(0, ["n_rows", "n_ids"])
    return with_sizes.select(
        *datasets.columns, "n_rows", "n_ids", F.expr("n_rows = 0 AS cold_start")
    )


def parse_histories(registry: DataFrame) -> DataFrame:
    """Parse a classifier registry's prediction history columns from JSON strings into arrays."""
    return registry.withColumns({name: parse_string_list(name) for name in HISTORIES})


def apply_training_runs(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Register evaluated training runs as if they were applied in chronological order.

    ``runs`` has registry columns and ``won``. Each project's latest winning run is promoted to
    production and its other rows are archived. If a new project has no winning run, its first run
    is promoted. Runs that are already registered are skipped.
    """
    project_key = "project_name"
    new_runs = runs.join(registry, [project_key, "train_job_id"], "left_anti")
    run_order = F.struct("src_run_dt", "train_job_id")
    existing_projects = registry.select(
        project_key, F.lit(True).alias("known")
    ).distinct()
    promotions = (
        new_runs.groupBy(project_key)
        .agg(
            F.max(F.when(F.col("won"), run_order)).alias("last_win"),
            F.min(run_order).alias("first_run"),
        )
        .join(existing_projects, project_key, "left")
        .withColumn("run", F.expr("coalesce(last_win, if(known, NULL, first_run))"))
        .select(project_key, F.col("run.train_job_id").alias("promoted"))
    )
    new_entries = new_runs.drop("won").withColumn("tag", F.lit(ARCHIVED))
    for name in set(HISTORIES).intersection(registry.columns):
        new_entries = new_entries.withColumn(name, F.array().cast("array<string>"))
    tag = (
        F.when(F.col("promoted").isNull(), F.col("tag"))
        .when(F.col("promoted") == F.col("train_job_id"), PRODUCTION)
        .otherwise(ARCHIVED)
    )
    merged = registry.unionByName(new_entries, allowMissingColumns=True)
    return (
        merged.join(promotions, project_key, "left")
        .withColumn("tag", tag)
        .select(*registry.columns)
    )


def record_prediction(registry: DataFrame, path: Column, job_id: Column) -> DataFrame:
    """Set the latest prediction run on production rows and add it to their sorted histories."""
    updates = {}
    for latest_column, history_column, value in zip(
        ("pred_bq_path", "pred_job_id"), HISTORIES, (path, job_id)
    ):
        updates[latest_column] = F.when(_is_production(), value).otherwise(
            F.col(latest_column)
        )
        appended = F.when(_is_production(), F.array_append(history_column, value))
        updates[history_column] = F.sort_array(
            F.array_distinct(appended.otherwise(F.col(history_column)))
        )
    return registry.withColumns(updates)


def keep_latest_entries(registry: DataFrame, keep: int) -> DataFrame:
    """Return the latest ``keep`` rows per series, with their row number in ``position``.

    Spark also applies the limit on the map side, so no task receives all rows of a series.
    """
    latest_first_window = Window.partitionBy("sku").orderBy(
        F.desc("src_run_dt"), F.desc("tag")
    )
    ranked = registry.withColumn("position", F.row_number().over(latest_first_window))
    return ranked.filter(F.col("position") <= keep)


def apply_series_winners(
    registry: DataFrame, winners: DataFrame, keep: int
) -> DataFrame:
    """Upsert each series' winner as production, archive its other rows and retain ``keep`` rows.

    Rows with the same series and run are replaced, so the operation is idempotent.
    """
    unmatched = registry.join(winners, ["sku", "src_run_dt"], "left_anti")
    merged = unmatched.unionByName(winners.withColumn("tag", F.lit(PRODUCTION)), True)
    winner_timestamps = winners.select("sku", F.col("src_run_dt").alias("won_at"))
    tag = F.when(F.col("src_run_dt") != F.col("won_at"), ARCHIVED).otherwise(
        F.col("tag")
    )
    latest_entries = keep_latest_entries(merged, keep).join(
        winner_timestamps, "sku", "left"
    )
    return latest_entries.withColumn("tag", tag).select(*registry.columns)
