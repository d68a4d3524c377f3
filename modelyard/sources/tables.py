"""The input tables of the sample projects and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.folders import Folder

PAYMENT_FEATURES = tuple(f"v{i}" for i in range(1, 29))

SCHEMAS = {
    "card_transactions": (
        "txn_id bigint, dt string, "
        + "".join(f"{feature} double, " for feature in PAYMENT_FEATURES)
        + "class_label int"
    ),
    "income_records": (
        "record_id bigint, dt string, age int, workclass string, functional_weight int, "
        "education string, education_num int, marital_status string, occupation string, "
        "relationship string, race string, sex string, capital_gain int, capital_loss int, "
        "hours_per_week int, native_country string, income_bracket string"
    ),
    "category_codes": "feature string, category string, code int",
    "classifier_registry": (
        "project_name string, src_run_dt timestamp_ntz, tag string, commit_short_sha string, "
        "model_path string, train_bq_path string, train_job_id string, pred_bq_path string, "
        "pred_bq_paths string, pred_job_id string, pred_job_ids string"
    ),
    "validation_scores": (
        "score_id bigint, project_name string, run_stamp string, class_label int, "
        "challenger_score double, champion_score double"
    ),
    "table_snapshots": (
        "snapshot_date date, project_id string, dataset_id string, table_id string, "
        "row_count bigint, loaded_at timestamp_ntz"
    ),
    "series_forecasts": "table_name string, model string, snapshot_date date, forecast double",
    "series_registry": (
        "sku string, src_run_dt timestamp_ntz, tag string, commit_short_sha string, model string, "
        "mape double, wmape double, train_bq_path string, val_bq_path string, "
        "prediction_bq_path string, job_id string"
    ),
    "movie_ratings": (
        "rating_id bigint, user_id string, movie_id string, movie_title string, "
        "user_rating double, rated_at bigint, rating_date date"
    ),
    "movie_catalog": "movie_id string, movie_title string",
    "user_vectors": "user_id string, model string, embedding array<float>",
    "title_vectors": "movie_title string, model string, embedding array<float>",
}

# A file up to this size may contain a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema.

    Set ``spread`` for expensive per-row processing: a table stored as one small file is then
    repartitioned across all cores. Predicate pushdown and column pruning still apply.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if spread and 0 < (Folder(spark, path).single_file_bytes() or 0) <= ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read every ``<name>.parquet`` in a directory with its inferred schema, keyed by name."""
    files = [
        name for name in Folder(spark, data_dir).names() if name.endswith(".parquet")
    ]
    return {
        f.removesuffix(".parquet"): spark.read.parquet(f"{data_dir}/{f}") for f in files
    }
