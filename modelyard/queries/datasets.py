"""Importing, publishing and exporting datasets."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import is_date_sharded
from modelyard.functions.dates import as_date
from modelyard.operators.accuracy import usable_forecasts
from modelyard.operators.skew import skew_aware_left_join
from modelyard.plans.projects import FRAUD, GROWTH, INCOME, MOVIES
from modelyard.queries import inputs
from modelyard.runtime import run_concurrently, materialize, union_all
from modelyard.sources.exports import FileExport
from modelyard.sources.imports import (
    build_datamodel,
    import_dataset,
    run_query,
    write_partitioned_by_day,
)
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

TITLED_RATINGS_STATEMENT = """
    SELECT r.rating_id, r.user_id, movie_id, coalesce(c.movie_title, r.movie_title) AS movie_title,
           r.user_rating, r.rated_at, r.rating_date
    FROM (SELECT DISTINCT * FROM {movie_ratings}) AS r
    LEFT JOIN (SELECT DISTINCT movie_id, movie_title FROM {movie_catalog}) AS c USING (movie_id)
"""


def dated_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition payments by day, then import the last run date's training and prediction sets."""
    store = Store.scratch(spark)
    run_date = as_date(inputs.PAYMENT_DAYS[-1])
    payments = read_table(spark, data_dir, "card_transactions")
    partitioned = write_partitioned_by_day(store.table("payments"), payments)
    sources = {"card_transactions": partitioned.select(*payments.columns)}
    periods = {
        "train": FRAUD.training_period(run_date),
        "pred": FRAUD.prediction_period(run_date),
    }

    def import_and_tag(dataset: str) -> DataFrame:
        rows = import_dataset(
            store.table(dataset), FRAUD.import_query, sources, periods[dataset]
        )
        return rows.select(F.lit(dataset).alias("dataset"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(import_and_tag, dataset) for dataset in periods)
        )
    )


def income_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and write the income records, dropping excluded columns and adding a binary label."""
    sources = inputs.sources(spark, data_dir, "income_records")
    records = run_query(spark, INCOME.import_query, sources, inputs.INCOME_PERIOD)
    table = Store.scratch(spark).table("processed")
    return table.replace(INCOME.preprocess(records), query=INCOME.import_query)


def series_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and write twelve months of row counts, keyed by fully qualified table name."""
    table = Store.scratch(spark).table("series")
    sources = inputs.snapshot_sources(spark, data_dir)
    imported = import_dataset(table, GROWTH.import_query, sources, inputs.SERIES_PERIOD)
    return imported.select(*GROWTH.layout.columns)


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the series eligible for forecasting, excluding date-sharded tables."""
    sources = inputs.snapshot_sources(spark, data_dir)
    inventory = materialize(
        run_query(spark, GROWTH.import_query, sources, inputs.SERIES_PERIOD)
        .filter(~is_date_sharded("table_name"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("snapshot_date").alias("n_days"),
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
        )
    )
    return inventory.withColumn("total_series", F.lit(inventory.count()).cast("long"))


def ratings_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the recommender's history, users and catalog, and compute per-user rating counts."""
    store = Store.scratch(spark)
    sources = inputs.sources(spark, data_dir, "movie_ratings", "movie_catalog")
    import_tasks = (
        partial(import_dataset, store.table(name), query, sources, inputs.RATING_PERIOD)
        for name, query in MOVIES.import_queries.items()
    )
    history, users, catalog = run_concurrently(spark, *import_tasks)
    counts = materialize(
        history.groupBy("user_id", "movie_title").agg(F.count("*").alias("n"))
    )
    user_stats = (
        skew_aware_left_join(
            counts, catalog.distinct().withColumn("listed", F.lit(True)), "movie_title"
        )
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.count("movie_title").alias("n_titles"),
            F.expr("sum(if(listed, 0, n)) AS n_unlisted"),
        )
    )
    return users.join(user_stats, "user_id")


def datamodel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of ratings with catalog titles from a SQL statement, then rebuild it."""
    sources = inputs.sources(spark, data_dir, "movie_ratings", "movie_catalog")
    store = Store.scratch(spark)
    build_datamodel(store, "titled_ratings", TITLED_RATINGS_STATEMENT, sources)
    return build_datamodel(store, "titled_ratings", TITLED_RATINGS_STATEMENT, sources)


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily income snapshots as dated and latest tables, and summarise each table.

    The last day is published twice.
    """
    store = Store.scratch(spark)
    records = read_table(spark, data_dir, "income_records")
    latest_name = INCOME.table_name("train")
    snapshot_names = {
        day: INCOME.table_name(
            "train", inputs.nightly_start(as_date(day) + timedelta(1))
        )
        for day in inputs.INCOME_DAYS
    }
    for day in (*inputs.INCOME_DAYS, inputs.INCOME_DAYS[-1]):
        store.publish(
            records.filter(F.col("dt") == day), snapshot_names[day], latest_name
        )
    return union_all(
        store.published(name).agg(
            F.lit(name).alias("published_name"),
            F.max("dt").alias("dt"),
            F.count("*").alias("n_rows"),
            F.count_distinct("record_id").alias("n_records"),
        )
        for name in (latest_name, *snapshot_names.values())
    )


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid forecasts twice in every format and summarise the exported data."""
    run_date = inputs.SERIES_PERIOD.end
    forecasts = read_table(spark, data_dir, "series_forecasts")
    export = FileExport(
        Store.scratch(spark).new_folder("exports"),
        formats=("parquet", "csv", "json"),
        transform=partial(usable_forecasts, layout=GROWTH.layout),
    )
    export(forecasts, run_date)
    export(forecasts, run_date)
    exported = union_all(
        export.read(spark, file_format, run_date).withColumn(
            "file_format", F.lit(file_format)
        )
        for file_format in export.formats
    )
    return exported.groupBy("file_format", "table_name", "model").agg(
        F.count("*").alias("n_rows"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.min("forecast").alias("min_forecast"),
        F.max("forecast").alias("max_forecast"),
    )
