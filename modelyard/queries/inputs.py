"""Date ranges and input loaders shared by the built-in queries."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.dates import Period, as_date, lookback_period
from modelyard.operators import series
from modelyard.operators.embeddings import Embeddings
from modelyard.plans.projects import GROWTH, MOVIES
from modelyard.sources.imports import Sources, run_query
from modelyard.sources.tables import read_table

PAYMENT_DAYS = Period(date(2022, 6, 13), date(2022, 6, 18)).days()
INCOME_PERIOD = Period(date(2022, 7, 4), date(2022, 7, 8))
INCOME_DAYS = INCOME_PERIOD.days()
SERIES_PERIOD = lookback_period(date(2022, 5, 12), GROWTH.history_months)
RATING_PERIOD = Period(date(2022, 6, 22), date(2022, 6, 28))

FORECAST_START = datetime(2022, 5, 12, 22)
# Snapshots loaded at or after this timestamp are late-arriving data for the run at FORECAST_START.
LATE_ARRIVAL_CUTOFF = "2022-05-13 00:00:00"
# Models whose forecasts are generated externally.
EXTERNAL_MODELS = ("basis_net", "blend", "hier_net", "hold")
# Key columns of a training run pending evaluation.
RUN_KEYS = ("project_name", "run_stamp")


def nightly_start(run_date: date | str, hour: int = 2) -> datetime:
    """Return the scheduled start time for the given run date."""
    return datetime.combine(as_date(run_date), time(hour))


def sources(spark: SparkSession, data_dir: str, *table_names: str) -> Sources:
    """Load the source tables for import queries, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in table_names}


def on_days(days: list[str]) -> Column:
    """Return a predicate for rows whose ``dt`` exactly matches one of ``days``."""
    return F.col("dt").isin(days)


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments with a valid fraud label (0 or 1)."""
    return read_table(spark, data_dir, "card_transactions").filter(
        "class_label IN (0, 1)"
    )


def loaded_on_time() -> Column:
    """Return a predicate for snapshots loaded before the late-arrival cutoff."""
    return F.col("loaded_at") < F.lit(LATE_ARRIVAL_CUTOFF).cast("timestamp_ntz")


def snapshot_sources(
    spark: SparkSession, data_dir: str, with_late_rows: bool = True
) -> Sources:
    """Load the row count snapshots, optionally excluding late-arriving rows."""
    df = read_table(spark, data_dir, "table_snapshots")
    return {"table_snapshots": df if with_late_rows else df.filter(loaded_on_time())}


def imported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts in ``SERIES_PERIOD`` with fully qualified table names."""
    snapshots = snapshot_sources(spark, data_dir)
    return run_query(spark, GROWTH.import_query, snapshots, SERIES_PERIOD)


def deduplicated_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the imported series to one row count per monitored table and observed day."""
    imported_df = imported_series(spark, data_dir)
    return series.deduplicate_observations(
        imported_df, GROWTH.layout, GROWTH.precedence
    )


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each table's daily row counts from its first observation to the period end."""
    deduplicated_df = deduplicated_series(spark, data_dir)
    return series.fill_gaps(deduplicated_df, GROWTH.layout, SERIES_PERIOD.end)


def load_embeddings(spark: SparkSession, data_dir: str, role: str) -> Embeddings:
    """Load the embeddings of the saved champion or challenger retrieval model."""
    users_df, items_df = (
        read_table(spark, data_dir, name).filter(F.col("model") == role).drop("model")
        for name in ("user_vectors", "title_vectors")
    )
    return Embeddings.of(users_df, items_df, MOVIES.dimension)
