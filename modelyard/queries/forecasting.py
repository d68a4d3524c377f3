"""Time series preparation, model evaluation and growth forecasting for monitored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.calendars import CALENDARS
from modelyard.operators import accuracy, forecasting, series
from modelyard.operators.registry import get_champions
from modelyard.operators.sampling import TRAIN, VALIDATION, select_split
from modelyard.plans.forecasting import (
    REGISTERED_METRICS,
    ForecastRun,
    ForecastSettings,
)
from modelyard.plans.projects import DEMAND, GROWTH, TABLE_NAME_SQL
from modelyard.plans.tracking import track_forecasts
from modelyard.queries import inputs
from modelyard.queries.inputs import FORECAST_START, SERIES_PERIOD, filled_series
from modelyard.runtime import (
    run_concurrently,
    materialize,
    repartition_for_parallelism,
    union_all,
)
from modelyard.sources.exports import FileExport
from modelyard.sources.imports import Sources, build_datamodel
from modelyard.sources.store import Store
from modelyard.sources.tables import read_table

LAYOUT = GROWTH.layout
RUN_DATE = SERIES_PERIOD.end
STATISTICAL_MODELS = {"arima": {}, "smoothing": {}, "theta": {}, "trend_season": {}}
FULL_MODELS = {
    "trend_season": {},
    "smoothing": {},
    "nhits": {},
    "nbeats_interpretable": {},
}
# Fallback for series whose registered model is missing or was trained externally.
DEFAULT_MODEL = "smoothing"
# The last day of the last complete month of order lines.
DEMAND_RUN_DATE = date(2001, 10, 31)

OBSERVATIONS_STATEMENT = f"""
    SELECT {TABLE_NAME_SQL} AS table_name, snapshot_date,
           max(struct(loaded_at, row_count)).row_count AS row_count
    FROM {{table_snapshots}}
    WHERE {TABLE_NAME_SQL} IS NOT NULL AND snapshot_date IS NOT NULL AND row_count IS NOT NULL
    GROUP BY ALL
"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill every series at daily frequency, with ``observed`` false on the filled days."""
    return filled_series(spark, data_dir)


def series_weekly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to its last observed count per week (from Monday) and fill gaps."""
    weekly_layout = replace(LAYOUT, step="week")
    deduplicated = series.deduplicate_observations(
        inputs.imported_series(spark, data_dir), weekly_layout, GROWTH.precedence
    )
    return series.fill_gaps(deduplicated, weekly_layout, RUN_DATE)


def series_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill every series at business-day and quarter-end frequencies."""
    daily_series = materialize(inputs.deduplicated_series(spark, data_dir))

    def fill_at_frequency(freq: str) -> DataFrame:
        rows = series.fill_gaps(daily_series, replace(LAYOUT, step=freq), RUN_DATE)
        return rows.select(F.lit(freq).alias("freq"), "*")

    return union_all(map(fill_at_frequency, CALENDARS))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.split_chronologically(
        filled_series(spark, data_dir), LAYOUT, GROWTH.train_size
    )


def series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' chronological train/validation split and return summary statistics."""
    table = Store.scratch(spark).table("split")
    is_train = F.col("side") == TRAIN
    stored = table.replace(_split(spark, data_dir), folders_by=["side"])
    return stored.groupBy("table_name").agg(
        F.count_if(is_train).cast("int").alias("n_train"),
        F.count_if(~is_train).cast("int").alias("n_val"),
        F.max(F.when(is_train, F.col("snapshot_date"))).alias("split_date"),
        F.avg(F.when(is_train, F.col("row_count"))).alias("train_mean"),
        F.avg(F.when(~is_train, F.col("row_count"))).alias("val_mean"),
    )


def series_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' bounds, then use them to apply and invert min-max scaling to [0, 1]."""
    deduplicated = materialize(inputs.deduplicated_series(spark, data_dir))
    bounds = (
        Store.scratch(spark)
        .table("bounds")
        .replace(series.value_bounds(deduplicated, LAYOUT))
    )
    scaled = series.min_max_scale(F.col("row_count")).alias("scaled")
    return (
        series.fill_gaps(deduplicated, LAYOUT, RUN_DATE)
        .join(bounds, "table_name", "left")
        .select("table_name", "snapshot_date", "lo", "hi", scaled)
        .withColumn("restored", series.inverse_min_max_scale(F.col("scaled")))
    )


def series_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and extrapolate it to the end of the forecast horizon."""
    return series.linear_trend(
        filled_series(spark, data_dir), LAYOUT, RUN_DATE, GROWTH.horizon
    )


def validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the external models' forecasts to the actuals in the validation split."""
    forecasts = read_table(spark, data_dir, "series_forecasts")
    actuals = select_split(_split(spark, data_dir), VALIDATION)
    return accuracy.join_forecasts_to_actuals(
        actuals, forecasts, LAYOUT, inputs.EXTERNAL_MODELS
    )


def external_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the external models' forecasts."""
    forecasts = read_table(spark, data_dir, "series_forecasts")
    return accuracy.build_leaderboard(filled_series(spark, data_dir), forecasts, LAYOUT)


def accuracy_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every external model on every series and publish the latest leaderboard."""
    leaderboard = external_model_leaderboard(spark, data_dir)
    return Store.scratch(spark).publish(leaderboard, GROWTH.table_name("board")).read()


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best external model for each series and metric."""
    best_models = accuracy.select_best_models(
        external_model_leaderboard(spark, data_dir), "table_name", REGISTERED_METRICS
    )
    return best_models.select("table_name", "metric", "model", "best_error", "n_tied")


def _packed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pack_series(filled_series(spark, data_dir), LAYOUT, GROWTH.min_length)


def _run_backtest_trials(
    spark: SparkSession, data_dir: str, models: list[str], *details: str
) -> DataFrame:
    """Backtest with weekly seasonality and return one row per series, model and validation day."""
    settings = {name: {"season": 7} for name in models}
    results = forecasting.backtest(
        _packed_series(spark, data_dir), LAYOUT, settings, GROWTH.train_size
    )
    rows = forecasting.trial_rows(results, LAYOUT)
    return rows.selectExpr(
        "table_name", "snapshot_date", *details, "actual", "forecast"
    )


def forecast_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest Holt-Winters smoothing on every series."""
    return _run_backtest_trials(spark, data_dir, ["smoothing"])


def forecast_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both Theta methods on every series."""
    return _run_backtest_trials(spark, data_dir, ["theta", "four_theta"], "model")


def forecast_trend_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the piecewise trend model with weekly seasonality on every series."""
    return _run_backtest_trials(spark, data_dir, ["trend_season"])


def forecast_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA on every series and include the selected AR and MA orders."""
    return _run_backtest_trials(
        spark, data_dir, ["arima"], "orders[0] AS ar_order", "orders[1] AS ma_order"
    )


def forecast_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal ARIMA (reporting its orders) and a multiplicative weekly seasonal model."""
    details = "model", "orders", "forecast / factor AS trend", "factor"
    return _run_backtest_trials(
        spark, data_dir, ["seasonal_arima", "multiplicative"], *details
    )


def forecast_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest interpretable N-BEATS and N-HiTS on every series."""
    return _run_backtest_trials(
        spark, data_dir, ["nbeats_interpretable", "nhits"], "model"
    )


def series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the statistical models, write both splits and publish the leaderboard."""
    store = Store.scratch(spark)
    models = STATISTICAL_MODELS
    results = forecasting.backtest(
        _packed_series(spark, data_dir), LAYOUT, models, GROWTH.train_size
    )
    results = store.table("results").replace(results)
    run_concurrently(
        spark,
        lambda: store.publish(
            forecasting.leaderboard_rows(results, LAYOUT), GROWTH.table_name("board")
        ),
        lambda: store.table("train").replace(
            forecasting.training_rows(results, LAYOUT)
        ),
        lambda: store.table("val").replace(
            forecasting.validation_rows(results, LAYOUT, models)
        ),
    )
    leaderboard = store.published(GROWTH.table_name("board"))
    return leaderboard.select(
        "table_name", "model", "n_train", "n_val", *REGISTERED_METRICS, "is_best"
    )


def forecast_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish forecasts from each series' production model without running a new backtest."""
    champions = get_champions(
        read_table(spark, data_dir, "series_registry"), "sku", ["model"]
    )
    champions = champions.filter(F.col("model").isin(list(STATISTICAL_MODELS)))
    series_with_model = (
        _packed_series(spark, data_dir)
        .join(champions.selectExpr("sku AS table_name", "model"), "table_name", "left")
        .fillna({"model": DEFAULT_MODEL})
    )
    forecast = forecasting.forecast_future(
        repartition_for_parallelism(series_with_model),
        LAYOUT,
        STATISTICAL_MODELS,
        GROWTH.horizon,
    )
    predictions = forecasting.prediction_rows(forecast, LAYOUT)
    table_names = GROWTH.table_name("prediction", FORECAST_START), GROWTH.table_name(
        "prediction"
    )
    return Store.scratch(spark).publish(predictions, *table_names).read()


def _read_best_models(store: Store, started_at: datetime) -> DataFrame:
    return store.published(GROWTH.table_name("board", started_at)).filter("is_best")


def forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job from an empty registry and return daily forecasts with model MAPE."""
    store = Store.scratch(spark)
    sources = inputs.snapshot_sources(spark, data_dir)
    settings = replace(GROWTH, export=FileExport(store.new_folder("exports")))
    predictions = ForecastRun(
        store, sources, settings, RUN_DATE, FORECAST_START
    ).execute()
    return (
        predictions.filter("forecast IS NOT NULL")
        .join(_read_best_models(store, FORECAST_START), ["table_name", "model"], "left")
        .withColumn("n_days", F.col("n_train") + F.col("n_val"))
        .select("table_name", "snapshot_date", "n_days", "model", "mape", "forecast")
    )


def forecast_rerun_with_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast before and after late-arriving data and report the rerun's action per series."""
    store = Store.scratch(spark)
    rerun_start = FORECAST_START + timedelta(weeks=2)
    on_time_sources = inputs.snapshot_sources(spark, data_dir, with_late_rows=False)
    ForecastRun(store, on_time_sources, GROWTH, RUN_DATE, FORECAST_START).execute()
    complete_sources = inputs.snapshot_sources(spark, data_dir)
    rerun = ForecastRun(store, complete_sources, GROWTH, RUN_DATE, rerun_start)
    rerun.execute()
    previous_models = _read_best_models(store, FORECAST_START).selectExpr(
        "table_name", "model AS previous_model", "mape AS previous_mape"
    )
    actions = rerun.output("drift_report").read().select("table_name", "action")
    current_models = _read_best_models(store, rerun_start).select(
        "table_name", "model", "mape"
    )
    return actions.join(current_models, "table_name").join(
        previous_models, "table_name", "left"
    )


def _run_and_read_best_forecasts(
    store: Store, sources: Sources, settings: ForecastSettings, run_date: date
) -> DataFrame:
    """Run the job and return the backtest and future forecasts of each series' best model."""
    key_col, time_col, value_col = settings.layout.columns
    run = ForecastRun(
        store, sources, settings, run_date, inputs.nightly_start(run_date)
    )
    predictions = run.execute()
    leaderboard, validation = (
        store.published(settings.table_name(kind)) for kind in ("board", "val")
    )
    wmape_cols = (
        F.max(F.when(F.col("model") == name, F.col("wmape")))
        for name in settings.models
    )
    best_models = leaderboard.groupBy(key_col).agg(
        F.max_by("model", "is_best").alias("model"),
        F.max_by("wmape", "is_best").alias("wmape"),
        F.array(*wmape_cols).alias("board_wmape"),
    )
    forecasts = union_all(
        [validation, predictions.filter("forecast IS NOT NULL").drop("model")]
    )
    backtest_cols = (
        F.when(F.col("model") == name, F.col(name)) for name in settings.models
    )
    return forecasts.join(best_models, key_col).select(
        *(key_col, time_col, "model", "wmape", "board_wmape"),
        F.col(value_col).alias("actual"),
        F.coalesce("forecast", *backtest_cols).alias("forecast"),
    )


def forecast_run_by_wmape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job with the neural models included, selecting the best by WMAPE."""
    store = Store.scratch(spark)
    export = FileExport(store.new_folder("exports"))
    settings = replace(GROWTH, models=FULL_MODELS, metric="wmape", export=export)
    sources = inputs.snapshot_sources(spark, data_dir)
    return _run_and_read_best_forecasts(store, sources, settings, RUN_DATE)


def monthly_demand_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecasting job on each supplier's shipped quantity per month."""
    sources = {"lineitem": spark.read.parquet(f"{data_dir}/lineitem.parquet")}
    forecasts = _run_and_read_best_forecasts(
        Store.scratch(spark), sources, DEMAND, DEMAND_RUN_DATE
    )
    return forecasts.withColumn("l_suppkey", F.col("l_suppkey").cast("long"))


def published_forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two forecasts a week apart, then track both from a new session using the store root."""
    store = Store.scratch(spark)
    sources = inputs.snapshot_sources(spark, data_dir)
    for run_date in (RUN_DATE - timedelta(weeks=1), RUN_DATE):
        ForecastRun(
            store, sources, GROWTH, run_date, inputs.nightly_start(run_date)
        ).execute()
    build_datamodel(store, "observations", OBSERVATIONS_STATEMENT, sources)

    # Sessions in the same application share databases, so give the reader its own database.
    reader = Store(spark.newSession(), store.root, f"{store.database}_reader")
    track_forecasts(
        reader, GROWTH, f"SELECT * FROM {reader.catalog_name('observations')}"
    )
    return store.published(GROWTH.table_name("tracking"))
