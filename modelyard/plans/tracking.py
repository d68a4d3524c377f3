"""Accuracy tracking of published forecasts against actuals. All tables are read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.plans.forecasting import ForecastSettings
from modelyard.runtime import union_all
from modelyard.sources.store import Store


def track_forecasts(
    store: Store, settings: ForecastSettings, actuals_query: str
) -> DataFrame:
    """Publish every registered run's forecast errors to date as the project's ``tracking`` table.

    ``actuals_query`` must return one value per series and time step. The output has one row per
    run, series and forecast step with an actual value: the ``run_date``, ``days_ahead``, the
    registered ``model``, ``actual``, ``forecast``, ``latest_forecast`` from the latest prediction
    table, and ``pct_error``, which is null where the actual value is 0.
    """
    key, time, value = settings.layout.columns
    latest_name = settings.table_name("prediction")
    registry = store.table(settings.table_name("registry")).read()
    published_name = F.substring_index("prediction_bq_path", "/", -1).alias(
        "published_name"
    )
    entries = registry.select(
        F.col("sku").alias(key), published_name, "model"
    ).distinct()

    def read_forecasts(table_name: str) -> DataFrame:
        run_date = F.lit(store.files_of(table_name).version().notes["run_date"]).cast(
            "date"
        )
        df = (
            store.published(table_name)
            .filter("forecast IS NOT NULL")
            .select(key, time, "forecast")
        )
        return df.withColumns(
            {"published_name": F.lit(table_name), "run_date": run_date}
        )

    table_names = [
        row[0] for row in entries.select("published_name").distinct().collect()
    ]
    run_forecasts = union_all(map(read_forecasts, table_names or [latest_name]))
    latest_forecasts = read_forecasts(latest_name).select(
        key, time, F.col("forecast").alias("latest_forecast")
    )
    actual = F.col(value).cast("double").alias("actual")
    actuals = store.spark.sql(actuals_query).select(key, time, actual)
    tracking_df = (
        run_forecasts.join(actuals, [key, time])
        .join(latest_forecasts, [key, time], "left")
        .join(entries, [key, "published_name"])
        .select(
            *("run_date", key, time),
            F.datediff(time, "run_date").alias("days_ahead"),
            *("model", "actual", "forecast", "latest_forecast"),
            F.expr(
                "try_divide(100 * abs(actual - forecast), abs(actual)) AS pct_error"
            ),
        )
    )
    return store.publish(
        tracking_df, settings.table_name("tracking"), query=actuals_query
    ).read()
