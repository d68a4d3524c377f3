"""Backtesting and forecasting for many time series, each packed into one row.

Spark splits the histories, scores the forecasts and selects the best models. Only model fitting
runs in Python, over Arrow batches. There is no shuffle between a backtest and the final forecast.
"""

from __future__ import annotations

import inspect
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from modelyard.functions import forecasters
from modelyard.functions.block_networks import block_network
from modelyard.functions.forecasters import Forecast
from modelyard.functions.matrices import to_matrix
from modelyard.functions.seasonal_arima import seasonal_arima
from modelyard.operators.accuracy import ERROR_METRICS, array_error_metrics
from modelyard.operators.series import SEASON_LENGTHS, SeriesLayout, training_length
from modelyard.runtime import repartition_for_parallelism

FORECASTERS: Mapping[str, Callable[..., Forecast]] = {
    "smoothing": forecasters.smoothing,
    "theta": forecasters.theta,
    "four_theta": forecasters.four_theta,
    "trend_season": forecasters.trend_season,
    "multiplicative": forecasters.multiplicative,
    "arima": forecasters.arima,
    "seasonal_arima": seasonal_arima,
    "nbeats_generic": partial(block_network, architecture="generic", lookback=30),
    "nbeats_interpretable": partial(
        block_network, architecture="interpretable", lookback=30
    ),
    "nhits": partial(block_network, architecture="hierarchical", lookback=14),
}
# Series per vectorized fit; larger batches would not fit in the CPU cache.
FIT_BATCH_SIZE = 64
# Maximum number of series whose fit results a task buffers at once.
HELD_SERIES = 512
# Limit the Arrow batch size: Python keeps several off-heap copies, and packed rows are large.
FIT_SPARK_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(HELD_SERIES)}

Models = Mapping[str, Mapping[str, Any]]
Forecaster = Callable[[np.ndarray, int], Forecast]

# Column names and Spark types for the fields of ``Forecast``.
_FIT_FIELDS = {
    "forecast": "array<double>",
    "orders": "array<int>",
    "factors": "array<double>",
}
_FITS_SCHEMA = (
    f"array<struct<model: string, {', '.join(map(': '.join, _FIT_FIELDS.items()))}>>"
)


def bind_models(models: Models, layout: SeriesLayout) -> dict[str, Forecaster]:
    """Bind settings to each forecaster. Raises ValueError for unknown models or invalid settings.

    If ``season`` is not set and has no default, the season length for ``layout.step`` is used.
    """
    if not models or set(models) - set(FORECASTERS):
        raise ValueError(
            f"models must be among {list(FORECASTERS)}, not {list(models)}"
        )
    bound_models = {}
    for name, settings in models.items():
        signature = inspect.signature(FORECASTERS[name])
        default = signature.parameters["season"].default
        kwargs = {
            "season": (
                SEASON_LENGTHS[layout.step] if default is signature.empty else default
            )
        }
        kwargs |= settings
        if not isinstance(kwargs["season"], int) or kwargs["season"] < 1:
            raise ValueError(f"the season of {name} must be a whole number of steps")
        try:
            signature.bind(None, None, **kwargs)
        except TypeError as error:
            raise ValueError(f"invalid settings for {name}: {error}") from error
        bound_models[name] = partial(FORECASTERS[name], **kwargs)
    return bound_models


def _fit_batch(
    forecaster: Forecaster, histories: np.ndarray, horizon: int
) -> list[dict]:
    """Return one fit result per series. Failed series get an empty dict; others are unaffected."""
    try:
        with np.errstate(all="ignore"):
            result = forecaster(histories, horizon)
    except (ValueError, ArithmeticError):
        if len(histories) == 1:
            return [{}]
        return [
            _fit_batch(forecaster, history[None], horizon)[0] for history in histories
        ]
    fields = {
        name: values for name, values in zip(_FIT_FIELDS, result) if values is not None
    }
    return [
        {name: values[row_idx] for name, values in fields.items()} if is_finite else {}
        for row_idx, is_finite in enumerate(np.isfinite(result.values).all(axis=1))
    ]


def _with_fits(
    df: DataFrame,
    bound_models: Mapping[str, Forecaster],
    names: Column,
    history: Column,
    horizon: Column,
) -> DataFrame:
    """Fit each model in ``names`` on the row's ``history`` and add the forecasts as ``fits``."""
    fits_type = DataType.fromDDL(_FITS_SCHEMA)
    arrow_type = to_arrow_type(fits_type)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b.slice(i, HELD_SERIES)
            for b in batches
            for i in range(0, len(b), HELD_SERIES)
        )
        for batch in chunks:
            model_names, histories, horizons = batch["_request"].flatten()
            fits = [
                [{"model": name} for name in row] for row in model_names.to_pylist()
            ]
            shapes = zip(histories.value_lengths().to_pylist(), horizons.to_pylist())
            fit_groups = defaultdict(list)
            for row_idx, (entries, shape) in enumerate(zip(fits, shapes)):
                for entry in entries:
                    fit_groups[entry["model"], *shape].append((row_idx, entry))
            for (name, _, steps), group in fit_groups.items():
                for start in range(0, len(group), FIT_BATCH_SIZE):
                    indices, entries = zip(*group[start : start + FIT_BATCH_SIZE])
                    results = _fit_batch(
                        bound_models[name], to_matrix(histories.take(indices)), steps
                    )
                    for entry, result in zip(entries, results):
                        entry.update(result)
            yield batch.drop_columns("_request").append_column(
                "fits", pa.array(fits, arrow_type)
            )

    # Vectorized fitting requires equal-length series, so sort them into the same Arrow batches.
    df = df.sortWithinPartitions(F.struct(F.size(history), horizon, names))
    requests_df = df.withColumn("_request", F.struct(names, history, horizon))
    return requests_df.mapInArrow(
        fit_partition, f"{df.schema.toDDL()}, fits {_FITS_SCHEMA}"
    )


def backtest(
    series_df: DataFrame,
    layout: SeriesLayout,
    models: Models,
    train_size: float,
    metric: str = "mape",
) -> DataFrame:
    """Fit every model on each series' first ``n_train`` steps and score it on the rest.

    Adds ``n_train``, ``trials`` (each model's name, forecast and errors; only the name is non-null
    if the fit failed) and ``model``, the model with the lowest ``metric``. Nulls rank last, and
    ties are broken by the order of ``models``.
    """
    history = F.col("history")
    n_train = F.col("n_train")
    n_val = F.size(history) - n_train
    fitted_df = _with_fits(
        repartition_for_parallelism(series_df).withColumn(
            "n_train", training_length(F.size(history), train_size)
        ),
        bind_models(models, layout),
        F.lit(list(models)),
        F.slice(history, 1, n_train),
        n_val,
    ).withColumn("_actuals", F.slice(history, n_train + 1, n_val))

    def score_fit(fit: Column) -> Column:
        errors = array_error_metrics(F.col("_actuals"), fit["forecast"])
        fields = {name: fit[name] for name in ("model", *_FIT_FIELDS)}
        return F.struct(
            *(value.alias(name) for name, value in (fields | errors).items())
        )

    sort_key = f"struct(t.forecast IS NULL, t.{metric} IS NULL, t.{metric}, i, t.model AS model)"
    return (
        fitted_df.withColumn("trials", F.transform("fits", score_fit))
        .withColumn(
            "model", F.expr(f"array_min(transform(trials, (t, i) -> {sort_key})).model")
        )
        .drop("fits", "_actuals")
    )


def forecast_future(
    series_df: DataFrame, layout: SeriesLayout, models: Models, horizon: int
) -> DataFrame:
    """Fit each packed series' ``model`` on its full history and add the ``future`` array."""
    bound_models = bind_models(models, layout)
    fitted_df = _with_fits(
        series_df, bound_models, F.array("model"), F.col("history"), F.lit(horizon)
    )
    return fitted_df.withColumn("future", F.col("fits")[0]["forecast"]).drop("fits")


def leaderboard_rows(backtest_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return backtest error metrics, one row per series and model."""
    return backtest_df.select("*", F.explode("trials").alias("trial")).select(
        layout.key,
        "trial.model",
        "n_train",
        (F.size("history") - F.col("n_train")).alias("n_val"),
        *(f"trial.{name}" for name in ERROR_METRICS),
        (F.col("trial.model") == F.col("model")).alias("is_best"),
    )


def training_rows(backtest_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return one row per training step. These have no forecasts, so there are no model columns."""
    steps = F.posexplode(F.slice("history", 1, F.col("n_train"))).alias(
        "_step", layout.value
    )
    return backtest_df.select(layout.key, "start", steps).select(
        layout.key,
        layout.shifted("start", F.col("_step")).alias(layout.time),
        layout.value,
    )


def _explode_validation_steps(
    df: DataFrame,
    layout: SeriesLayout,
    kept: Sequence[str],
    arrays: Mapping[str, Column],
) -> DataFrame:
    """Explode to one row per validation step with its actual value and matching array elements."""
    actuals = F.slice("history", F.col("n_train") + 1, F.size("history"))
    array_cols = {layout.value: actuals, **arrays}
    zipped = F.arrays_zip(*(array.alias(name) for name, array in array_cols.items()))
    val_start = layout.shifted("start", F.col("n_train")).alias("_first")
    steps_df = df.select(
        layout.key, val_start, *kept, F.posexplode(zipped).alias("_step", "_values")
    )
    time_col = layout.shifted("_first", F.col("_step")).alias(layout.time)
    return steps_df.select(layout.key, time_col, *kept, "_values.*")


def validation_rows(
    backtest_df: DataFrame, layout: SeriesLayout, models: Models
) -> DataFrame:
    """Return one row per validation step, with one forecast column per model."""
    empty_array = F.array().cast("array<double>")
    forecasts = {
        name: F.coalesce(F.col("trials")[i]["forecast"], empty_array)
        for i, name in enumerate(models)
    }
    return _explode_validation_steps(backtest_df, layout, [], forecasts)


def trial_rows(backtest_df: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return ``actual``, ``forecast`` and fit details, one row per model and validation step."""
    trials_df = backtest_df.select(
        layout.key, "start", "history", "n_train", F.inline("trials")
    )
    factors = F.coalesce("factors", F.array().cast("array<double>"))
    arrays = {"forecast": F.col("forecast"), "factor": factors}
    steps_df = _explode_validation_steps(trials_df, layout, ["model", "orders"], arrays)
    return steps_df.withColumnRenamed(layout.value, "actual")


def prediction_rows(forecast: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Explode each series' history and forecast to one row per step, keeping the model name."""
    values = F.flatten(F.array_compact(F.array("history", "future")))
    steps = F.posexplode(values).alias("_step", "_value")
    steps_df = forecast.select(
        layout.key, "start", "model", F.size("history").alias("_known"), steps
    )
    is_past = F.col("_step") < F.col("_known")
    return steps_df.select(
        layout.key,
        layout.shifted("start", F.col("_step")).alias(layout.time),
        "model",
        F.when(is_past, F.col("_value")).alias(layout.value),
        F.when(~is_past, F.col("_value")).alias("forecast"),
    )
