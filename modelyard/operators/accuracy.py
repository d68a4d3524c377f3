"""Forecast error metrics, the accuracy leaderboard and best model selection per series."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import array_sum, is_finite
from modelyard.operators.series import SeriesLayout

ERROR_METRICS = ("mape", "mape_on_forecast", "wmape", "wmape_plain")
ERROR_DECIMALS = 2

ErrorTerm = Callable[[Column, Column], Column]


def _error_metrics(sum_fn: Callable[[ErrorTerm], Column]) -> dict[str, Column]:
    """Build ``ERROR_METRICS`` as percentages, using ``sum_fn`` to sum an (actual, forecast) term.

    Unweighted metrics are null if any divisor is 0, and weighted metrics if all are. Compared with
    ``wmape_plain``, ``wmape`` weights each point by an extra factor of its actual value.
    """

    def mean_relative_error(divisor: ErrorTerm) -> Column:
        n_zeros = sum_fn(lambda a, f: (divisor(a, f) == 0).cast("double"))
        ratio_sum = sum_fn(
            lambda a, f: F.try_divide(F.abs(a - f), F.abs(divisor(a, f)))
        )
        return F.when(n_zeros == 0, ratio_sum / sum_fn(lambda a, f: F.lit(1.0)))

    errors = (
        mean_relative_error(lambda a, f: a),
        mean_relative_error(lambda a, f: f),
        F.try_divide(
            sum_fn(lambda a, f: F.abs(a) * F.abs(a - f)), sum_fn(lambda a, f: a * a)
        ),
        F.try_divide(sum_fn(lambda a, f: F.abs(a - f)), sum_fn(lambda a, f: F.abs(a))),
    )
    return dict(
        zip(ERROR_METRICS, (F.round(100 * error, ERROR_DECIMALS) for error in errors))
    )


def array_error_metrics(actuals: Column, forecasts: Column) -> dict[str, Column]:
    """Compute the error metrics for two arrays of equal length."""
    return _error_metrics(lambda term: array_sum(F.zip_with(actuals, forecasts, term)))


def usable_forecasts(forecasts: DataFrame, layout: SeriesLayout) -> DataFrame:
    """Return the finite forecasts, deduplicated by series, model and time."""
    finite = forecasts.filter(is_finite("forecast"))
    return finite.dropDuplicates([layout.key, "model", layout.time])


def build_leaderboard(
    actuals: DataFrame, forecasts: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Compute error metrics and ``n_points`` (forecasts with an actual) per series and model."""
    joined = usable_forecasts(forecasts, layout).join(
        actuals, [layout.key, layout.time]
    )
    errors = _error_metrics(
        lambda term: F.sum(term(F.col(layout.value), F.col("forecast")))
    )
    return joined.groupBy(layout.key, "model").agg(
        F.count("*").alias("n_points"),
        *(error.alias(name) for name, error in errors.items()),
    )


def select_best_models(
    leaderboard: DataFrame, key: str, metrics: Sequence[str]
) -> DataFrame:
    """Return the top leaderboard row per series and ``metric``, with ``best_error`` and ``n_tied``.

    Models are ranked by ascending error with nulls last, and ties are broken by model name.
    """
    entry = F.struct(
        "model", *(name for name in leaderboard.columns if name not in (key, "model"))
    )
    error_groups = (
        leaderboard.unpivot(
            [key, entry.alias("entry")], list(metrics), "metric", "best_error"
        )
        .groupBy(key, "metric", "best_error")
        .agg(F.min("entry").alias("entry"), F.count("*").cast("int").alias("n_tied"))
    )
    sort_key = F.struct(F.col("best_error").isNull(), "best_error", "n_tied", "entry")
    return (
        error_groups.groupBy(key, "metric")
        .agg(F.min(sort_key).alias("best"))
        .select(key, "metric", "best.entry.*", "best.best_error", "best.n_tied")
    )


def join_forecasts_to_actuals(
    actuals: DataFrame,
    forecasts: DataFrame,
    layout: SeriesLayout,
    models: Sequence[str],
) -> DataFrame:
    """Left join each ``actual`` value to its finite forecasts, pivoted to one column per model."""
    join_keys = [layout.key, layout.time]
    model_aggs = (
        F.max(F.when(F.col("model") == m, F.col("forecast"))).alias(m) for m in models
    )
    pivoted = (
        forecasts.filter(is_finite("forecast")).groupBy(*join_keys).agg(*model_aggs)
    )
    return actuals.select(*join_keys, F.col(layout.value).alias("actual")).join(
        pivoted, join_keys, "left"
    )
