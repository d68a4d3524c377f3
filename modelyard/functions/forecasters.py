"""Statistical forecasters. Each takes a matrix of equal-length series, one per row.

Each task fits series of the same length as one batch, so time loops are vectorized across series.
Series are fitted independently. Every forecaster returns ``horizon`` steps per row.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Search grids for the level, trend and seasonal smoothing parameters.
LEVEL_WEIGHTS = (0.05, 0.2, 0.4, 0.6, 0.8, 1.0)
TREND_WEIGHTS = (0.0, 0.01, 0.05)
SEASON_WEIGHTS = (0.0, 0.1, 0.3)
# Search grid for the changepoint penalty; the last value makes the trend almost linear.
RIDGE_PENALTIES = (0.01, 0.3, 1e4)
# Secondary seasonal periods: yearly for daily data, weekly for hourly data.
LONG_SEASONS = {7: 365.25, 24: 168}


class Forecast(NamedTuple):
    """Forecast values, with model orders and per-step seasonal factors where applicable."""

    values: np.ndarray
    orders: np.ndarray | None = None
    factors: np.ndarray | None = None


def effective_season_length(history: np.ndarray, season: int) -> int:
    """Return ``season`` if the history covers two full cycles, otherwise 1.

    With less history, seasonality cannot be separated from the trend.
    """
    if history.shape[1] < 3:
        raise ValueError("a trend needs at least 3 steps")
    return season if history.shape[1] >= 2 * season else 1


def _seasonal_medians(values: np.ndarray, season: int, offset: int = 0) -> np.ndarray:
    """Return each row's median per seasonal phase, for values starting at step ``offset``."""
    phases = (values[:, (phase - offset) % season :: season] for phase in range(season))
    return np.stack([np.median(phase, axis=1) for phase in phases], axis=1)


def _centered_moving_average(
    history: np.ndarray, season: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the moving average over one season and the observation at each window's center."""
    moving_avg = sliding_window_view(history, season, axis=1).mean(axis=2)
    return moving_avg, history[:, season // 2 : season // 2 + moving_avg.shape[1]]


def _fit_linear_trend(history: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a least-squares line to each row and evaluate it over the history and horizon."""
    n = history.shape[1]
    steps = np.arange(n + horizon) - (n - 1) / 2
    mean = history.mean(axis=1, keepdims=True)
    return mean + np.outer(
        (history - mean) @ steps[:n] / (steps[:n] @ steps[:n]), steps
    )


def smoothing(history: np.ndarray, horizon: int, season: int) -> Forecast:
    """Forecast with additive Holt-Winters, grid searching for the lowest one-step-ahead error."""
    n = history.shape[1]
    rows = np.arange(len(history))
    alpha, beta, gamma = np.array(
        list(product(LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS))
    ).T
    season = effective_season_length(history, season)
    moving_avg, observed = _centered_moving_average(history, season)
    pattern = _seasonal_medians(observed - moving_avg, season, season // 2)
    grid_ones = np.ones_like(alpha)
    seasonal = pattern.T[:, :, None] * grid_ones
    trend = np.median(np.diff(moving_avg), axis=1, keepdims=True) * grid_ones
    level = history[:, [0]] - seasonal[0] - trend
    loss = np.zeros_like(level)
    for step in range(n):
        error = history[:, [step]] - level - trend - seasonal[step % season]
        loss += np.abs(error)
        level += trend + alpha * error
        trend += alpha * beta * error
        seasonal[step % season] += (1 - alpha) * gamma * error
    best = loss.argmin(axis=1)
    future_steps = np.arange(horizon)
    trend_line = level[rows, best, None] + trend[rows, best, None] * (future_steps + 1)
    return Forecast(trend_line + seasonal[:, rows, best][(n + future_steps) % season].T)


def _seasonal_factors(history: np.ndarray, horizon: int, season: int) -> np.ndarray:
    """Return multiplicative seasonal factors over the history and horizon.

    Factors are 1 unless the series is strictly positive and clearly seasonal.
    """
    season = effective_season_length(history, season)
    positive = np.where((history > 0).all(axis=1, keepdims=True), history, 1.0)
    moving_avg, observed = _centered_moving_average(positive, season)
    pattern = _seasonal_medians(observed / moving_avg, season, season // 2)
    factors = pattern[:, np.arange(history.shape[1] + horizon) % season]
    adjusted = positive / factors[:, : history.shape[1]]
    roughness = [
        np.abs(np.diff(values, 2)).sum(axis=1) for values in (adjusted, positive)
    ]
    return np.where((roughness[0] < 0.9 * roughness[1])[:, None], factors, 1.0)


def _fit_exponential_smoothing(history: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit simple exponential smoothing and return each row's final level and best alpha."""
    alpha = np.array(LEVEL_WEIGHTS)
    level = history[:, [0]] * np.ones_like(alpha)
    loss = np.zeros_like(level)
    for values in history.T:
        error = values[:, None] - level
        loss += error**2
        level += alpha * error
    best = loss.argmin(axis=1)[:, None]
    return np.take_along_axis(level, best, axis=1), alpha[best]


def theta(history: np.ndarray, horizon: int, season: int) -> Forecast:
    """Forecast a smoothed level plus half the linear trend (Hyndman and Billah, 2003)."""
    n = history.shape[1]
    factors = _seasonal_factors(history, horizon, season)
    adjusted = history / factors[:, :n]
    level, alpha = _fit_exponential_smoothing(adjusted)
    slope = np.diff(_fit_linear_trend(adjusted, 0)[:, :2])
    drift = slope / 2 * (np.arange(horizon) + (1 - (1 - alpha) ** n) / alpha)
    return Forecast((level + drift) * factors[:, n:])


def four_theta(history: np.ndarray, horizon: int, season: int) -> Forecast:
    """Forecast by averaging the linear trend and the smoothed theta line (theta = 2)."""
    n = history.shape[1]
    factors = _seasonal_factors(history, horizon, season)
    adjusted = history / factors[:, :n]
    trend_line = _fit_linear_trend(adjusted, horizon)
    level, _ = _fit_exponential_smoothing(2 * adjusted - trend_line[:, :n])
    return Forecast((trend_line[:, n:] + level) / 2 * factors[:, n:])


def trend_season(
    history: np.ndarray,
    horizon: int,
    season: int,
    changepoints: int = 25,
    stiffness: float = 0.01,
    harmonics: int = 3,
) -> Forecast:
    """Forecast with a piecewise linear trend plus Fourier seasonality, fitted by ridge regression.

    ``stiffness`` is the ridge penalty and applies only to slope changes. The secondary seasonal
    period is included when the history covers at least two full cycles.
    """
    n = history.shape[1]
    fourier_terms = []
    for period in (season, LONG_SEASONS.get(season, np.inf)):
        if n >= 2 * period:
            orders = np.arange(1, min(harmonics, (period - 1) // 2) + 1)
            angles = 2 * np.pi * np.arange(n + horizon)[:, None] * orders / period
            fourier_terms += [np.sin(angles), np.cos(angles)]
    last = history[:, [-1]]
    projection = _trend_projection(n, horizon, changepoints, stiffness, *fourier_terms)
    return Forecast(last + (history - last) @ projection[n:].T)


def _trend_projection(
    n: int,
    horizon: int,
    changepoints: int,
    stiffness: float,
    *fourier_terms: np.ndarray,
) -> np.ndarray:
    """Return the matrix that maps a series to its ridge fit over the history and horizon."""
    steps = np.arange(n + horizon)[:, None] / n
    hinge_terms = np.maximum(steps - np.linspace(0, 0.8, changepoints + 1)[1:], 0)
    design = np.hstack([hinge_terms, np.ones_like(steps), steps, *fourier_terms])
    penalty = np.diag(stiffness * (np.arange(design.shape[1]) < changepoints))
    return design @ np.linalg.solve(design[:n].T @ design[:n] + penalty, design[:n].T)


def multiplicative(
    history: np.ndarray, horizon: int, season: int, changepoints: int = 25
) -> Forecast:
    """Forecast with a piecewise linear trend multiplied by seasonal factors with mean 1.

    The ridge penalty is selected per series by lowest BIC, so noisy series keep a linear trend.
    """
    n = history.shape[1]
    pattern = _shrunk_seasonal_factors(
        history, effective_season_length(history, season)
    )
    factors = pattern[:, np.arange(n + horizon) % pattern.shape[1]]
    adjusted = history / factors[:, :n]
    last = adjusted[:, [-1]]
    trends, bics = [], []
    for penalty in RIDGE_PENALTIES:
        projection = _trend_projection(n, horizon, changepoints, penalty)
        trends.append(last + (adjusted - last) @ projection.T)
        rss = ((trends[-1][:, :n] - adjusted) ** 2).sum(axis=1)
        bics.append(n * np.log(rss + 1e-300) + np.trace(projection) * np.log(n))
    trend = np.array(trends)[np.argmin(bics, axis=0), np.arange(len(history))]
    return Forecast((trend * factors)[:, n:], factors=factors[:, n:])


def _shrunk_seasonal_factors(history: np.ndarray, season: int) -> np.ndarray:
    """Estimate ratio-to-moving-average seasonal factors, shrunk toward 1 in proportion to noise."""
    moving_avg, observed = _centered_moving_average(history, season)
    ratios = np.divide(
        observed, moving_avg, out=np.ones_like(moving_avg), where=moving_avg != 0
    )
    pattern = _seasonal_medians(ratios, season, season // 2)
    abs_dev = np.abs(
        ratios - pattern[:, (np.arange(ratios.shape[1]) + season // 2) % season]
    )
    # Estimate the variance of the median from the median absolute deviation, assuming normality.
    noise = (
        3.45 * np.median(abs_dev, axis=1, keepdims=True) ** 2 * season / ratios.shape[1]
    )
    signal = pattern.var(axis=1, keepdims=True)
    weight = np.divide(
        signal - noise, signal, out=np.zeros_like(signal), where=signal > noise
    )
    # Floor the factors so an all-zero phase cannot cause division by zero in seasonal adjustment.
    shrunk = np.maximum(
        1 + weight * (pattern - pattern.mean(axis=1, keepdims=True)), 0.01
    )
    return shrunk / shrunk.mean(axis=1, keepdims=True)


def lagged_values(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Return zero-padded lags 1 to ``n_lags`` for each step, including one step past the end."""
    padded = np.pad(values, ((0, 0), (n_lags, 0)))
    return sliding_window_view(padded, n_lags, axis=1)[:, :, ::-1]


def _solve_ridge(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    return np.linalg.solve(gram + 1e-3 * np.eye(gram.shape[1]), moments)


def arima(
    history: np.ndarray, horizon: int, season: int, max_ar: int = 8, max_ma: int = 8
) -> Forecast:
    """Forecast using ARIMA(p, 1, q) with drift, fitted by two-stage Hannan-Rissanen (1982).

    A high-order autoregression estimates the innovations. Each (p, q) candidate then requires
    solving one small linear system, and the stationary model with the lowest BIC is selected.
    """
    if history.shape[1] < 30:
        raise ValueError("ARIMA needs at least 30 steps")
    diffs = np.diff(history)
    drift = diffs.mean(axis=1, keepdims=True)
    scale = diffs.std(axis=1, keepdims=True)
    values = (diffs - drift) / np.where(scale > 0, scale, 1.0)
    n, target = values.shape[1], values[:, :, None]
    ar_lags = lagged_values(values, min(2 * max(max_ar, max_ma, season), n // 4))[
        :, :n
    ].copy()
    residuals = (
        values
        - (ar_lags @ _solve_ridge(ar_lags.mT @ ar_lags, ar_lags.mT @ target))[:, :, 0]
    )
    lagged = np.dstack(
        [lagged_values(values, max_ar), lagged_values(residuals, max_ma)]
    )
    gram = lagged[:, :n].mT @ lagged[:, :n]
    moments = lagged[:, :n].mT @ target

    best_bic = np.full(len(values), np.inf)
    orders = np.zeros((len(values), 2), dtype=np.int32)
    weights = np.zeros((len(values), max_ar + max_ma))
    for p, q in product(range(max_ar + 1), range(max_ma + 1)):
        if p + q > n // 4:
            continue
        terms = np.r_[:p, max_ar : max_ar + q]
        fitted = np.zeros_like(weights)
        fitted[:, terms] = _solve_ridge(
            gram[:, terms[:, None], terms], moments[:, terms]
        )[:, :, 0]
        rss = (values**2).sum(axis=1) - (fitted * moments[:, :, 0]).sum(axis=1)
        bic = n * np.log(np.maximum(rss, 1e-9)) + (p + q) * np.log(n)
        improved = np.flatnonzero(bic < best_bic)
        improved = improved[_is_stationary(fitted[improved, :p])]
        best_bic[improved], orders[improved], weights[improved] = (
            bic[improved],
            (p, q),
            fitted[improved],
        )

    state = lagged[:, n]
    future_diffs = np.empty((len(values), horizon))
    for step in range(horizon):
        future_diffs[:, step] = (state * weights).sum(axis=1)
        state = np.roll(state, 1, axis=1)
        state[:, :1] = future_diffs[:, [step]]
        state[:, max_ar : max_ar + 1] = 0
    return Forecast(
        history[:, [-1]] + (drift + scale * future_diffs).cumsum(axis=1), orders
    )


def _is_stationary(coefficients: np.ndarray) -> np.ndarray:
    n_series, order = coefficients.shape
    companion = np.tile(np.eye(order, k=-1), (n_series, 1, 1))
    companion[:, :1] = coefficients[:, None]
    return (np.abs(np.linalg.eigvals(companion)) < 1).all(axis=1)
