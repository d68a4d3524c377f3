"""Seasonal ARIMA for a matrix of equal-length series, one per row.

The model is ``ar(B) sar(B^s) (1 - B) (1 - B^s) y = ma(B) sma(B^s) error``. Coefficients are fitted
by Gauss-Newton to minimize the conditional sum of squares. A stepwise search increases each
series' orders until its BIC stops improving.
"""

from __future__ import annotations

import numpy as np

from modelyard.functions.forecasters import (
    Forecast,
    lagged_values,
    effective_season_length,
)

# Coefficients are indexed by series, factor and lag. The factors are the AR, MA, seasonal AR and
# seasonal MA lag polynomials, each 1 + c1 * B + c2 * B^2 ... Applying them to the differenced
# series with these exponents gives the residuals.
_POWERS = np.array([1, -1, 1, -1])
_NEWTON_STEPS = 8


def seasonal_arima(
    history: np.ndarray, horizon: int, season: int = 12, max_order: int = 8
) -> Forecast:
    """Forecast with SARIMA, selecting AR, MA, seasonal AR and seasonal MA orders up to ``max_order``.

    A history shorter than two seasonal cycles is differenced twice and has no seasonal terms.
    """
    season = effective_season_length(history, season)
    first_diffs = np.diff(history)
    diffs = first_diffs[:, season:] - first_diffs[:, :-season]
    scale = np.abs(diffs).mean(axis=1, keepdims=True)
    model = _SpectralArima(
        diffs / np.where(scale > 0, scale, 1.0), season, max_order, horizon
    )
    orders, coefficients = model.search()

    future_diffs = np.hstack(
        [first_diffs[:, -season:], scale * model.continued(coefficients)]
    )
    for step in range(horizon):
        future_diffs[:, season + step] += future_diffs[:, step]
    return Forecast(
        history[:, [-1]] + future_diffs[:, season:].cumsum(axis=1),
        orders.astype(np.int32),
    )


class _SpectralArima:
    """Applies lag polynomials and their inverses in the frequency domain to avoid looping over time.

    Series are damped before the FFT to prevent an infinite impulse response from wrapping around.
    """

    def __init__(
        self, diffs: np.ndarray, season: int, max_order: int, horizon: int
    ) -> None:
        self._n, self._horizon = diffs.shape[1], horizon
        self._size = 1 << (3 * (self._n + horizon) // 2).bit_length()
        self._damping = 1e-8 ** (np.arange(self._size) / self._size)
        self._lags = np.outer([1, 1, season, season], np.arange(1, max_order + 1))
        self._allowed = (3 * self._lags <= self._n).sum(axis=1) * [
            1,
            1,
            season > 1,
            season > 1,
        ]
        delay = self._damping[1] * np.exp(-2j * np.pi * np.fft.rfftfreq(self._size))
        self._delays = delay ** self._lags[:, :, None]
        self._spectra = self._transform(diffs)

    def search(self) -> tuple[np.ndarray, np.ndarray]:
        """Run a stepwise BIC search and return each series' orders and coefficients."""
        active = np.arange(len(self._spectra))
        orders = np.zeros((len(active), 4), int)
        coefficients = np.zeros((len(active), *self._lags.shape))
        best_bic = self._bic(active, orders, coefficients)
        while len(active):
            base_orders = orders.copy()
            base_coefficients = coefficients.copy()
            for increment in np.eye(4, dtype=int):
                rows = active[
                    (base_orders[active] + increment <= self._allowed).all(axis=1)
                ]
                trial_orders = base_orders[rows] + increment
                fitted = self._fit(rows, trial_orders, base_coefficients[rows])
                bic = self._bic(rows, trial_orders, fitted)
                improved = bic < best_bic[rows]
                best_bic[rows[improved]], orders[rows[improved]] = (
                    bic[improved],
                    trial_orders[improved],
                )
                coefficients[rows[improved]] = fitted[improved]
            active = np.flatnonzero((orders != base_orders).any(axis=1))
        return orders, coefficients

    def continued(self, coefficients: np.ndarray) -> np.ndarray:
        """Forecast the differenced series over the horizon, assuming future innovations are zero."""
        response = _frequency_response(self._factors(coefficients))
        residuals = self._restore(self._spectra * response, self._n)
        diffs = self._restore(
            self._transform(residuals) / response, self._n + self._horizon
        )
        return diffs[:, self._n :]

    def _fit(
        self, rows: np.ndarray, orders: np.ndarray, start_params: np.ndarray
    ) -> np.ndarray:
        """Fit coefficients by Gauss-Newton.

        A step that fails to reduce the error or leaves the stable region is retried at half size.
        """
        term_mask = np.arange(self._lags.shape[1]) < orders[:, :, None]
        factor_idx, lag_idx = np.nonzero(term_mask.any(axis=0))
        lags = self._lags[factor_idx, lag_idx]
        best = start_params.copy()
        step_size = np.ones((len(rows), 1))
        for _ in range(_NEWTON_STEPS if len(rows) else 0):
            factors = self._factors(best)
            spectra = self._spectra[rows] * _frequency_response(factors)
            residuals = self._restore(spectra, self._n)
            derivatives = _POWERS[:, None] * self._restore(
                spectra[:, None] / factors, self._n
            )
            lagged = lagged_values(derivatives.reshape(-1, self._n), lags.max())[:, :-1]
            jacobian = lagged[
                4 * np.arange(len(rows))[:, None] + factor_idx, :, lags - 1
            ]
            jacobian *= term_mask[:, factor_idx, lag_idx, None]
            gram = jacobian @ jacobian.mT + 1e-3 * np.eye(len(lags))
            trial = best.copy()
            step = np.linalg.solve(gram, jacobian @ residuals[..., None])[..., 0]
            trial[:, factor_idx, lag_idx] -= step_size * step
            improved = _is_stable(trial) & (
                self._squares(rows, trial) < (residuals**2).sum(axis=1)
            )
            best[improved] = trial[improved]
            step_size = np.where(
                improved[:, None], np.minimum(2 * step_size, 1), step_size / 2
            )
        return best

    def _bic(
        self, rows: np.ndarray, orders: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        rss = np.maximum(self._squares(rows, coefficients), 1e-9)
        return self._n * np.log(rss) + orders.sum(axis=1) * np.log(self._n)

    def _squares(self, rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        spectra = self._spectra[rows] * _frequency_response(self._factors(coefficients))
        return (self._restore(spectra, self._n) ** 2).sum(axis=1)

    def _factors(self, coefficients: np.ndarray) -> np.ndarray:
        return 1 + (coefficients.swapaxes(0, 1) @ self._delays).swapaxes(0, 1)

    def _transform(self, values: np.ndarray) -> np.ndarray:
        return np.fft.rfft(values * self._damping[: values.shape[-1]], self._size)

    def _restore(self, spectra: np.ndarray, length: int) -> np.ndarray:
        return np.fft.irfft(spectra, self._size)[..., :length] / self._damping[:length]


def _frequency_response(factors: np.ndarray) -> np.ndarray:
    return factors[:, 0] * factors[:, 2] / (factors[:, 1] * factors[:, 3])


def _is_stable(coefficients: np.ndarray) -> np.ndarray:
    """Check that all lag polynomial roots lie outside the unit circle, using step-down recursion."""
    stable = np.ones(len(coefficients), bool)
    while coefficients.shape[-1]:
        last = coefficients[..., -1:]
        rest = coefficients[..., :-1]
        stable &= (np.abs(last) < 1).all(axis=(1, 2))
        divisor = np.where(np.abs(last) < 1, 1 - last**2, np.inf)
        coefficients = (rest - last * rest[..., ::-1]) / divisor
    return stable
