"""Additive trend-plus-seasonality forecasts for one short daily series.

The model follows Taylor and Letham, *Forecasting at Scale* (2018):

    y(t) = m + k t + sum_j delta_j (t - s_j)+ + weekly(t) [+ yearly(t)] + noise

with time scaled to 0-1 over the fitted history and ``y`` scaled by its
largest absolute value. The Laplace prior on the slope changes ``delta_j``
becomes an L1 penalty (scale ``changepoint_scale``) and the normal prior on
the Fourier coefficients an L2 penalty (scale ``seasonality_scale``); the
maximum a-posteriori fit is found by iteratively reweighted ridge regression.

These functions work on one product's series (a few hundred rows) inside a
grouped Pandas UDF; Spark distributes the products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
YEARLY_ORDER = 10
YEARLY_MIN_DAYS = 730
BAND_Z = 1.959963984540054  # two-sided 95% normal quantile
_IRLS_STEPS = 30
_TREND_PRIOR_SCALE = 5.0


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    angle = 2.0 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / period
    return np.hstack([np.sin(angle), np.cos(angle)])


class TrendModels:
    """One series fitted once for each pair of flexibility scales.

    All fits share the design and its products with the series, so each step
    solves their small systems together. :meth:`predict` takes any days (as
    ``datetime64[D]``).
    """

    def __init__(self, days: np.ndarray, y: np.ndarray, changepoint_scales: np.ndarray,
                 seasonality_scales: np.ndarray):
        day_num = days.astype("datetime64[D]").astype(np.int64).astype(float)
        self.t0 = day_num.min()
        self.span = max(day_num.max() - self.t0, 1.0)
        self.y_scale = float(np.max(np.abs(y))) or 1.0
        t = (day_num - self.t0) / self.span
        n_cp = min(N_CHANGEPOINTS, max(len(t) - 1, 0))
        history = np.sort(t)[: max(int(np.floor(len(t) * CHANGEPOINT_RANGE)), 1)]
        if n_cp > 0 and len(history) > 1:
            idx = np.linspace(0, len(history) - 1, n_cp + 1).round().astype(int)[1:]
            self.changepoints = np.unique(history[idx])
        else:
            self.changepoints = np.empty(0)
        self.yearly = (day_num.max() - day_num.min()) >= YEARLY_MIN_DAYS
        self._n_trend_cols = 2 + len(self.changepoints)
        self._n_weekly = 2 * WEEKLY_ORDER
        self._fit(self._design(day_num), y / self.y_scale, np.asarray(changepoint_scales, float),
                  np.asarray(seasonality_scales, float))

    def _fit(self, x: np.ndarray, target: np.ndarray, changepoint_scales: np.ndarray,
             seasonality_scales: np.ndarray) -> None:
        fits, width = len(changepoint_scales), x.shape[1]
        cp, diagonal = slice(2, self._n_trend_cols), np.arange(width)
        pen = np.zeros((fits, width))
        pen[:, :2] = 1.0 / _TREND_PRIOR_SCALE ** 2
        pen[:, self._n_trend_cols:] = 1.0 / seasonality_scales[:, None] ** 2
        xtx, xty, squares = x.T @ x, x.T @ target, target @ target
        sigma2 = np.full(fits, max(float(np.var(target)), 1e-4))
        w = np.tile(np.linalg.lstsq(x, target, rcond=None)[0], (fits, 1))
        left = np.arange(fits)  # fits that still move
        for _ in range(_IRLS_STEPS):
            # |d| / tau is replaced by d^2 / (2 tau |d_prev|): a quadratic
            # bound that meets the L1 term at the previous solution.
            pen[left, cp] = 1.0 / (changepoint_scales[left, None] * np.maximum(np.abs(w[left, cp]), 1e-6))
            systems = xtx / sigma2[left, None, None]
            systems[:, diagonal, diagonal] += pen[left]
            w_new = np.linalg.solve(systems, (xty / sigma2[left, None])[:, :, None])[:, :, 0]
            # The squared residuals' sum, from the products that all fits share.
            rest = squares - 2 * w_new @ xty + ((w_new @ xtx) * w_new).sum(axis=1)
            sigma2[left] = np.maximum(rest / len(target), 1e-8)
            moved = np.max(np.abs(w_new - w[left]), axis=1) >= 1e-7
            w[left] = w_new
            left = left[moved]
            if not len(left):
                break
        self.coef, self.sigma = w, np.sqrt(sigma2)

    def _design(self, day_num: np.ndarray) -> np.ndarray:
        t = (day_num - self.t0) / self.span
        cols = [np.ones_like(t)[:, None], t[:, None],
                np.maximum(t[:, None] - self.changepoints[None, :], 0.0),
                _fourier(day_num, 7.0, WEEKLY_ORDER)]
        if self.yearly:
            cols.append(_fourier(day_num, 365.25, YEARLY_ORDER))
        return np.hstack(cols)

    def _design_at(self, days: np.ndarray) -> np.ndarray:
        return self._design(days.astype("datetime64[D]").astype(np.int64).astype(float))

    def predict_all(self, days: np.ndarray) -> np.ndarray:
        """yhat of every fit (rows) and day (columns)."""
        return self.coef @ self._design_at(days).T * self.y_scale

    def predict(self, days: np.ndarray, fit: int = 0) -> pd.DataFrame:
        """trend, weekly, yhat and a 95% band (from the residual spread) per day, by one of the fits."""
        parts = self._design_at(days) * self.coef[fit][None, :]
        trend = parts[:, : self._n_trend_cols].sum(axis=1)
        weekly = parts[:, self._n_trend_cols: self._n_trend_cols + self._n_weekly].sum(axis=1)
        yhat = parts.sum(axis=1)
        band = BAND_Z * self.sigma[fit]
        s = self.y_scale
        return pd.DataFrame({"trend": trend * s, "weekly": weekly * s, "yhat": yhat * s,
                             "yhat_lower": (yhat - band) * s, "yhat_upper": (yhat + band) * s})


def fit_and_predict(days: np.ndarray, y: np.ndarray, future_days: np.ndarray,
                    changepoint_scale: float, seasonality_scale: float) -> pd.DataFrame:
    """Fit on the non-null ``y`` and predict ``future_days``; empty fits predict nulls."""
    ok = ~np.isnan(y)
    if ok.sum() < 2:
        nan = np.full(len(future_days), np.nan)
        return pd.DataFrame({"trend": nan, "weekly": nan, "yhat": nan,
                             "yhat_lower": nan, "yhat_upper": nan})
    return TrendModels(days[ok], y[ok], [changepoint_scale], [seasonality_scale]).predict(future_days)
