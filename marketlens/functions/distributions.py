"""Student's t tail probabilities and quantiles as vectorised Pandas UDFs.

Spark SQL has no t distribution, so the CDF is computed from the regularised
incomplete beta function (continued-fraction expansion, evaluated with NumPy
over a whole Arrow batch at once) and quantiles by bisection on that CDF.
They run on small per-group tables (one row per fitted product).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300
_MAX_TERMS = 300


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    return lgamma(a) + lgamma(b) - lgamma(a + b)


def _beta_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h *= step
        if np.all(np.abs(step - 1.0) < _EPS):
            break
    return h


def incomplete_beta(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b) for arrays of equal shape."""
    a, b, x = (np.asarray(v, dtype=float) for v in (a, b, x))
    out = np.full(x.shape, np.nan)
    ok = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    inner = ok & (x > 0) & (x < 1)
    if inner.any():
        ai, bi, xi = a[inner], b[inner], x[inner]
        front = np.exp(ai * np.log(xi) + bi * np.log1p(-xi) - _log_beta(ai, bi))
        direct = xi < (ai + 1.0) / (ai + bi + 2.0)
        res = np.empty(xi.shape)
        if direct.any():
            res[direct] = front[direct] * _beta_fraction(ai[direct], bi[direct], xi[direct]) / ai[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _beta_fraction(bi[flip], ai[flip], 1.0 - xi[flip]) / bi[flip]
        out[inner] = res
    return out


def t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = np.asarray(t, dtype=float), np.asarray(df, dtype=float)
    x = df / (df + t * t)
    p = incomplete_beta(df / 2.0, np.full(t.shape, 0.5), x)
    return np.where(np.isfinite(t) & (df > 0), p, np.nan)


def t_cdf(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    tail = t_two_sided_p(t, df) / 2.0
    return np.where(np.asarray(t) >= 0, 1.0 - tail, tail)


def t_quantile(prob: float, df: np.ndarray) -> np.ndarray:
    """The ``prob`` quantile of Student's t for each ``df``, by bisection on the CDF."""
    df = np.asarray(df, dtype=float)
    lo = np.full(df.shape, -1e6)
    hi = np.full(df.shape, 1e6)
    for _ in range(200):
        mid = (lo + hi) / 2.0
        below = t_cdf(mid, df) < prob
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
        if np.all(hi - lo < 1e-12 * np.maximum(1.0, np.abs(mid))):
            break
    return np.where(df > 0, (lo + hi) / 2.0, np.nan)


@pandas_udf(DoubleType())
def _p_value_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    tv, dv = t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)
    return pd.Series(t_two_sided_p(tv, dv))


def _quantile_udf(prob: float):
    @pandas_udf(DoubleType())
    def quantile(df: pd.Series) -> pd.Series:
        return pd.Series(t_quantile(prob, df.to_numpy(dtype=float, na_value=np.nan)))
    return quantile


def t_p_value(t: Column | str, df: Column | str) -> Column:
    """Two-sided p-value column of Student's t; null when either input is null."""
    tc, dc = (F.col(c) if isinstance(c, str) else c for c in (t, df))
    return F.when(tc.isNotNull() & dc.isNotNull(), _p_value_udf(tc.cast("double"), dc.cast("double")))


def t_critical(prob: float, df: Column | str) -> Column:
    """The ``prob`` quantile of Student's t as a column; null when ``df`` is null."""
    dc = F.col(df) if isinstance(df, str) else df
    return F.when(dc.isNotNull(), _quantile_udf(prob)(dc.cast("double")))


@pandas_udf(DoubleType())
def _normal_p_value_udf(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), na_action="ignore")


def normal_p_value(z: Column) -> Column:
    """Two-sided p-value column of the standard normal distribution; null for null."""
    return F.when(z.isNotNull(), _normal_p_value_udf(z.cast("double")))
