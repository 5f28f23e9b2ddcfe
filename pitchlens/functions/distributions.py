"""Upper-tail probabilities of the F and Student t distributions.

Spark SQL has neither distribution, so these are Arrow-batched pandas UDFs.
They run only on aggregated rows (one per model term or test), never on input
rows. Both reduce to the regularised incomplete beta function, evaluated with
its continued fraction (modified Lentz method).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
_EPS = 1e-15
_MAX_TERMS = 200_000


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, _MAX_TERMS + 1):
        m2 = 2 * m
        step = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + step * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + step / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        step = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + step * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + step / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def f_upper_tail_value(f: float, d1: float, d2: float) -> float:
    """P(F > f) for F(d1, d2); NaN when undefined."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (f, d1, d2)):
        return math.nan
    if d1 <= 0 or d2 <= 0 or f < 0 or math.isinf(f):
        return math.nan
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def t_two_sided_value(t: float, df: float) -> float:
    """P(|T| > |t|) for Student t with ``df`` degrees of freedom; NaN when undefined."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in (t, df)):
        return math.nan
    if df <= 0 or math.isinf(t):
        return math.nan
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


@F.pandas_udf(T.DoubleType())
def _f_upper_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_tail_value(*v) for v in zip(f.astype(float), d1.astype(float),
                                                           d2.astype(float))], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_value(*v) for v in zip(t.astype(float), df.astype(float))],
                     dtype="float64")


def f_test_p_value(f: Column, df1: Column, df2: Column) -> Column:
    """Upper-tail p-value of an F statistic; null when any input is null or undefined."""
    ok = f.isNotNull() & df1.isNotNull() & df2.isNotNull()
    p = _f_upper_tail(f.cast("double"), df1.cast("double"), df2.cast("double"))
    return F.when(ok, F.nanvl(p, F.lit(None).cast("double")))


def t_test_p_value(t: Column, df: Column) -> Column:
    """Two-sided p-value of a t statistic; null when any input is null or undefined."""
    ok = t.isNotNull() & df.isNotNull()
    p = _t_two_sided(t.cast("double"), df.cast("double"))
    return F.when(ok, F.nanvl(p, F.lit(None).cast("double")))
