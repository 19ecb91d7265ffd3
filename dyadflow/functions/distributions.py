"""Tail probabilities of test statistics, evaluated on aggregated results.

These are scalar helpers for the last step of a test (one value per test,
after Spark has aggregated the data); they are wrapped as vectorised pandas
UDFs so results stay DataFrames.  Standard series and continued-fraction
forms (Numerical Recipes style) keep them free of SciPy.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def _gamma_p_series(a: float, x: float) -> float:
    term = total = 1.0 / a
    ap = a
    for _ in range(10_000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_q_fraction(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return 1.0 - _gamma_p_series(a, x)
    return _gamma_q_fraction(a, x)


def chi2_sf(stat: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    if stat is None or dof is None or math.isnan(stat) or dof <= 0:
        return float("nan")
    return gamma_q(dof / 2.0, stat / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or math.isnan(t) or math.isnan(dof) or dof <= 0:
        return float("nan")
    return beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))


def kolmogorov_sf(x: float) -> float:
    """P(K > x) for the asymptotic Kolmogorov distribution."""
    if x is None or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    if x < 1.18:
        # Small-x form converges faster.
        y = math.exp(-(math.pi**2) / (8 * x * x))
        s = sum(y ** ((2 * k - 1) ** 2) for k in range(1, 50))
        return 1.0 - math.sqrt(2 * math.pi) / x * s
    return 2.0 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * x * x) for k in range(1, 101))


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


@pandas_udf(DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) for s, d in zip(stat, dof)], dtype="float64")


@pandas_udf(DoubleType())
def _t_two_sided_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([student_t_two_sided(a, b) for a, b in zip(t, dof)], dtype="float64")


@pandas_udf(DoubleType())
def _kolmogorov_udf(x: pd.Series) -> pd.Series:
    return pd.Series([kolmogorov_sf(v) for v in x], dtype="float64")


def chi2_pvalue(stat: Column, dof: Column) -> Column:
    return _chi2_sf_udf(stat.cast("double"), dof.cast("double"))


def t_pvalue(t: Column, dof: Column) -> Column:
    return _t_two_sided_udf(t.cast("double"), dof.cast("double"))


def kolmogorov_pvalue(x: Column) -> Column:
    return _kolmogorov_udf(x.cast("double"))
