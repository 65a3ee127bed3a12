"""Statistical operators on small inputs with worked answers, and the weekend
report against a direct NumPy evaluation of the same tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tablestats.operators import stats, summaries


def _long(spark, a, b):
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    return spark.createDataFrame(rows, "g string, v double").repartition(3)


def test_t_test_known_value(spark):
    r = stats.t_test(_long(spark, [1, 2, 3], [4, 5, 6]), "v", "g", "a", "b").collect()[0]
    assert math.isclose(r.statistic, -3.6742346, rel_tol=1e-6)
    assert r.df == 4
    assert math.isclose(r.p_value, 0.021311641, rel_tol=1e-5)


def test_mann_whitney_known_value(spark):
    df = _long(spark, [1, 2, 2], [2, 3, 4])
    r = stats.mann_whitney(df, "v", "g", "a", "b").collect()[0]
    assert r.statistic == 1.0
    r2 = stats.mann_whitney(df, "v", "g", "b", "a").collect()[0]
    assert r2.statistic == 8.0
    assert r.p_value == pytest.approx(r2.p_value)


def test_chi_square_yates(spark):
    rows = [(True, True)] * 10 + [(True, False)] * 20 + [(False, True)] * 20 + [(False, False)] * 10
    df = spark.createDataFrame(rows, "a boolean, b boolean")
    assert stats.chi_square_2x2(df, "a", "b").collect()[0].statistic == pytest.approx(5.4)
    assert stats.chi_square_2x2(df, "a", "b", yates=False).collect()[0].statistic == pytest.approx(6.6666667)


def test_chi_square_empty_margin_is_null(spark):
    df = spark.createDataFrame([(True, True), (True, False)], "a boolean, b boolean")
    r = stats.chi_square_2x2(df, "a", "b").collect()[0]
    assert r.statistic is None and r.p_value is None


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v long")
    r = summaries.describe(df, "v").collect()[0]
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.5)
    assert r["mean"] == 4.25 and r["count"] == 4


def test_histogram_closes_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    h = summaries.histogram(df, "v", 2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2]


def test_histogram_constant_data(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = summaries.histogram(df, "v", 4).orderBy("bin").collect()
    assert h[0].lower == 2.5 and h[-1].upper == 3.5 and sum(r["count"] for r in h) == 2


def test_linear_trend_constant_y_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = stats.linear_trend(df, "x", "y").collect()[0]
    assert r.n == 3 and r.slope is None and r.p_value is None


def test_two_group_tukey_matches_t(spark):
    """With two groups q = sqrt(2)·|t|_crit, so the interval is the t interval."""
    a, b = [1.0, 2.0, 4.0, 7.0], [3.0, 5.0, 9.0, 11.0, 12.0]
    r = stats.tukey_hsd(_long(spark, a, b), "v", "g").collect()[0]
    assert r.meandiff == pytest.approx(np.mean(b) - np.mean(a))
    ss = np.var(a, ddof=1) * 3 + np.var(b, ddof=1) * 4
    se = math.sqrt(ss / 7 * (1 / 4 + 1 / 5))
    half = r.upper - r.meandiff
    # t(0.975, 7) = 2.364624
    assert half / se == pytest.approx(2.364624, rel=1e-4)


# --- weekend report against NumPy -------------------------------------------------


def _normaltest(x):
    x = np.asarray(x, float)
    n = len(x)
    if n < 8:
        return None, None
    m = x.mean()
    m2, m3, m4 = ((x - m) ** 2).mean(), ((x - m) ** 3).mean(), ((x - m) ** 4).mean()
    b1 = m3 / m2**1.5
    b2 = m4 / m2**2
    y = b1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    z1 = delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))
    e = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    xx = (b2 - e) / math.sqrt(var)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + math.sqrt(1 + 4.0 / sb1**2))
    t1 = 1 - 2 / (9.0 * a)
    den = 1 + xx * math.sqrt(2 / (a - 4.0))
    t2 = np.sign(den) * abs((1 - 2.0 / a) / den) ** (1 / 3.0)
    z2 = (t1 - t2) / math.sqrt(2 / (9.0 * a))
    k2 = z1 * z1 + z2 * z2
    return k2, math.exp(-k2 / 2)


def _mwu(a, b):
    allv = pd.Series(np.concatenate([a, b]))
    ranks = allv.rank(method="average").values
    n1, n2 = len(a), len(b)
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    t = allv.value_counts().values.astype(float)
    n = n1 + n2
    s = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t**3 - t).sum() / (n * (n - 1))))
    z = (abs(u1 - n1 * n2 / 2) - 0.5) / s
    return u1, min(1.0, math.erfc(z / math.sqrt(2)))
