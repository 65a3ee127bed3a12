from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tablestats.operators.lowess import lowess


def _brute(x, y, frac, iterations=3):
    """The definition, point by point: sliding k-window, tricube, weighted line, bisquare passes."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    n = len(x)
    k = min(max(2, int(np.floor(frac * n))), n)
    rw = np.ones(n)
    for it in range(iterations + 1):
        fit = np.empty(n)
        left = 0
        for i in range(n):
            while left + k < n and x[i] - x[left] > x[left + k] - x[i]:
                left += 1
            if i > 0 and x[i] == x[i - 1]:
                fit[i] = fit[i - 1]
                continue
            j = np.arange(left, left + k)
            radius = max(x[i] - x[left], x[left + k - 1] - x[i])
            d = np.abs(x[j] - x[i]) / radius if radius > 0 else np.zeros(k)
            w = np.where(d < 1, (1 - d**3) ** 3, 0.0) * rw[j]
            if w.sum() <= 0:
                fit[i] = y[i]
                continue
            xm = (w * (x[j] - x[i])).sum() / w.sum()
            ym = (w * y[j]).sum() / w.sum()
            var = (w * (x[j] - x[i] - xm) ** 2).sum()
            b = (w * (x[j] - x[i] - xm) * y[j]).sum() / var if var > 1e-12 * radius**2 else 0.0
            fit[i] = ym - b * xm
        if it == iterations:
            break
        res = np.abs(y - fit)
        med = np.median(res)
        u = np.minimum(res / (6 * med), 1.0) if med > 0 else np.where(res == 0, 0.0, 1.0)
        rw = (1 - u**2) ** 2
    out = np.empty(n)
    out[order] = fit
    return out


@pytest.mark.parametrize("chunk", [40, 100_000])
def test_chunked_lowess_equals_definition(spark, chunk):
    # Made-up series: a noisy sine with outliers and repeated x values, plus a two-point and a one-point series.
    rng = np.random.default_rng(5)
    xs = np.sort(rng.integers(0, 600, 500)).astype(float)
    ys = np.sin(xs / 50) + rng.normal(0, 0.1, len(xs))
    ys[::37] += 5
    rows = [("a", float(a), float(b)) for a, b in zip(xs, ys)] + [("b", 1.0, 2.0), ("b", 3.0, 1.0), ("c", 0.0, 7.0)]
    df = spark.createDataFrame(rows, "key string, x double, y double").distinct()
    got = lowess(df, ["key"], "x", "y", "fit", 0.05, chunk=chunk).toPandas()
    data = pd.DataFrame(rows, columns=["key", "x", "y"]).drop_duplicates()
    for key, part in data.groupby("key"):
        exp = _brute(part.x.to_numpy(), part.y.to_numpy(), 0.05)
        mine = got[got.key == key].merge(part.assign(exp=exp), on=["key", "x", "y"])
        assert len(mine) == len(part)
        assert np.allclose(mine.fit, mine.exp, rtol=1e-9, atol=1e-9)


def test_lowess_reproduces_a_line(spark):
    rows = [("k", float(i), 3.0 * i - 2.0) for i in range(200)]
    got = lowess(spark.createDataFrame(rows, "key string, x double, y double"), ["key"], "x", "y", "fit", 0.1).toPandas()
    assert np.allclose(got.fit, 3.0 * got.x - 2.0)
