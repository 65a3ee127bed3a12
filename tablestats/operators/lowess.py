"""Robust locally weighted linear regression (LOWESS) of many keyed series.

For a point p of a series of n points sorted by x, the neighbourhood is the
k = max(2, floor(frac · n)) consecutive points nearest in x (the window slides
right only while that strictly shortens the reach, so distance ties keep the
earlier points). Neighbours are weighted by the tricube of their distance over
the largest distance in the window, times their robustness weight, and a
weighted straight line is evaluated at x_p. Points with equal x share the fit
of the first of them. Each robustifying pass recomputes the weights from the
residuals: bisquare of |residual| / (6 · median |residual|) per series.

Exact LOWESS touches k points per point, frac · n² work per pass. The series
are cut into chunks of consecutive positions; a chunk's task also receives the
k + 1 points on either side, which is all any of its windows can reach, so the
result does not depend on the cut. Passes are separate Spark rounds, with the
median residual per series computed between them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from .ranking import positions_within
from .summaries import exact_quantiles

# Rows of the (points x window) weight matrix built at once inside a task.
_BLOCK_CELLS = 4_000_000


def _windows(xs: np.ndarray, p: np.ndarray, n: int, k: int) -> np.ndarray:
    """First index of the k-point window of each local index ``p`` (binary search
    on the monotone sliding rule; indices are local to ``xs``, offset fixed by caller)."""
    lo = np.maximum(p - k + 1, 0)
    hi = np.minimum(p, n - k)
    a, b = lo.copy(), hi.copy()
    while np.any(a < b):
        mid = (a + b) // 2
        right = np.minimum(mid + k, n - 1)
        stop = (mid >= n - k) | (xs[p] - xs[mid] <= xs[right] - xs[p])
        b = np.where(stop & (a < b), mid, b)
        a = np.where(~stop & (a < b), mid + 1, a)
    return a


def fit_points(xs: np.ndarray, ys: np.ndarray, rw: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Local linear fits at ``targets`` (indices into the sorted arrays)."""
    n = len(xs)
    out = np.empty(len(targets))
    block = max(1, _BLOCK_CELLS // max(k, 1))
    for s in range(0, len(targets), block):
        p = targets[s : s + block]
        left = _windows(xs, p, n, k)
        idx = left[:, None] + np.arange(k)[None, :]
        dx = xs[idx] - xs[p][:, None]
        radius = np.maximum(xs[p] - xs[left], xs[left + k - 1] - xs[p])
        with np.errstate(divide="ignore", invalid="ignore"):
            d = np.where(radius[:, None] > 0, np.abs(dx) / radius[:, None], 0.0)
        w = np.where(d < 1.0, (1.0 - d**3) ** 3, 0.0) * rw[idx]
        sw = w.sum(axis=1)
        safe = np.where(sw > 0, sw, 1.0)
        xm = (w * dx).sum(axis=1) / safe
        ym = (w * ys[idx]).sum(axis=1) / safe
        cx = dx - xm[:, None]
        var = (w * cx * cx).sum(axis=1)
        cov = (w * cx * ys[idx]).sum(axis=1)
        slope_ok = var > 1e-12 * np.maximum(radius, 1e-300) ** 2
        slope = np.where(slope_ok, cov / np.where(slope_ok, var, 1.0), 0.0)
        fit = ym - slope * xm
        out[s : s + block] = np.where(sw > 0, fit, ys[p])
    return out


def lowess(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    out_col: str,
    frac: float,
    iterations: int = 3,
    chunk: int = 50_000,
) -> DataFrame:
    """Add ``out_col``, the robust LOWESS fit of ``y`` on ``x`` within each ``keys`` series.

    Rows with a null ``x`` or ``y`` are dropped.
    """
    keys = list(keys)
    spark = df.sparkSession
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pos = positions_within(pts, keys, [F.col(x), F.col(y)], "_lw_pos")
    per_key = pos.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lw_n"))
    runs = pos.groupBy(*keys, x).agg(F.min("_lw_pos").alias("_lw_run"))
    base = pos.join(per_key, keys).join(runs, keys + [x])
    base = base.withColumn("_lw_k", F.least(F.greatest(F.lit(2), F.floor(F.col("_lw_n") * frac)), F.col("_lw_n")).cast("long"))
    base = base.withColumn("_lw_size", F.greatest(F.lit(int(chunk)), F.col("_lw_k")).cast("long"))
    size, kk, p = F.col("_lw_size"), F.col("_lw_k"), F.col("_lw_pos")
    own = F.floor(F.col("_lw_run") / size).cast("long")
    c_lo = F.greatest(F.lit(0).cast("long"), (F.ceil((p - kk) / size) - 1).cast("long"))
    c_hi = F.floor((p + kk) / size).cast("long")
    chunks = F.array_distinct(F.concat(F.array(own), F.sequence(c_lo, c_hi)))
    base = base.select(*df.columns, "_lw_pos", "_lw_run", "_lw_n", "_lw_k", "_lw_size", F.explode(chunks).alias("_lw_chunk"))
    base = _cut(base.withColumn("_lw_rw", F.lit(1.0)))
    cols = list(df.columns)

    def one_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_lw_pos", kind="stable")
        c = int(pdf["_lw_chunk"].iloc[0])
        size_ = int(pdf["_lw_size"].iloc[0])
        k = int(pdf["_lw_k"].iloc[0])
        posv = pdf["_lw_pos"].to_numpy()
        first = int(posv[0])
        # Local arrays cover positions first .. last; windows are clipped to the series.
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf[y].to_numpy(dtype=float)
        rw = pdf["_lw_rw"].to_numpy(dtype=float)
        runv = pdf["_lw_run"].to_numpy()
        mine = (runv // size_) == c
        starts = np.unique(runv[mine])
        local = starts - first
        # The block holds every position the windows of its targets can reach
        # (k + 1 on either side) and ends where the series ends, so the window
        # rule applied to the block gives the same windows as on the whole series.
        fits = fit_points(xs, ys, rw, local, k)
        fit_of = dict(zip(starts.tolist(), fits.tolist()))
        out = pdf.loc[mine, [*keys, "_lw_pos"]].copy()
        out["_lw_fit"] = [fit_of[r] for r in runv[mine]]
        return out

    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)
    fit_schema = key_schema + ", _lw_pos long, _lw_fit double"
    current = base
    fitted = None
    for it in range(iterations + 1):
        fitted = current.groupBy(*keys, "_lw_chunk").applyInPandas(one_pass, fit_schema)
        fitted = _cut(fitted)
        if it == iterations:
            break
        own_rows = current.where(F.col("_lw_chunk") == F.floor(F.col("_lw_run") / F.col("_lw_size")))
        resid = own_rows.join(fitted, keys + ["_lw_pos"]).select(
            *keys, "_lw_pos", F.abs(F.col(y) - F.col("_lw_fit")).alias("_lw_res")
        )
        med = exact_quantiles(resid, "_lw_res", [0.5], keys, names=["_lw_med"])
        u = F.when(F.col("_lw_med") > 0, F.least(F.col("_lw_res") / (6.0 * F.col("_lw_med")), F.lit(1.0))).otherwise(
            F.when(F.col("_lw_res") == 0, 0.0).otherwise(1.0)
        )
        weights = resid.join(med, keys).select(*keys, "_lw_pos", F.pow(1.0 - u * u, 2).alias("_lw_rw"))
        current = _cut(current.drop("_lw_rw").join(weights, keys + ["_lw_pos"]))
    own_rows = base.where(F.col("_lw_chunk") == F.floor(F.col("_lw_run") / F.col("_lw_size")))
    return own_rows.join(fitted, keys + ["_lw_pos"]).select(*cols, F.col("_lw_fit").alias(out_col))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise between passes: a reliable checkpoint when the session has a
    checkpoint folder, else a cached copy."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
