"""Kalman filtering and Rauch-Tung-Striebel smoothing of many keyed series.

The state is observed directly (H = I). Because the model is fixed, the
filter and smoother gains depend only on a row's position in its series, not
on the data: the driver runs the covariance recursion once (Joseph form, which
stays symmetric and positive when the observation noise is tiny next to the
initial covariance) until the gains stop changing.

A series is then cut into chunks of consecutive positions. Each chunk is
processed in one task together with a halo of neighbouring rows on both
sides: the forward pass starts at the front of the halo and the backward pass
at its end. The error from those arbitrary starting points shrinks by the
filter's contraction at every step, and the halo is made long enough for it
to fall below double precision, so a chunked series gives the same values as
an uncut one while no task ever holds more than one chunk and its halo. A
series shorter than a chunk is simply processed whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import positions_within

# Relative size below which a starting error counts as gone.
_EPS = 1e-17


@dataclass(frozen=True)
class StateModel:
    """x_t = A x_{t-1} + N(0, Q); y_t = x_t + N(0, R); x_0 ~ N(y_0, P0)."""

    transition: np.ndarray
    observation_cov: np.ndarray
    process_cov: np.ndarray
    initial_cov: np.ndarray

    @staticmethod
    def of(transition, observation_sd, process_sd, initial_cov=None) -> "StateModel":
        """A model from a transition matrix and noise standard deviations per channel."""
        a = np.asarray(transition, dtype=float)
        r = np.diag(np.asarray(observation_sd, dtype=float) ** 2)
        q = np.diag(np.asarray(process_sd, dtype=float) ** 2)
        p0 = np.eye(len(a)) if initial_cov is None else np.asarray(initial_cov, dtype=float)
        return StateModel(a, r, q, p0)


@dataclass(frozen=True)
class Gains:
    """Filter gains K_t and smoother gains G_t by position; the last entry holds for all later positions."""

    filter_gain: np.ndarray
    smoother_gain: np.ndarray
    halo: int

    def k(self, t: int) -> np.ndarray:
        return self.filter_gain[min(t, len(self.filter_gain) - 1)]

    def g(self, t: int) -> np.ndarray:
        return self.smoother_gain[min(t, len(self.smoother_gain) - 1)]


def _contraction_steps(m: np.ndarray, cap: int) -> int:
    """Steps after which |m^n| (spectral norm) is below the tolerance; an error if that takes over ``cap``."""
    p = np.eye(len(m))
    for n in range(1, cap + 1):
        p = m @ p
        if np.linalg.norm(p, 2) < _EPS:
            return n
    raise ValueError(f"a starting error does not vanish within {cap} steps; the series cannot be smoothed in chunks")


def gains(model: StateModel, max_steps: int = 100_000) -> Gains:
    """Position-dependent gains, computed until they are constant to double precision."""
    a, q, r, p0 = model.transition, model.process_cov, model.observation_cov, model.initial_cov
    d = len(a)
    eye = np.eye(d)
    ks, ps, preds = [], [], []
    p_pred = p0
    stable = 0
    for t in range(max_steps):
        if t > 0:
            p_pred = a @ ps[-1] @ a.T + q
        k = p_pred @ np.linalg.inv(p_pred + r)
        ik = eye - k
        p = ik @ p_pred @ ik.T + k @ r @ k.T
        p = (p + p.T) / 2
        if ks and np.max(np.abs(k - ks[-1])) <= 1e-16 * max(1.0, np.max(np.abs(k))):
            stable += 1
        else:
            stable = 0
        ks.append(k)
        ps.append(p)
        preds.append(p_pred)
        if stable >= 3:
            break
    # G_t = P_t A' (A P_t A' + Q)^-1, from the filtered covariance at t.
    gs = [p @ a.T @ np.linalg.inv(a @ p @ a.T + q) for p in ps]
    f_steady = (eye - ks[-1]) @ a
    halo = max(_contraction_steps(f_steady, max_steps), _contraction_steps(gs[-1], max_steps))
    return Gains(np.array(ks), np.array(gs), halo)


def smooth_array(y: np.ndarray, positions: np.ndarray, model: StateModel, g: Gains) -> np.ndarray:
    """RTS-smoothed means of consecutive observations ``y`` (rows) at ``positions``.

    The first row starts the filter: at position 0 it is the model's initial
    mean (the first observation, filtered once); elsewhere it is a stand-in
    whose error the halo washes out.

    The rows are cut into stretches, and each step advances all stretches at
    once. A stretch starts a halo before its own rows, past the first gains,
    so the steps taken grow with the square root of the number of rows.
    """
    n, a = len(y), model.transition.T
    length = min(max(len(g.filter_gain) + g.halo, math.isqrt(n)), n)
    starts, halo = np.arange(0, n, length), g.halo if length < n else 0
    kt, gt = (gain[np.minimum(positions, len(gain) - 1)] for gain in (g.filter_gain, g.smoother_gain))

    m, state = np.empty_like(y), np.zeros((len(starts), y.shape[1]))
    for step in range(-halo, length):
        at = starts + step
        here = np.flatnonzero((at >= 0) & (at < n))
        i = at[here]
        # The first row of a stretch is its own prediction.
        before = np.where(((i == 0) | (step == -halo))[:, None], y[i], state[here] @ a)
        state[here] = before + np.einsum("nij,nj->ni", kt[i], y[i] - before)
        if step >= 0:
            m[i] = state[here]

    s = np.empty_like(y)
    for step in range(length + halo - 1, -1, -1):
        at = starts + step
        here = np.flatnonzero(at < n)
        i = at[here]
        last = (i == n - 1) | (step == length + halo - 1)
        after = np.where(last[:, None], 0, state[here] - m[i] @ a)
        state[here] = m[i] + np.einsum("nij,nj->ni", gt[i], after)
        if step < length:
            s[i] = state[here]
    return s


def kalman_smooth(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    observed: Sequence[str],
    model: StateModel,
    out_cols: Sequence[str],
    chunk: int = 100_000,
) -> DataFrame:
    """Add the smoothed state (``out_cols``) to every row of each ``keys`` series.

    Rows must have non-null ``observed`` values; ``order`` must be a total
    order within a series. ``chunk`` is the number of own rows per task; it is
    raised to at least the gains' transient plus the halo so that every halo
    starts where the gains are already constant.
    """
    keys, observed, out_cols = list(keys), list(observed), list(out_cols)
    g = gains(model)
    halo = g.halo
    size = max(int(chunk), len(g.filter_gain) + halo, 2 * halo, 1)
    pos = positions_within(df, keys, order, "_ks_pos")
    own = F.floor(F.col("_ks_pos") / size).cast("long")
    offset = F.col("_ks_pos") - own * size
    targets = F.array_compact(
        F.array(
            own,
            F.when((offset < halo) & (own > 0), own - 1),
            F.when(offset >= size - halo, own + 1),
        )
    )
    tagged = pos.withColumn("_ks_chunk", F.explode(targets))
    cols = list(df.columns)
    out_schema = (
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        + "".join(f", `{c}` double" for c in out_cols)
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_ks_pos", kind="stable")
        positions = pdf["_ks_pos"].to_numpy()
        s = smooth_array(pdf[observed].to_numpy(dtype=float), positions, model, g)
        mine = (positions // size) == pdf["_ks_chunk"].to_numpy()
        out = pdf.loc[mine, cols].copy()
        for j, c in enumerate(out_cols):
            out[c] = s[mine, j]
        return out

    return tagged.groupBy(*keys, "_ks_chunk").applyInPandas(run, out_schema)
