from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablestats.operators.statespace import StateModel, kalman_smooth
from tablestats.plans import tracks
from tests.helpers import assert_same_rows, sql_frame


def _brute_rts(y, model):
    """Textbook filter and RTS smoother over one whole series, covariances carried along."""
    a, q, r, p0 = model.transition, model.process_cov, model.observation_cov, model.initial_cov
    n, d = y.shape
    ms, ps, pps = [], [], []
    m, p = y[0].copy(), p0.copy()
    for t in range(n):
        if t > 0:
            m, p = a @ m, a @ p @ a.T + q
        pps.append(p)
        k = p @ np.linalg.inv(p + r)
        m = m + k @ (y[t] - m)
        p = (np.eye(d) - k) @ p @ (np.eye(d) - k).T + k @ r @ k.T
        ms.append(m)
        ps.append(p)
    s = [None] * n
    s[-1] = ms[-1]
    for t in range(n - 2, -1, -1):
        pred = a @ ps[t] @ a.T + q
        g = ps[t] @ a.T @ np.linalg.inv(pred)
        s[t] = ms[t] + g @ (s[t + 1] - a @ ms[t])
    return np.array(s)


@pytest.mark.parametrize("model", [tracks.GPS_MODEL])
def test_chunked_smoother_equals_whole_series(spark, model):
    # A made-up long random walk for one hot key, plus a short and a one-point series.
    rng = np.random.default_rng(3)
    rows = []
    walk = np.cumsum(rng.normal(size=(1500, 2)), axis=0) * np.sqrt(np.diag(model.process_cov)) + 40
    rows += [("hot", i, float(walk[i, 0]), float(walk[i, 1])) for i in range(1500)]
    rows += [("short", i, float(40 + rng.normal()), float(10 + rng.normal())) for i in range(30)]
    rows += [("single", 0, 41.0, 11.0)]
    df = spark.createDataFrame(rows, "key string, t int, u double, v double")
    got = kalman_smooth(df, ["key"], [F.col("t")], ["u", "v"], model, ["su", "sv"], chunk=100).toPandas()
    assert len(got) == len(rows)
    for key, part in pd.DataFrame(rows, columns=["key", "t", "u", "v"]).groupby("key"):
        part = part.sort_values("t")
        exp = _brute_rts(part[["u", "v"]].to_numpy(), model)
        mine = got[got.key == key].sort_values("t")
        scale = np.abs(exp).max() + 1e-300
        assert np.max(np.abs(mine[["su", "sv"]].to_numpy() - exp)) <= 1e-9 * scale


def _brute_fit_rows(data_dir):
    sql = """
    WITH d AS (SELECT DISTINCT host, timestamp,
                 CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
                 CASE WHEN isnan(cpu_percent) THEN NULL ELSE cpu_percent END AS cpu_percent,
                 CASE WHEN isnan(fan_rpm) THEN NULL ELSE fan_rpm END AS fan_rpm,
                 CASE WHEN isnan(sys_load_1) THEN NULL ELSE sys_load_1 END AS sys_load_1 FROM sensor_readings),
    n AS (SELECT *, lead(temperature) OVER (PARTITION BY host ORDER BY timestamp NULLS FIRST, temperature NULLS FIRST,
                 cpu_percent NULLS FIRST, fan_rpm NULLS FIRST, sys_load_1 NULLS FIRST) AS nt FROM d)
    SELECT temperature, cpu_percent, fan_rpm, sys_load_1, trunc(coalesce(nt, 30)) AS next_temp FROM n
    WHERE temperature IS NOT NULL AND cpu_percent IS NOT NULL AND fan_rpm IS NOT NULL AND sys_load_1 IS NOT NULL
    """
    return sql_frame(data_dir, sql)


@pytest.mark.parametrize("folder", ["sf001", "sf01"])
def test_track_length_matches_sql(spark, request, folder):
    sf001 = request.getfixturevalue(folder)
    assert_same_rows(tracks.track_length(spark, sf001), sql_frame(sf001, tracks.TRACK_LENGTH_SQL))


def test_track_length_on_odd_rows(spark, odd):
    assert_same_rows(tracks.track_length(spark, odd), sql_frame(odd, tracks.TRACK_LENGTH_SQL))


def test_gpx_round_trip(spark, sf001, scratch_dir):
    points = tracks._points(spark, sf001)
    out = os.path.join(scratch_dir, "gpx")
    lengths = tracks.write_clean_tracks(spark, sf001, out).toPandas()
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    root = ET.fromstring(text)
    ns = {"g": "http://www.topografix.com/GPX/1/1"}
    trks = root.findall("g:trk", ns)
    smooth = tracks.smooth_tracks(points).toPandas().sort_values(["track_id", "seq"])
    assert len(trks) == smooth.track_id.nunique() == len(lengths)
    got = [(float(p.get("lat")), float(p.get("lon"))) for t in trks for p in t.iter("{%s}trkpt" % ns["g"])]
    assert np.allclose(np.array(got), smooth[["lat", "lon"]].to_numpy(), atol=1e-8)
    assert (lengths.smoothed_length_m <= lengths.raw_length_m + 1e-6).all()
