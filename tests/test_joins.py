from __future__ import annotations

import math

import numpy as np
import pytest

from tablestats.operators import spacetree
from tablestats.operators.joins import nearest_join


def _haversine(lat1, lon1, lat2, lon2, r=6_371_000.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("shard,cell", [(100_000, 256), (40, 3), (5, 1)])
def test_nearest_matches_brute_force(spark, monkeypatch, shard, cell):
    monkeypatch.setattr(spacetree, "SHARD", shard)
    monkeypatch.setattr(spacetree, "SAMPLE", 100)
    monkeypatch.setattr(spacetree, "CELL", cell)
    # Made-up places: clustered and scattered stations, two stations sharing a spot, a row without coordinates.
    rng = np.random.default_rng(11)
    stations = [(i, float(rng.uniform(-80, 80)), float(rng.uniform(-180, 180))) for i in range(60)]
    stations += [(100 + i, 49.0 + rng.normal(0, 0.01), -123.0 + rng.normal(0, 0.01)) for i in range(20)]
    stations += [(500, 10.0, 10.0), (499, 10.0, 10.0)]
    points = [(j, float(rng.uniform(-85, 85)), float(rng.uniform(-180, 180))) for j in range(300)]
    points += [(900, 49.0, -123.0), (901, 10.0, 10.0), (902, None, 5.0)]
    right = spark.createDataFrame(stations, "sid long, lat double, lon double")
    left = spark.createDataFrame(points, "pid long, plat double, plon double")
    got = {r.pid: (r.sid, r.distance) for r in nearest_join(left, right, "plat", "plon", "sid", "lat", "lon", 6_371_000.0).collect()}
    assert len(got) == len(points)
    for pid, plat, plon in points:
        if plat is None:
            assert got[pid] == (None, None)
            continue
        best = min((_haversine(plat, plon, la, lo), sid) for sid, la, lo in stations)
        assert got[pid][0] == best[1]
        assert got[pid][1] == pytest.approx(best[0], rel=1e-9, abs=1e-6)
