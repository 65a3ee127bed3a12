from __future__ import annotations

import numpy as np
import pytest

from tablestats.operators import spacetree


def places(seed: int, n: int, axes: int) -> np.ndarray:
    """Points of very uneven density, many on a coarse grid."""
    rng = np.random.default_rng(seed)
    some = rng.normal(size=(n, axes)) * 10.0 ** rng.integers(-6, 2, size=(n, 1))
    return np.concatenate([some, np.round(some[: n // 2]), np.zeros((n // 4, axes))])


def test_cells_are_small_unless_points_are_equal():
    points = places(1, 4000, 3)
    tree = spacetree.build(points, 50)
    cells = list(spacetree.deal(tree, points, np.zeros(len(points))))
    assert sum(len(rows) for _, rows in cells) == len(points)
    assert all(len(rows) <= 50 or np.ptp(points[rows], axis=0).max() == 0 for _, rows in cells)


@pytest.mark.parametrize("k", [1, 7])
def test_nearest_equal_brute_force(spark, monkeypatch, k):
    for name, value in (("SAMPLE", 300), ("SHARD", 200), ("CELL", 16), ("BLOCK", 5000)):
        monkeypatch.setattr(spacetree, name, value)
    points, queries = places(2, 900, 2), np.unique(np.concatenate([places(3, 200, 2), np.full((1, 2), 500.0)]), axis=0)
    p = spark.createDataFrame([(row.tolist(), i) for i, row in enumerate(points)], "_at array<double>, id long")
    q = spark.createDataFrame([(row.tolist(),) for row in queries], "_at array<double>")
    got: dict = {}
    for r in spacetree.nearest_points(q, p, k).collect():
        got.setdefault(tuple(r["_query"]), []).append(r["_away"])
    for row in queries:
        away = np.sort(np.sqrt(((points - row) ** 2).sum(axis=1)))
        shown = np.sort(got[tuple(row)])
        assert np.allclose(shown[:k], away[:k], rtol=1e-9)
        assert len(shown) >= (away <= away[k - 1]).sum()
    assert spacetree.nearest_points(q, p.limit(0), k).count() == spacetree.nearest_points(q.limit(0), p, k).count() == 0
    assert spacetree.nearest_points(q.limit(1), p.limit(3), 9).count() == 3
