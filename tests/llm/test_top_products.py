from __future__ import annotations

import math
import random

import pytest

from tablestats.llm import top_products as tp


def plain(rows: list, every: int, k: int) -> list:
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            v = [max(-tp.LARGEST, min(tp.LARGEST, math.floor(256 * x))) for x in v]
            whole[i] = min(whole.get(i, v), v)
    found = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_equals_brute_force(spark, monkeypatch, spread):
    for name, value in (("PIVOTS", 20), ("QUERIES", 25), ("VECTORS", 300), ("CHUNK", 5000)):
        monkeypatch.setattr(tp, name, value)
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(centres)]) for i in range(1500)]
    same = rows[3][1]
    rows += [(i, same) for i in range(1500, 2200)]
    rows += [(2200, None), (2205, [1.0, None]), (2210, [float("nan")] * 6), (2215, [float("inf")] * 6), (None, same)]
    rows += [(2220, []), (2225, [0.5, 2.0]), (2230, [0.0] * 6), rows[5], (10, [-9.0] * 6)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cell string")
    got = tp.top_products(df, df.where("vec_id % 5 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 5)


def test_large_components_and_thin_tables(spark):
    rows = [(i, [float(10**i), 1.0, -(3.0**i)]) for i in range(12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, tp.top_products(df, df, 3).collect())) == plain(rows, 1, 3)
    few = df.limit(3)
    assert tp.top_products(few, few, 5).count() == 6
    assert tp.top_products(df.limit(0), df, 5).count() == tp.top_products(df, df.limit(0), 5).count() == 0
    assert tp.top_products(df.limit(1), df.limit(1), 5).count() == 0
