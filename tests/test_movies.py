"""Fuzzy title correction against a brute-force difflib search."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import numpy as np
import pytest

from tablestats.operators.fuzzy import fuzzy_match
from tablestats.plans import movies
from tests.helpers import sql_frame


def brute(raw: str, vocab: list[str], cutoff=0.6):
    best, score = None, -1.0
    for c in vocab:
        r = SequenceMatcher(None, c, raw, autojunk=False).ratio()
        if r >= cutoff and (r > score or (r == score and c > best)):
            best, score = c, r
    return best, (score if best is not None else None)


def test_tie_goes_to_greatest(spark):
    d = spark.createDataFrame([("abcd",)], "t string")
    v = spark.createDataFrame([("abcx",), ("abcz",), ("abcy",)], "w string")
    r = fuzzy_match(d, "t", v, "w").collect()[0]
    assert r.match == "abcz" and r.score == 0.75


@pytest.mark.parametrize("cutoff", [0.6, 0.85])
def test_matches_brute_force(spark, odd, cutoff):
    ratings = spark.read.parquet(f"{odd}/movie_ratings.parquet")
    titles = spark.read.parquet(f"{odd}/movie_titles.parquet")
    got = {r.raw: (r.match, r.score) for r in fuzzy_match(ratings, "title", titles, "title", cutoff).collect()}
    vocab = sorted(set(sql_frame(odd, "SELECT title FROM movie_titles").title))
    raws = set(sql_frame(odd, "SELECT DISTINCT title FROM movie_ratings WHERE title IS NOT NULL").title)
    exp = {}
    for s in raws:
        b, sc = brute(s, vocab, cutoff)
        if b is not None:
            exp[s] = (b, sc)
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] and got[k][1] == pytest.approx(exp[k][1])


@pytest.mark.parametrize("cutoff", [0.2, 0.5, 0.6, 0.75, 1.0])
def test_short_and_repetitive_strings(spark, cutoff):
    rng = random.Random(cutoff)
    some = lambda n, longest: {"".join(rng.choice("aabcé ") for _ in range(rng.randint(0, longest))) for _ in range(n)}
    vocab, raws = sorted(some(120, 7) | {"", "abcabcabc" * 3}), some(300, 9) | {"cab" * 9, "z", "a" * 500}
    d = spark.createDataFrame([(r,) for r in raws] * 2 + [(None,)], "t string")
    v = spark.createDataFrame([(w,) for w in vocab] * 2 + [(None,)], "w string")
    got = {r.raw: (r.match, r.score) for r in fuzzy_match(d, "t", v, "w", cutoff).collect()}
    assert got == {s: found for s in raws if (found := brute(s, vocab, cutoff))[0] is not None}
    assert fuzzy_match(d, "t", v.limit(0), "w", cutoff).count() == fuzzy_match(d.limit(0), "t", v, "w", cutoff).count() == 0


def test_average_ratings(spark, sf001):
    got = {r.title: r.rating for r in movies.average_ratings(spark, sf001).collect()}
    vocab = sorted(set(sql_frame(sf001, "SELECT title FROM movie_titles").title))
    rat = sql_frame(sf001, "SELECT title, rating FROM movie_ratings WHERE title IS NOT NULL")
    best = {s: brute(s, vocab)[0] for s in set(rat.title)}
    rat["valid"] = rat.title.map(best)
    rat = rat[rat.valid.notna() & rat.rating.notna()]
    exp = rat.groupby("valid").rating.mean()
    assert set(got) == set(exp.index)
    for t, m in exp.items():
        assert got[t] == np.rint(m * 100) / 100
