from __future__ import annotations

import random
from fractions import Fraction

from tablestats.llm.periodic_runs import periodic_runs, run_report
from tests.llm.rows import docs_of


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, seen = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            # The smallest period of a stretch is met first.
            if stop > start and length >= max(6, 4 * period) and (start, length) not in seen:
                seen.add((start, length))
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def expected(doc_id: int, text: str | None) -> tuple:
    words = [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    runs = plain_runs(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return doc_id, len(runs), *shown, "".join(f"{s},{n},{p}\n" for s, n, p in runs), kept.encode()


def made_up(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(1, 6)):
        some = [rng.choice("aabcdé") for _ in range(rng.choice([1, 2, 3, 4, 6, 7, 11, 12, 30]))]
        words += (some * 9)[: rng.randint(0, 7 * len(some))]
    return rng.choice([" ", "\t ", "\n"]).join(words)


def test_runs_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(400)]
    pair = ["x y z", "x y z w"]
    texts += [" ".join((pair * 3 + pair[:1]) * 5), "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "a b c " * 4 + "a b", None, "", " \t", "word", "  " * 7]
    got = {r.doc_id: tuple(r) for r in periodic_runs(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert (*got[i][:7], bytes(got[i][7])) == expected(i, text), text


def test_long_texts_and_empty_tables(spark):
    phrase = " ".join(map(str, range(5000)))
    texts = ["same " * 300_000, " ".join([phrase] * 5), " ".join([phrase] * 3), " ".join(map(str, range(100_000)))]
    got = [tuple(r)[:6] for r in periodic_runs(docs_of(spark, texts)).orderBy("doc_id").collect()]
    none = (None,) * 4
    assert got == [(0, 1, 0, 300_000, 1, 300_000_000), (1, 1, 0, 25_000, 5000, 5000), (2, 0, *none), (3, 0, *none)]
    assert run_report(docs_of(spark, texts).limit(0)).count() == 0
