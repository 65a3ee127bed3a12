from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablestats.llm import simhash
from tests.llm.rows import docs_of


def plain_fingerprint(text: str) -> int:
    table = {c: c + 32 for c in range(65, 91)}
    words = text.translate(table).translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], radius: int) -> dict[int, int]:
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(group[b] for b in values if (a ^ b).bit_count() <= radius)
            changed |= least != group[a]
            group[a] = least
    return group


@pytest.mark.parametrize("spread", [4, 12, 64])
def test_tree_finds_every_link(monkeypatch, spread):
    monkeypatch.setattr(simhash, "LEAF", 16)
    rng = random.Random(spread)
    values = {rng.getrandbits(spread) for _ in range(300)}
    for v in list(values)[:100]:
        values.add(v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    points = np.array(sorted(values), np.uint64)
    links = []
    for _, part in simhash.deal(simhash.build_tree(points, 5, 2), points, 2):
        links += [tuple(map(int, x)) for block in simhash.near_links(part, 2) for x in block]
    expected, got = plain_components(sorted(values), 2), {v: v for v in values}
    assert all(expected[a] == expected[b] for a, b in links)
    for _ in range(len(values)):
        before = dict(got)
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
        if got == before:
            break
    assert got == expected


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("ABCdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 400))) for _ in range(60)]
    texts = [*base, *(t.replace("A", "x", 1) for t in base), None, "", "one", "two words", "One", "é  b\tc\n" * 9, "w " * 90_000]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    group, first = plain_components(sorted(set(prints)), 2), defaultdict(lambda: 10**9)
    for i, p in enumerate(prints):
        first[group[p]] = min(first[group[p]], i)
    assert [got[i].component_id for i in range(len(texts))] == [first[group[p]] for p in prints]
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first.values())
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_long_chain_is_one_group(spark):
    chain = [sum(1 << b for b in range(n)) for n in range(0, 60, 2)]
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(chain)], "fingerprint long, first long")
    from tablestats.llm.components import connected_components

    roots = connected_components(simhash.fingerprint_links(rows, 2))
    assert roots.count() == len(chain) and roots.select(F.countDistinct("root")).first()[0] == 1
