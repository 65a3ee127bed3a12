from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablestats.llm import suffix_dedup, suffixes
from tests.llm.rows import docs_of


def plain_kept(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    raws = [(t or "").encode() for t in texts]
    count = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    result = []
    for r in raws:
        gone = [False] * len(r)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((bytes(b for b, g in zip(r, gone) if not g), sum(gone), runs))
    return result


def made_up_texts(seed: int, length: int) -> list[str | None]:
    """Random letters with shared, edited and overlapping passages around the length that counts."""
    rng = random.Random(seed)
    letters = "ab" if seed % 3 == 0 else "abcdefgé "
    word = lambda n: "".join(rng.choices(letters, k=n))
    shared = [word(length + rng.randint(-3, 2 * length)) for _ in range(6)]
    texts: list[str | None] = []
    for _ in range(60):
        parts = [word(rng.randint(0, length)) for _ in range(3)]
        for s in rng.choices(shared, k=2):
            a = rng.randint(0, 8)
            parts.insert(rng.randint(0, 3), s[a:] if rng.random() < 0.5 else s[: len(s) - a])
        texts.append("".join(parts))
    edited = list(texts[0] * 2)
    edited[len(edited) // 3] = "Z"
    return [*texts, texts[1], "".join(edited), "ab" * length, "x" * 5 * length, None, "", word(length - 1)]


@pytest.mark.parametrize("seed", range(4))
def test_what_stays_equals_brute_force(spark, seed):
    texts = made_up_texts(seed, 40)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffix_dedup.remaining_bytes(docs_of(spark, texts), length=40).collect()}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, 40)


def test_crowded_parts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", 3)
    monkeypatch.setattr(suffix_dedup, "BUCKET", 20)
    monkeypatch.setattr(suffix_dedup, "LISTED", 50)
    texts = made_up_texts(1, 40)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffix_dedup.remaining_bytes(docs_of(spark, texts), length=40).collect()}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, 40)


def test_ids_that_are_text(spark):
    texts = made_up_texts(2, 40)
    docs = docs_of(spark, texts)
    named = docs.withColumn("doc_id", F.concat(F.lit("doc-"), F.col("doc_id").cast("string")))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffix_dedup.remaining_bytes(named, length=40).collect()}
    assert [got[f"doc-{i}"] for i in range(len(texts))] == plain_kept(texts, 40)


def test_cut_keeps_columns_and_valid_text(spark):
    docs = docs_of(spark, ["é" * 500, "own words", None, "é" * 500 + " more"])
    got = suffix_dedup.cut_repeats(docs)
    assert got.columns == docs.columns
    assert [r.text for r in got.orderBy("doc_id").collect()] == ["", "own words", None, " more"]
    assert suffix_dedup.cut_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("backwards", [False, True])
def test_suffixes_are_sorted_as_bytes(backwards):
    rng = np.random.default_rng(5)
    raw = rng.integers(0, 2, 700).astype(np.uint8)
    start, group = rng.integers(50, 650, 300), rng.integers(0, 4, 300)
    room = np.full(300, 50)
    order, agreed = suffixes.sort_grouped(suffixes.Hashes(raw), group, start, room, backwards)
    part = lambda i: bytes(raw[start[i] - 50 : start[i]][::-1]) if backwards else bytes(raw[start[i] : start[i] + 50])
    assert [(group[i], part(i)) for i in order] == sorted((group[i], part(i)) for i in range(300))
    for i, n in enumerate(agreed):
        a, b = order[i], order[i + 1]
        assert n == (-1 if group[a] != group[b] else next((k for k in range(50) if part(a)[k] != part(b)[k]), 50))
