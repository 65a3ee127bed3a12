from __future__ import annotations

import random
import re
from collections import Counter

from tablestats.llm.spelling import near_words, spelling_variants
from tests.llm.rows import docs_of


def apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def misspelt(rng: random.Random, word: str) -> str:
    i = rng.randrange(len(word) + 1)
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abé") + word[i:], word[:i] + rng.choice("abé") + word[i + 1 :]])


def test_pairs_equal_brute_force_and_come_once(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(2, 9))) for _ in range(500)}
    words |= {misspelt(rng, w) for w in list(words) if len(w) > 3} | {"a" * n for n in range(2, 40)} | {"abab" * 8, "ab" * 15 + "a"}
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [frozenset((r.word_a, r.word_b)) for r in near_words(rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {frozenset((a, b)) for a in words for b in words if a < b and apart(a, b)}


def test_variants_equal_brute_force(spark):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdeÉñ") for _ in range(rng.randint(6, 10))) for _ in range(30)]
    pool = [w for i, w in enumerate(base) for _ in range(1 + i * i)]
    pool += [misspelt(rng, rng.choice(pool)) for _ in range(400)]
    pool += ["chainedx"] * 2 + ["chainedxy"] * 20 + ["chainedxyz"] * 200 + ["CHAINEDXYZ"] * 5
    rng.shuffle(pool)
    texts = [rng.choice([" ", "-", "1", "_"]).join(pool[i : i + 50]) for i in range(0, len(pool), 50)]
    texts += [None, "", "short", "x" * 100_000, "once-only"]
    counts = Counter()
    for t in texts:
        for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if apart(w, v)] for w in words}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    expected = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        expected.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    got = spelling_variants(docs_of(spark, texts).repartition(5)).collect()
    assert len(got) == len(words) and set(map(tuple, got)) == expected
    assert any(r.word == "chainedx" and r.root == "chainedxyz" for r in got)
    assert spelling_variants(docs_of(spark, [None])).count() == 0
    assert spelling_variants(docs_of(spark, ["a"]).limit(0)).count() == 0
