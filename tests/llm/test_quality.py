from __future__ import annotations

from collections import Counter

import pytest

from tablestats.llm import quality
from tablestats.tables import load
from tests.llm.rows import docs_of


def plain_measures(text: str) -> tuple[int, ...]:
    for c in "\t\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(w.count(c) for w in words for c in "#*$%&|<>"), len(covered)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_measures_equal_plain_counts(spark, request, folder):
    docs = load(spark, request.getfixturevalue(folder), "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.ledger(docs).collect():
        if "\t" not in texts[r.doc_id]:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words) == plain_measures(texts[r.doc_id])


def test_lines_bits_and_ablations(spark):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, good + "\n x\n\n x\nx\n", good + " # $ % & * < >", "aa bb cc " * 30, None, "", "x" * 99_999]
    found = quality.ledger(docs_of(spark, texts))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1].n_dup_lines == 1 and rows[1].n_lines == 4
    bit = {name: 1 << i for i, name in enumerate(quality.RULES)}
    assert [rows[i].failures for i in range(6)] == [0, 0, bit["many_symbols"], bit["repeated_passages"], 1, 1]
    assert rows[6].failures == bit["few_words"] | bit["odd_word_length"]
    costs = {r.rule: (r.failed, r.also_kept) for r in quality.ablations(found, "1").collect()}
    assert costs["few_words"] == (3, 2) and costs["many_symbols"] == (1, 1) and costs["odd_word_length"] == (1, 0)
    assert quality.ledger(docs_of(spark, texts).limit(0)).count() == 0
