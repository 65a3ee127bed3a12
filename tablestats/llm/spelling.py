"""Spelling variants: frequent words, and the rarer ones that differ from them by one letter.

Two words an edit apart have letter multisets that differ by at most two letters.
As binary vectors, with one bit for each letter and how many times it came before
in the word, their Hamming distance is one (a letter more) or two (a letter
replaced). Partitioning the bits into twice that many parts leaves at least half
of the parts alike, so each word is filed under every choice of half its parts.
An edit also leaves one half of the word as it was, which is part of the same
signature and keeps words of many common letters apart. Words that share a
signature are joined by equality, and the edit distance decides.

Every pair meets the conditions of the join under exactly one signature, so the
links need no second pass for repeats.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.corpus import stored

LETTERS = "A-Za-zÀ-ÿ"
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HELD = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)

# What a word can be in a pair, and which pairs of a signature have not met under another one.
REPLACED, SHORTER, LONGER = 0, 1, 2
ANY, SECOND, BOTH, HALF = 0, 1, 2, 3


def word_counts(texts: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in whole texts; only A to Z are lower-cased. Null texts have none."""
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def taken() -> pa.RecordBatch:
            lower = [w.lower() if w.isascii() else w.translate(UPPER) for w in counts]
            rows = pa.RecordBatch.from_arrays([pa.array(lower, pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py() or ""))
                if len(counts) > HELD:
                    yield taken()
        yield taken()

    found = texts.select(text_col).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _part_hashes(words: list[str], parts: int) -> np.ndarray:
    """For each word and part, a hash of the letters of the word's multiset that fall into the part."""
    sizes = np.array([len(w) for w in words], np.int64)
    letter = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letter, row))
    row, letter = row[order], letter[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (letter[1:] != letter[:-1])
    before = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0))
    bit = (letter * 1024 + before + 1).astype(np.uint64) * MIX
    bit = (bit ^ (bit >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    bit ^= bit >> np.uint64(32)
    found = np.zeros((parts, len(words)), np.uint64)
    np.add.at(found, ((bit % np.uint64(parts)).astype(np.int64), row), bit * MIX)
    return found


def _hashes(texts: list[str]) -> np.ndarray:
    return np.array([crc32(t.encode()) for t in texts], np.uint64)


def signatures(words: list[str]) -> Iterator[tuple[np.ndarray, int, int, np.ndarray, np.ndarray]]:
    """All signatures of ``words``: arrays of keys, each with a role, a rule, and hashes of the parts left out.

    The rule says which pairs have met under no other key: ``ANY``, those that
    differ in the SECOND part left out, those that differ in BOTH, or those
    whose other HALF differs.
    """
    size = np.array([len(w) for w in words], np.uint64)
    four, two = _part_hashes(words, 4), _part_hashes(words, 2)
    every, nothing = four.sum(axis=0, dtype=np.uint64), np.zeros(len(words), np.uint64)
    for role, length in ((REPLACED, size), (SHORTER, size), (LONGER, size - np.uint64(1))):
        half = (length // np.uint64(2)).tolist()
        ends = [(w[:h], w[len(w) - (n - h) :]) for w, h, n in zip(words, half, length.tolist())]
        for side in (0, 1):
            kept = (_hashes([e[side] for e in ends]) * np.uint64(2) + np.uint64(side)) * MIX ^ (length * np.uint64(2) + np.uint64(role != REPLACED))
            if role == REPLACED:
                for a, b in combinations(range(4), 2):
                    rule = BOTH if a else ANY if b == 1 else SECOND
                    yield (kept * MIX + every - four[a] - four[b]) * MIX + np.uint64(4 * a + b), role, rule, four[a], four[b]
            else:
                for a in (0, 1):
                    yield (kept * MIX + two[1 - a]) * MIX + np.uint64(a), role, HALF if side else ANY, nothing, nothing


def _filed(words: DataFrame) -> DataFrame:
    """One row per word and signature."""
    columns = ["key", "role", "rule", "one", "other", "word", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("word").to_pylist()
            for key, role, rule, *parts in signatures(names) if names else ():
                small = [pa.array(np.full(len(key), x, np.int8)) for x in (role, rule)]
                yield pa.RecordBatch.from_arrays([_longs(key), *small, *map(_longs, parts), *batch.columns], columns)

    return words.select("word", "n").mapInArrow(run, "key long, role byte, rule byte, one long, other long, word string, n long")


def _longs(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that are one inserted, deleted or replaced letter apart, each pair once.

    ``words`` has distinct words of two letters at least, and ``n``. Returns ``word_a``, ``n_a``, ``word_b`` and ``n_b``.
    """
    filed = _filed(words)
    left = filed.select(*(F.col(c).alias(f"{c}_a") for c in filed.columns))
    right = filed.select(*(F.col(c).alias(f"{c}_b") for c in filed.columns))
    one, other = F.col("one_a") != F.col("one_b"), F.col("other_a") != F.col("other_b")
    first = (F.col("rule_a") == ANY) | (other & (one | (F.col("rule_a") == SECOND)))
    replaced = (F.col("role_a") == REPLACED) & (F.col("role_b") == REPLACED) & (F.col("word_a") < F.col("word_b")) & first
    half = F.floor(F.length("word_a") / 2).cast("int")
    halves = (F.col("rule_a") == ANY) | (F.left("word_a", half) != F.left("word_b", half))
    added = (F.col("role_a") == SHORTER) & (F.col("role_b") == LONGER) & halves
    near = F.levenshtein("word_a", "word_b", 1) == 1
    return left.join(right, (F.col("key_a") == F.col("key_b")) & (replaced | added) & near).select("word_a", "n_a", "word_b", "n_b")


def _roots(forms: DataFrame) -> DataFrame:
    """Where following forms ends: ``word`` and ``root`` for each row of ``forms`` (``word``, ``form``).

    Every round follows twice as many steps as the one before.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        step = found.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        found = stored(found.join(step, F.col("root") == F.col("_at"), "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")


def spelling_variants(
    docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Each word of a corpus with the frequent word that it is probably a misspelling of.

    Two words are near if one inserted, deleted or replaced letter parts them.
    ``form`` is the most frequent near word (on a tie the smallest), if it is
    ``ratio`` times as frequent as the word; ``root`` is where following forms
    ends, or the word itself. ``n``, ``n_near`` and ``form_n`` count the word, its near words and
    the form. One row per word with ``least_letters`` letters (two at least) and
    ``least_count`` occurrences; texts without any, or no texts, give no rows.
    """
    words = stored(word_counts(docs, text_col, least_letters, least_count), "words")
    pairs = near_words(words)
    both = F.array(
        F.struct(F.col("word_a").alias("word"), F.col("n_a").alias("n"), F.col("word_b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("word_b").alias("word"), F.col("n_b").alias("n"), F.col("word_a").alias("near"), F.col("n_a").alias("near_n")),
    )
    links = pairs.select(F.inline(both))
    best = links.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = F.col("best.near").isNotNull() & (-F.col("best.less") >= ratio * F.col("n"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
