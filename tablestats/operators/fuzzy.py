"""Best-match correction of dirty strings against a vocabulary.

The score of a candidate c for a dirty string s is the Ratcliff-Obershelp
ratio 2M / (len(c) + len(s)) with c as the first sequence, where M is the
number of characters in matching blocks (the longest common block, earliest
in c then in s, found recursively on both sides). The best candidate with a
score of at least ``cutoff`` wins; equal scores go to the greatest candidate.

Matching blocks hold no more characters than the two strings have in common,
whatever their order. A score therefore needs a minimum of common characters,
and two strings that have them share at least two of the rarest ones: of n
characters with k needed, two of the rarest n - k + 2. These pairs of rare
characters are an inverted index over both sides. Only strings that meet in it
and have enough characters in common are scored, so no match is lost and the
work follows the number of similar strings, not the product of both tables.

High scores need fewer index entries. Strings are first looked up for a score
close to 1; only those without such a match are looked up again for lower
scores, down to ``cutoff``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import materialize


def _with_characters(strings: DataFrame, column: str, frequency: dict[str, int]) -> DataFrame:
    """``column`` with ``_chars``: its characters as numbers, the rarest first.

    A character that comes again counts as another, rarer one.
    """
    shared = strings.sparkSession.sparkContext.broadcast(frequency)

    def rarest_first(text: str) -> list[int]:
        seen: Counter[str] = Counter()
        ranked = []
        for c in text:
            seen[c] += 1
            ranked.append((shared.value.get(c, 0) >> 2 * min(seen[c] - 1, 30), ord(c) << 32 | seen[c]))
        return [number for _, number in sorted(ranked)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(_chars=batch[column].map(rarest_first))

    return strings.select(column).mapInPandas(run, f"{column} string, _chars array<long>")


def _indexed(strings: DataFrame, score: float, side: str) -> DataFrame:
    """One row per string and pair of rare characters under which partners of at least ``score`` are found.

    Strings so short that one common character can do are also filed under each single one.
    """
    size = F.size("_chars")
    # A partner has at least score / (2 - score) times as many characters, and all of them may be needed.
    needed = F.greatest(F.ceil(size * (score / (2 - score)) - 1e-9).cast("int"), F.lit(1))
    rare = F.slice("_chars", 1, F.least(size, size - needed + 2))
    pairs = F.flatten(F.transform("_rare", lambda x, i: F.transform(F.slice("_rare", i + 2, F.size("_rare")), lambda y: F.array(x, y))))
    single = F.when(size + 1 <= 2 / score + 1e-9, F.transform("_chars", lambda x: F.array(x))).otherwise(F.array().cast("array<array<long>>"))
    keyed = strings.withColumn("_rare", rare).select("*", F.explode(F.concat(pairs, single)).alias("_key"))
    return keyed.select("_key", *(F.col(c).alias(f"{c}{side}") for c in (strings.columns[0], "_chars", "_rare")))


def _candidates(raw: DataFrame, vocabulary: DataFrame, score: float) -> DataFrame:
    """Pairs (``raw``, ``word``) that can reach ``score``, each once, with the highest score they can have."""
    left, right = _indexed(raw, score, "_l"), _indexed(vocabulary, score, "_r")
    common, sizes = F.size(F.array_intersect("_chars_l", "_chars_r")), [F.size("_chars_l"), F.size("_chars_r")]
    most = 2 * common / (sizes[0] + sizes[1])
    similar = (2 * F.least(*sizes) >= (score - 1e-9) * (sizes[0] + sizes[1])) & (most >= score - 1e-9)
    # A pair can meet under several keys; it counts under the first two rare characters that both have.
    rare = F.array_intersect("_rare_l", "_rare_r")
    first = F.when(F.size("_key") == 2, F.slice(rare, 1, 2) == F.col("_key")).otherwise(common == 1)
    right = right.withColumnRenamed("_key", "_key_r")
    met = left.join(right, (F.col("_key") == F.col("_key_r")) & similar & first)
    return met.select(F.col("raw_l").alias("raw"), F.col("word_r").alias("word"), most.alias("most"))


def _best(candidates: DataFrame, score: float) -> DataFrame:
    """The best candidate of each ``raw`` that reaches ``score``.

    Candidates come with the most promising first, so most are never scored. Only the best so far is kept.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher, at, best = SequenceMatcher(None, autojunk=False), None, None
        found: list[tuple] = []
        for batch in batches:
            for raw, word, most in zip(batch["raw"], batch["word"], batch["most"]):
                if raw != at:
                    found += [(at, *best)] if best else []
                    at, best = raw, None
                    matcher.set_seq2(raw)
                if best and (most, word) < (best[1] - 1e-9, best[0]):
                    continue
                matcher.set_seq1(word)
                ratio = matcher.ratio()
                if ratio >= score and (best is None or (ratio, word) > (best[1], best[0])):
                    best = (word, ratio)
            yield pd.DataFrame(found, columns=["raw", "match", "score"]).astype({"score": "float64"})
            found = []
        yield pd.DataFrame([(at, *best)] if best else [], columns=["raw", "match", "score"]).astype({"score": "float64"})

    ordered = candidates.repartition("raw").sortWithinPartitions("raw", F.desc("most"), F.desc("word"))
    return ordered.mapInPandas(run, "raw string, match string, score double")


def fuzzy_match(dirty: DataFrame, column: str, vocabulary: DataFrame, vocab_column: str, cutoff: float = 0.6) -> DataFrame:
    """(raw, match, score) for every distinct non-null ``column`` value that has a match.

    ``cutoff`` is above 0. Meant for names and titles: a string is filed under a
    number of index entries that grows with the square of its length.
    """
    raw = dirty.where(F.col(column).isNotNull()).select(F.col(column).alias("raw")).distinct()
    words = vocabulary.where(F.col(vocab_column).isNotNull()).select(F.col(vocab_column).alias("word")).distinct()
    letters = words.select(F.explode(F.split("word", "")).alias("c")).groupBy("c").count()
    frequency = {r.c: r["count"] for r in letters.collect()}
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    words = materialize(_with_characters(words, "word", frequency))

    # Nothing is as close as the string itself.
    same = raw.join(words.select("word"), raw["raw"] == words["word"]).select("raw", F.col("word").alias("match"), F.lit(1.0).alias("score"))
    left = raw.join(words.select(F.col("word").alias("raw")), "raw", "left_anti")
    # A partner is at most (2 - cutoff) / cutoff times as long.
    left = left.where(F.length("raw") <= math.floor(longest * (2 - cutoff) / cutoff + 1e-9))
    left, found = materialize(_with_characters(left, "raw", frequency)), same
    for score in (1 - (1 - cutoff) / 4, 1 - (1 - cutoff) / 2, cutoff):
        best = materialize(_best(_candidates(left, words, score), score))
        found = found.unionByName(best)
        left = left.join(best.select("raw"), "raw", "left_anti")
    return found
