"""Stretches of text that repeat themselves at once: "the same words the same words the same words".

A run is a stretch of consecutive words in which each word equals the one
``period`` words before it. With at least four rounds of a period p, every
stretch of 3p words comes again p words later, so long enough k-grams of words
are sure to show it:

1. Periods are taken in classes, such as 1-3, 4-6, 7-11. A class has one k: no more
   words than all its runs are sure to repeat, and enough that a k-gram inside a
   run cannot come again sooner than after one period.
2. The k-grams of each text are indexed by hash. A k-gram and its next occurrence
   in the same text, a period of the class apart, are the seed of a run.
3. Seeds grow along their diagonal, word by word in both directions, as far as
   the period holds. A table of how far each lag is covered skips seeds inside
   runs that are already known.

Only k-grams that occur again are indexed for the next class, so text without
repetition costs one pass. Whole texts are searched; many short ones at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.llm.corpus import id_and_text, map_slices

ROUNDS = 4
LEAST_WORDS = 6
MIX = np.uint64(0x9E3779B97F4A7C15)
SHOWN = "doc_id {}, n_runs long, start long, length long, period long, exponent_milli long, runs string, collapsed binary"


def period_classes(longest: int) -> list[tuple[int, int, int]]:
    """Classes of periods up to ``longest``: (first, last, k).

    Runs of each period repeat k words or more; 2 * last - 1 <= k keeps the next occurrence a whole period away.
    """
    found, first = [], 1
    while first <= longest:
        k = max(LEAST_WORDS - first, (ROUNDS - 1) * first)
        found.append((first, (k + 1) // 2, k))
        first = (k + 1) // 2 + 1
    return found


def _grown(words: np.ndarray, at: int, period: int, first: int, end: int) -> tuple[int, int]:
    """The stretch of ``words`` within ``first`` to ``end`` that keeps ``period`` around the pair ``at``, ``at + period``."""
    start, step = at, 64
    while start > first:
        low = max(start - step, first)
        other = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start, step = low, 2 * step
    stop, step = at, 64
    while stop < end - period:
        high = min(stop + step, end - period)
        other = np.flatnonzero(words[stop:high] != words[stop + period : high + period])
        if len(other):
            stop += int(other[0])
            break
        stop, step = high, 2 * step
    return start, stop + period


def find_runs(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in texts laid end to end: (start, length, smallest period), by start and period.

    ``words`` numbers the words, ``text`` says to which text each belongs.
    """
    if not len(words):
        return []
    bounds = np.flatnonzero(np.diff(text, prepend=text[0] - 1, append=text[-1] + 1))
    first_of, end_of = np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(bounds[1:], np.diff(bounds))
    # Running sums of a polynomial hash give the hash of any k-gram.
    power = np.full(len(words) + 1, MIX)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mixed * power[-2::-1], out=sums[1:])
    places, found = np.arange(len(words)), []
    for first, last, k in period_classes(int(np.diff(bounds).max()) // ROUNDS):
        places = places[places + k <= end_of[places]]
        if not len(places):
            break
        grams = (sums[places + k] - sums[places]) * power[places]
        grams = (grams ^ (grams >> np.uint64(32))) * MIX + text[places].astype(np.uint64)
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        one, other = places[order[:-1][again]], places[order[1:][again]]
        lag = other - one
        seeds = np.flatnonzero((lag >= first) & (lag <= last) & (text[one] == text[other]))
        covered: dict[int, int] = {}
        ranked = seeds[np.lexsort((one[seeds], lag[seeds]))]
        # Of seeds side by side only the first can tell anything new.
        new = np.ones(len(ranked), bool)
        new[1:] = (lag[ranked][1:] != lag[ranked][:-1]) | (one[ranked][1:] != one[ranked][:-1] + 1)
        for at, period in zip(one[ranked[new]].tolist(), lag[ranked[new]].tolist()):
            if at < covered.get(period, 0):
                continue
            start, stop = _grown(words, at, period, int(first_of[at]), int(end_of[at]))
            covered[period] = max(stop - period, at + 1)
            if stop - start >= max(LEAST_WORDS, ROUNDS * period):
                found.append((start, stop - start, period))
        kept = np.zeros(len(order), bool)
        kept[order[:-1][again]] = kept[order[1:][again]] = True
        places = places[kept]
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its runs, the one repeated most often, and the text with each run cut to one period.

    A run has at least six words and four rounds of its smallest period, and no
    neighbouring word extends it. ``start``, ``length``, ``period`` and ``exponent_milli`` (a
    thousandth of a round) describe the run with most rounds, on a tie the
    earliest; they are null without runs. ``runs`` lists all runs as
    ``start,length,period`` lines; ``collapsed`` is the UTF-8 text of the words that
    stay, joined by blanks. Words are parted by ASCII white space; a null text has
    none. Repeated rows are searched one by one.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        number: dict[bytes, int] = {}
        texts = [(t or "").encode("utf-8", "replace").split() for t in batch.column("text").to_pylist()]
        sizes = [len(t) for t in texts]
        words = np.fromiter((number.setdefault(w, len(number)) for t in texts for w in t), np.int64, sum(sizes))
        first = np.cumsum([0, *sizes])
        by_text: list[list] = [[] for _ in texts]
        for start, length, period in find_runs(words, np.repeat(np.arange(len(texts)), sizes)):
            row = int(np.searchsorted(first, start, "right")) - 1
            by_text[row].append((start - int(first[row]), length, period))
        rows = []
        for text, runs in zip(texts, by_text):
            stays = np.ones(len(text), bool)
            for start, length, period in runs:
                stays[start + period : start + length] = False
            # Rounds of two runs are compared as fractions, in whole numbers.
            best = None
            for r in runs:
                if best is None or r[1] * best[2] > best[1] * r[2]:
                    best = r
            shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
            kept = text if stays.all() else [text[i] for i in np.flatnonzero(stays).tolist()]
            rows.append((len(runs), *shown, "".join(f"{s},{n},{p}\n" for s, n, p in runs), b" ".join(kept)))
        types = [*[pa.int64()] * 5, pa.string(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)]
        names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, run, SHOWN.format(rows.schema["doc_id"].dataType.simpleString()))


def run_report(docs: DataFrame) -> DataFrame:
    """``periodic_runs`` with SHA-256 digests in place of the list of runs and the collapsed text."""
    digests = F.sha2("runs", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    return periodic_runs(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli", *digests)
