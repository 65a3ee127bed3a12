"""Removing passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts
elsewhere. Sorting every suffix of a large corpus would move far more than the
corpus, so only suffixes that can matter are sorted:

1. Of the ``GRAM``-byte parts of each ``length``-byte string, the one with the
   smallest hash is its anchor. Equal strings have equal anchors. About one
   position in a hundred is an anchor; the rest is never shuffled.
2. An anchor whose part occurs once lies in no repeated string. If its whole
   surroundings occur again (128 bits of hash), all strings around it repeat.
3. What is left are the edges of repeated passages. Their surroundings are
   gathered by part and sorted, first by what stands before the part, then,
   for each stretch shared there, by what follows. Neighbours that agree on
   ``length`` bytes or more, checked byte by byte, mark a repeated passage.

A part with very many different surroundings would fill one task. Such groups
are split by more of the bytes before and after the part, in a way that keeps
all that share a string together in some group.

Null and shorter texts lose nothing. Rows that repeat an id must repeat its
text; they count as separate copies, and so lose what they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablestats.llm.corpus import documents, id_and_text, map_slices, stored
from tablestats.llm.suffixes import BASES, Hashes, sort_grouped

LENGTH = 400
BUCKET = 3_000
CROWDED = 2_000
LISTED = 200_000


def _sliding(values: np.ndarray, width: int, ufunc: np.ufunc, fill: int) -> np.ndarray:
    """Minimum or maximum of each ``width`` neighbours, from running ones in blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, fill, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = ufunc.accumulate(blocks, axis=1).ravel()
    back = ufunc.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return ufunc(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(raw: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions of a text, hashes of their parts, and two hashes of their surroundings."""
    gram, n = length // 2, len(raw)
    if n < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64, np.uint64))
    hashes, places = Hashes(raw), np.arange(n - gram + 1)
    parts = hashes.of(places, places + gram)
    mixed = (parts ^ (parts >> np.uint64(31))) * np.uint64(BASES[1])
    width = length - gram + 1
    least = _sliding(mixed, width, np.minimum, (1 << 64) - 1)
    padded = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    at = np.flatnonzero(_sliding(padded, width, np.maximum, 0) == mixed)
    start, end = np.maximum(at - (length - gram), 0), np.minimum(at + length, n)
    second = Hashes(raw, BASES[1])
    place = (at - start).astype(np.uint64) * np.uint64(BASES[0])
    return at, parts[at], hashes.of(start, end) + place, second.of(start, end) ^ place


def _keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a long key: the id, or a hash where the id is no whole number; a null id takes the text's hash."""
    whole = isinstance(docs.schema[id_col].dataType, IntegralType)
    key = F.col(id_col).cast("long") if whole else F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
    return docs.withColumn("_ts_key", F.coalesce(key, F.xxhash64(text_col)))


def _anchor_rows(keyed: DataFrame, text_col: str, length: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        raws = [(t or "").encode() for t in batch.column("text").to_pylist()]
        found = [anchors(np.frombuffer(raw, np.uint8), length) for raw in raws]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        at, *hashes = (np.concatenate(c) for c in zip(*found))
        columns = {"key": batch.column("key").take(pa.array(rows)), "at": pa.array(at.astype(np.int32))}
        columns |= {c: pa.array(h.view(np.int64)) for c, h in zip(("part", "around1", "around2"), hashes)}
        return pa.RecordBatch.from_pydict(columns)

    texts = keyed.select(F.col("_ts_key").alias("key"), F.col(text_col).alias("text"))
    return map_slices(texts, run, "key long, at int, part long, around1 long, around2 long")


class _LeastBetween:
    """Least of neighbouring values between any two places, from minima over powers of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        level, found = np.log2(end - start).astype(np.int64), np.empty(len(start), np.int64)
        for k in np.unique(level):
            here = np.flatnonzero(level == k)
            found[here] = np.minimum(self.levels[k][start[here]], self.levels[k][end[here] - (1 << k)])
        return found


def _depth_groups(order: np.ndarray, agreed: np.ndarray, useful: Callable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length that neighbours in ``order`` share: who shares it with whom, in lists of bounded size.

    Yields members, the stretch of the order that each is in, and the length.
    """
    listed, total, offset = [], 0, 0
    for depth in np.unique(agreed[agreed >= 0]):
        stretch = np.concatenate([[0], np.cumsum(agreed < depth)])
        parted = np.zeros(stretch[-1] + 1, bool)
        parted[stretch[:-1][agreed == depth]] = True
        inside = np.flatnonzero(parted[stretch] & useful(order, depth))
        listed.append((order[inside], stretch[inside] + offset, np.full(len(inside), depth)))
        offset, total = offset + stretch[-1] + 1, total + len(inside)
        if total > LISTED:
            yield tuple(map(np.concatenate, zip(*listed)))
            listed, total = [], 0
    if total:
        yield tuple(map(np.concatenate, zip(*listed)))


def shared_stretches(part: np.ndarray, texts: list[bytes], anchor: np.ndarray, length: int = LENGTH, base: int = BASES[0]) -> np.ndarray:
    """Repeated passages among surroundings of anchors: rows of (index, first byte, byte after the last).

    ``part`` groups the surroundings ``texts``; ``anchor`` is the anchor's place in each.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(sizes) - sizes
    joined = b"".join(texts)
    hashes, at, gram = Hashes(np.frombuffer(joined, np.uint8), base), first + anchor, length // 2
    # A second hash parts surroundings whose parts only share the first one.
    second = Hashes(hashes.raw, BASES[1] if base == BASES[0] else BASES[0]).of(at, at + gram)
    part = part.astype(np.int64).view(np.uint64) * np.uint64(BASES[1]) + second
    order, agreed = sort_grouped(hashes, part, at + gram, sizes - anchor - gram)
    # How far each could at most agree after the anchor; too little rules out stretches that share little before it.
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, order[:-1], np.where(agreed < 0, 0, agreed + gram))
    np.maximum.at(most, order[1:], np.where(agreed < 0, 0, agreed + gram))
    place, agree_after = np.empty(len(order), np.int64), _LeastBetween(agreed)
    place[order] = np.arange(len(order))
    order, agreed = sort_grouped(hashes, part, at, anchor, backwards=True)
    # All passages of one member hold its anchor's part, so together they reach from the first start to the last end.
    # Per member and direction: the reach, the other member, and how far the two agree before and after the anchor.
    reach = np.full((2, len(texts)), -1)
    with_whom = np.zeros((2, len(texts), 3), np.int64)
    for member, group, depth in _depth_groups(order, agreed, lambda who, depth: most[who] + depth >= length):
        # Members that agree before the anchor, in the order of what follows it.
        ranked = np.lexsort((place[member], group))
        member, group, depth = member[ranked], group[ranked], depth[ranked]
        near = np.flatnonzero(group[1:] == group[:-1])
        x, y, before = member[near], member[near + 1], depth[near]
        after = agree_after(place[x], place[y]) + gram
        good = after + before >= length
        x, y, pair = np.concatenate([x[good], y[good]]), np.concatenate([y[good], x[good]]), np.tile([before[good], after[good]], 2)
        for way in (0, 1):
            rising = np.argsort(pair[way], kind="stable")
            rising = rising[pair[way][rising] > reach[way][x[rising]]]
            reach[way][x[rising]] = pair[way][rising]
            with_whom[way][x[rising]] = np.stack([y, *pair], axis=1)[rising]
    found = np.flatnonzero(reach[0] >= 0)
    for i, *pairs in zip(found.tolist(), *(w[found].tolist() for w in with_whom)):
        for j, before, after in pairs:
            if joined[at[i] - before : at[i] + after] != joined[at[j] - before : at[j] + after]:
                if base == BASES[1]:
                    raise ValueError("Different passages agree in both hashes")
                return shared_stretches(part.view(np.int64), texts, anchor, length, BASES[1])
    return np.stack([found, anchor[found] - reach[0][found], anchor[found] + reach[1][found]], axis=1)


def _bucket_stretches(bucket: pa.Table, length: int) -> pa.Table:
    """Repeated passages among the surroundings of one bucket, in places of their texts; some groups at a time."""
    bucket = bucket.sort_by("node")
    node, found = bucket.column("node").to_numpy(), []
    ends = np.append(np.flatnonzero(node[1:] != node[:-1]) + 1, len(node)).tolist()
    start = 0
    for end, following in zip(ends, [*ends[1:], None]):
        if following is None or following - start > BUCKET:
            rows = bucket.slice(start, end - start)
            first = rows.column("start").to_numpy()
            spans = shared_stretches(node[start:end], rows.column("around").to_pylist(), rows.column("at").to_numpy() - first, length)
            found.append((rows.column("key").to_numpy()[spans[:, 0]], first[spans[:, 0]] + spans[:, 1], first[spans[:, 0]] + spans[:, 2]))
            start = end
    return pa.table(dict(zip(("key", "start", "end"), map(np.concatenate, zip(*found)))))


def _gather(keyed: DataFrame, places: DataFrame, text_col: str, length: int) -> DataFrame:
    """The bytes around each anchor of ``places`` (``key``, ``at``, ``part``, ``kinds``).

    All columns of ``keyed`` go through the join, so that Spark shuffles the
    texts once for this join and the one that cuts them.
    """
    # The anchors of a text are a hundredth of its length, so they fit in a row beside it.
    listed = places.groupBy(F.col("key").alias("_ts_key")).agg(F.collect_list(F.struct("at", "part", "kinds")).alias("_ts_places"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("_ts_key", text_col, "_ts_places"))):
            raw = (text or "").encode()
            for place in wanted:
                start = max(place["at"] - length + length // 2, 0)
                rows.append(place | {"key": key, "start": start, "around": raw[start : place["at"] + length]})
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    types = {"key": pa.int64(), "at": pa.int64(), "part": pa.int64(), "kinds": pa.int64(), "start": pa.int64(), "around": pa.binary()}
    schema = pa.schema(types)
    joined = keyed.join(listed, "_ts_key")
    return map_slices(joined, run, "key long, at long, part long, kinds long, start long, around binary", text_col)


def _halved(crowded: DataFrame, length: int) -> DataFrame:
    """Surroundings under two narrower keys each.

    A repeated string holds between ``low`` and ``high`` bytes from before the
    anchor, so all that share it agree on ``low`` bytes before the anchor and on
    the rest, less ``high``, after it. Half the range makes for longer keys.
    ``alike`` is a digest of all bytes that such strings can hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                middle, at, around = (row["low"] + row["high"]) // 2, row["at"] - row["start"], row["around"]
                for low, high in ((row["low"], middle), (middle + 1, row["high"])):
                    if at < low or len(around) < at + length - high:
                        continue
                    range_ = b"%d %d" % (low, high)
                    key = hashlib.blake2b(around[at - low : at + length - high], digest_size=8, key=range_).digest()
                    most = around[at - high : at + length - low] if at >= high else b""
                    # Surroundings that the text's ends cut short are like no others.
                    own = b"" if len(most) == length - low + high else b"%d %d" % (row["key"], row["at"])
                    alike = hashlib.blake2b(own or most, digest_size=16, key=range_ + b"!" * bool(own)).digest()
                    rows.append(row | {"low": low, "high": high, "node": int.from_bytes(key, "big", signed=True), "alike": alike})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    types = {c: pa.int64() for c in ("key", "at", "part", "kinds", "start", "low", "high", "node")}
    schema = pa.schema(types | {"around": pa.binary(), "alike": pa.binary()})
    return crowded.select(*types, "around").mapInArrow(run, ", ".join(f"{c} long" for c in types) + ", around binary, alike binary")


def _split_crowds(gathered: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Surroundings in groups of at most ``CROWDED``, and passages already known to repeat.

    Groups that are too large are halved until they are small. Members that agree
    on all bytes in question repeat them, and one goes on for all. At the
    latest a group that agrees on a whole string of ``length`` bytes ends so.
    """
    nodes = gathered.select("*", *(F.lit(x).cast("long").alias(c) for c, x in (("low", 0), ("high", length - length // 2))), F.col("part").alias("node"))
    ready, left = nodes.where(F.col("kinds") <= CROWDED), nodes.where(F.col("kinds") > CROWDED)
    same = left.select("key", F.col("at").alias("start"), F.col("at").alias("end")).limit(0)
    while not left.isEmpty():
        halves = stored(_halved(left, length), "halves")
        classes = halves.groupBy("node", "alike").agg(F.count(F.lit(1)).alias("_ts_n"), F.min(F.struct("key", "at")).alias("_ts_first"))
        classes = stored(classes, "classes")
        again = halves.join(classes.where("_ts_n > 1"), ["node", "alike"], "left_semi")
        same = same.unionByName(again.select("key", (F.col("at") - F.col("high")).alias("start"), (F.col("at") - F.col("low") + length).alias("end")))
        sizes = classes.groupBy("node").agg(F.count(F.lit(1)).alias("_ts_kinds")).where("_ts_kinds > 1")
        first = classes.join(sizes, "node").select("node", "_ts_first.*", "_ts_kinds")
        sized = halves.join(first, ["node", "key", "at"]).withColumn("kinds", F.col("_ts_kinds"))
        sized = stored(sized.select(*nodes.columns), "crowds")
        ready, left = ready.unionByName(sized.where(F.col("kinds") <= CROWDED)), sized.where(F.col("kinds") > CROWDED)
    return ready, same


def repeated_spans(keyed: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Repeated passages of texts with a ``_ts_key``: ``key``, ``start`` and ``end`` in bytes.

    Spans may overlap, and may reach over the ends of a text.
    """
    rows = _anchor_rows(keyed, text_col, length)
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    found = stored(rows.join(parts, "part", "left_semi"), "anchors")

    around = ["part", "around1", "around2"]
    kinds = found.groupBy(*around).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "at")).alias("first"))
    kinds = stored(kinds, "surroundings")
    before = length - length // 2
    whole = found.join(kinds.where("n > 1"), around, "left_semi").select(
        "key", (F.col("at") - before).cast("long").alias("start"), (F.col("at") + length).cast("long").alias("end")
    )
    # Different surroundings of one part are compared; one copy stands for all equal ones.
    crowds = kinds.groupBy("part").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    places = kinds.join(crowds, "part").select("first.key", "first.at", "part", "kinds")
    groups, same = _split_crowds(stored(_gather(keyed, places, text_col, length), "edges"), length)
    buckets = max(groups.count() // BUCKET, 1)
    groups = groups.withColumn("bucket", F.pmod(F.xxhash64("node"), F.lit(buckets)).cast("int"))
    stretches = groups.select("bucket", "node", "key", "at", "start", "around").groupBy("bucket").applyInArrow(
        lambda b: _bucket_stretches(b, length), "key long, start long, end long"
    )
    return whole.unionByName(stretches).unionByName(same)


def _small(raw: np.ndarray, start: np.ndarray, end: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which runs of a text have fewer than ``length`` bytes and at most ``words`` whole words."""
    blank = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13)), [True]])
    first, last = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    whole = np.searchsorted(last, end, "right") - np.searchsorted(first, start)
    return (end - start < length) & (whole <= words)


def _uncovered(text: str | None, spans: list | None, length: int = LENGTH, words: int | None = None) -> tuple[bytes, int, int]:
    """What ``spans`` leave of a text, how many bytes they cover and in how many runs.

    With ``words``, runs of fewer than ``length`` bytes stay unless they hold more words than that.
    """
    raw = (text or "").encode()
    if spans is None or not len(spans):
        return raw, 0, 0
    edges = np.clip([(s["start"], s["end"]) for s in spans], 0, len(raw))
    change = np.bincount(edges[:, 0], minlength=len(raw) + 1) - np.bincount(edges[:, 1], minlength=len(raw) + 1)
    covered, raw = np.cumsum(change[:-1]) > 0, np.frombuffer(raw, np.uint8)
    start, end = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2).T
    if words is not None:
        small = _small(raw, start, end, length, words)
        for i, j in zip(start[small].tolist(), end[small].tolist()):
            covered[i:j] = False
        start = start[~small]
    return raw[~covered].tobytes(), int(covered.sum()), len(start)


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``docs`` with ``_ts_spans``, the repeated passages of each row."""
    keyed = _keyed(docs, id_col, text_col)
    spans = repeated_spans(keyed, text_col, length)
    listed = spans.groupBy(F.col("key").alias("_ts_key")).agg(F.collect_list(F.struct("start", "end")).alias("_ts_spans"))
    return keyed.join(listed, "_ts_key", "left")


def remaining_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document, the UTF-8 bytes that stay, and the number of bytes and of runs removed."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        left = list(map(_uncovered, batch.column("text").to_pylist(), batch.column("_ts_spans").to_pylist()))
        columns = {"doc_id": batch.column("doc_id"), "kept": pa.array([x[0] for x in left], pa.binary())}
        columns |= {c: pa.array([x[i] for x in left], pa.int64()) for i, c in ((1, "n_removed"), (2, "n_spans"))}
        return pa.RecordBatch.from_pydict(columns)

    rows = _with_spans(id_and_text(docs, id_col, text_col), "doc_id", "text", length)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows.select("doc_id", "text", "_ts_spans"), run, f"doc_id {id_type}, kept binary, n_removed long, n_spans long")


def cut_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; halves of characters at a cut go too.

    With ``words``, passages of fewer than ``length`` bytes go as well if they
    hold more words than that.
    """
    # So many words and the blanks between them take at least this many bytes.
    least = length if words is None else min(length, 2 * words + 1)

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_uncovered(t, s, length, words)[0].decode("utf-8", "ignore") for t, s in zip(text, spans)], dtype=object)

    shorter = F.when(F.col("_ts_spans").isNotNull(), cut("text", "_ts_spans")).otherwise(F.col("text"))
    return _with_spans(docs, "doc_id", "text", least).withColumn("text", shorter).select(*docs.columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digest of what each document keeps once passages of 400 repeated bytes are gone."""
    left = remaining_bytes(documents(spark, data_dir))
    n_bytes = F.octet_length("kept").cast("long") + F.col("n_removed")
    return left.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
