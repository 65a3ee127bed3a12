"""Near duplicates by SimHash: fingerprints within a few bits of each other, found with vantage-point trees.

A fingerprint has a bit set if over half of the hashes of the text's word
shingles have it set. Equal fingerprints are first reduced to one. A tree splits
the rest by their Hamming distance from vantage points: near ones go inside, the
others outside. By the triangle inequality, two fingerprints within ``radius``
bits can only be parted if the inner one lies within ``radius`` of the boundary,
so just those are also sent outside, and every link is found in some leaf.

The top of the tree is built from a bounded sample and deals the fingerprints to
shards; each shard goes on splitting in its own task and compares within leaves.
A leaf returns a spanning forest of its links, never all pairs. Components of
the links are the groups of near duplicates.

Null and empty texts have fingerprint zero, which links like any other. Texts
with fewer words than a shingle are one shingle. Repeated rows share their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.components import connected_components
from tablestats.llm.corpus import documents, id_and_text, map_slices
from tablestats.operators.ranking import materialize

SAMPLE = 20_000
SHARD = 20_000
LEAF = 512
BLOCK = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """64-bit SimHash of a text's shingles, as a signed integer."""
    words = text.encode("utf-8", "replace").lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], pa.int64())
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": found})

    rows = id_and_text(docs, id_col, text_col)
    return map_slices(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _distances(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _best_split(points: np.ndarray, radius: int, rng: np.random.Generator) -> tuple[np.uint64, int] | None:
    """A vantage point and the largest distance inside; None if no split makes both sides clearly smaller."""
    best, split = 0.9 * len(points), None
    for vantage in points[rng.integers(0, len(points), 8)]:
        within = np.cumsum(np.bincount(_distances(points, vantage), minlength=65))
        for cut in range(64):
            outside = len(points) - (within[cut - radius] if cut >= radius else 0)
            if (larger := max(within[cut], outside)) < best:
                best, split = larger, (vantage, cut)
    return split


def build_tree(sample: np.ndarray, shards: int, radius: int, seed: int = 1) -> list:
    """Nested ``[vantage, cut, inner, outer]`` with shard numbers as leaves."""
    rng, numbers = np.random.default_rng(seed), iter(range(1 << 30))

    def grow(points: np.ndarray, share: float) -> list | int:
        split = _best_split(points, radius, rng) if share > 1 and len(points) > 8 else None
        if split is None:
            return next(numbers)
        distance = _distances(points, split[0])
        inner, outer = points[distance <= split[1]], points[distance > split[1] - radius]
        return [*split, grow(inner, share * len(inner) / len(points)), grow(outer, share * len(outer) / len(points))]

    return [grow(sample, shards)]


def deal(tree: list | int, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that ``points`` go to: (shard, points in it)."""
    if not isinstance(tree, list):
        yield tree, points
    elif len(tree) == 1:
        yield from deal(tree[0], points, radius)
    elif len(points):
        vantage, cut, inner, outer = tree
        distance = _distances(points, vantage)
        yield from deal(inner, points[distance <= cut], radius)
        yield from deal(outer, points[distance > cut - radius], radius)


def _forest(points: np.ndarray, radius: int) -> np.ndarray:
    """Links that join exactly the points that chains of near points join: each point and its component's first."""
    near = np.bitwise_count(points[:, None] ^ points) <= radius
    if np.count_nonzero(near) == len(points):
        return np.empty((0, 2), np.uint64)
    label, before = np.arange(len(points)), None
    while before is None or not np.array_equal(label, before):
        before = label
        label = np.where(near, label, len(points)).min(axis=1)
        label = label[label]
    other = np.flatnonzero(label != np.arange(len(points)))
    return np.stack([points[other], points[label[other]]], axis=1)


def near_links(points: np.ndarray, radius: int, seed: int = 1) -> Iterator[np.ndarray]:
    """Spanning links of the distinct fingerprints ``points``, leaf by leaf of a vantage-point tree."""
    rng, todo = np.random.default_rng(seed), [points]
    while todo:
        points = todo.pop()
        split = _best_split(points, radius, rng) if len(points) > LEAF else None
        if split is not None:
            distance = _distances(points, split[0])
            todo += [points[distance <= split[1]], points[distance > split[1] - radius]]
            continue
        # Points that no distance parts, such as a dense ball, are compared block by block.
        blocks = np.array_split(points, -(-len(points) // LEAF)) if len(points) else []
        for i, block in enumerate(blocks):
            yield _forest(block, radius)
            for other in blocks[:i]:
                yield _forest(np.concatenate([other, block]), radius)


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all fingerprints within ``radius`` bits."""
    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow().column("fingerprint")
    tree = build_tree(sample.to_numpy().view(np.uint64), -(-count // SHARD), radius)
    shared = distinct.sparkSession.sparkContext.broadcast(tree)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points in deal(shared.value, batch.column("fingerprint").to_numpy().view(np.uint64), radius):
                yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(len(points), shard, np.int32)), "fingerprint": pa.array(points.view(np.int64))})

    def within_shard(shard: pa.Table) -> pa.Table:
        points = shard.column("fingerprint").to_numpy().view(np.uint64)
        links = np.concatenate([np.empty((0, 2), np.uint64), *near_links(points, radius)]).view(np.int64)
        return pa.table({"a": pa.array(links[:, 0]), "b": pa.array(links[:, 1])})

    dealt = distinct.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint long")
    return dealt.groupBy("shard").applyInArrow(within_shard, "a long, b long")


def near_copies(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint of every document and the smallest id of its group of near duplicates."""
    rows = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(distinct, radius))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with all its columns."""
    first = near_copies(docs, shingle, radius).select(F.col("component_id").alias("_ts_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_ts_first"]), "left_semi")


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``near_copies`` over the whole ``documents`` table; fingerprints as 16 hexadecimal digits."""
    found = near_copies(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
