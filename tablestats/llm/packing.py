"""Packing token sequences of a fixed capacity with as little padding as possible.

Every document becomes its token ids and an end id. Longer documents are cut
into pieces of the full capacity; what is left over comes first.

There are at most ``capacity`` different lengths, however large the corpus, so
the packing is planned on counts of lengths alone. For the longest length left,
the plan looks up what fills its gap exactly: one length, a pair or a triple,
found in an index of sums. If nothing does, the longest length that fits goes
in and the rest of the gap is looked up again (best fit). Each pattern is used
as often as the counts allow.

The plan gives, for each length, which ranks go to which sequences. Pieces are
then ranked within their length over range partitions and placed in parallel.
No task holds all pieces of a length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.bpe import byte_of_char, read_description, tokenizer_file
from tablestats.llm.corpus import documents, id_and_text, map_slices
from tablestats.operators.ranking import materialize, positions_within

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
# Runs of Unicode white space so long that the split pattern would run out of room to backtrack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(2)
def fast_encoding(description: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer's JSON description; its ids are its merge ranks."""
    spec, to_byte = json.loads(description), byte_of_char()
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items()}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def text_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    The last character of a run of white space belongs to the word that follows,
    so a text can be cut before it and give the same ids.
    """
    cuts = [m.end() - 1 for m in LONG_SPACE.finditer(text) if m.end() < len(text)]
    parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
    return np.concatenate([encoding.encode_to_numpy(p, allowed_special="all") for p in parts])


def cut_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of every document's ids: number, first id, length and CRC-32 of the ids.

    A null or empty text is one piece that holds the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding = fast_encoding(shared.value)
        row, piece, start, length, crc = [], [], [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            ids = np.append(text_ids(encoding, text), end_id).astype("<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                row.append(i)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(ids[a:b].tobytes()))
        columns = {
            "doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
            "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()),
            "length": pa.array(length, pa.int64()),
            "ids_crc32": pa.array(crc, pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


class _Sums:
    """What fills a gap exactly: an index of the sums of one, two and three available lengths."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self.capacity = len(left) - 1
        self.lengths = np.flatnonzero(left)
        # For every sum of two lengths, the larger length of the pair.
        self.pair = np.zeros(self.capacity + 1, np.int64)
        for b in self.lengths:
            partners = self.lengths[: np.searchsorted(self.lengths, min(b, self.capacity - b), side="right")]
            if left[b] < 2:
                partners = partners[partners != b]
            self.pair[partners + b] = b

    def _available(self, lengths: list[int], used: Counter) -> bool:
        return all(self.left[n] - used[n] >= k for n, k in Counter(lengths).items())

    def filling(self, gap: int, used: Counter) -> list[int] | None:
        """One to three lengths with the sum ``gap``, besides those already ``used``."""
        if self._available([gap], used):
            return [gap]
        if b := int(self.pair[gap]):
            if self._available([b, gap - b], used):
                return [b, gap - b]
        thirds = self.lengths[: np.searchsorted(self.lengths, gap)]
        for c in thirds[self.pair[gap - thirds] > 0][::-1].tolist():
            b = int(self.pair[gap - c])
            if self._available([c, b, gap - c - b], used):
                return [c, b, gap - c - b]
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences follow each; together they use up ``counts``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan, sums = [], _Sums(left)
    while len(sums.lengths):
        pattern = [int(sums.lengths[-1])]
        gap, used = capacity - pattern[0], Counter(pattern)
        while gap:
            found = sums.filling(gap, used)
            if found is None:
                fits = sums.lengths[: np.searchsorted(sums.lengths, gap, side="right")][::-1]
                found = next(([int(n)] for n in fits if left[n] > used[int(n)]), None)
            if found is None:
                break
            pattern += found
            used.update(found)
            gap -= sum(found)
        times = int(min(left[n] // k for n, k in used.items()))
        for n, k in used.items():
            left[n] -= k * times
        plan.append((pattern, times))
        if any(left[n] < 2 for n in used):
            sums = _Sums(left)
    return plan


def _runs(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted: where the pieces of a length go."""
    taken: Counter = Counter()
    runs, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            runs.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``doc_id``, ``piece`` and ``length``.

    Offsets in a sequence are gapless from 0. Pieces that repeat are placed one
    by one. No pieces give no rows.
    """
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(_runs(plan_sequences(counts, capacity)))
    ranked = positions_within(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "_ts_rank")

    def run(batches):
        runs = shared.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_ts_rank").to_numpy()
            at = runs[np.searchsorted(keys, length << 44 | rank, side="right") - 1].reshape(-1, 4)
            columns = {c: batch.column(c) for c in batch.schema.names if c != "_ts_rank"}
            columns["sequence_id"] = pa.array(at[:, 2] + rank - at[:, 1], pa.int64())
            columns["offset"] = pa.array(at[:, 3], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    return place_pieces(cut_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def sequences(docs: DataFrame, placed: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, their ids, and the documents in them.

    Encodes the texts again instead of keeping all ids while the packing is planned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))

    def run(batches):
        encoding = fast_encoding(shared.value)
        for batch in batches:
            ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end_id).astype(np.int32)
                   for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32()))})

    rows = id_and_text(docs)
    encoded = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")
    parts = placed.join(encoded, "doc_id").select(
        "sequence_id", F.struct("offset", "doc_id", F.slice("ids", F.col("start") + 1, F.col("length")).alias("ids")).alias("p")
    )
    # A sequence holds at most ``capacity`` pieces.
    ordered = parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list("p")).alias("p"))
    return ordered.select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack`` over the whole ``documents`` table, for sequences of 1,024 tokens."""
    return pack(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
