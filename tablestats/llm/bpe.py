"""Byte-level BPE: exact encoding by dynamic programming over prefixes, and decoding.

The text is split as the vocabulary's pre-tokenizer splits it. Inside a piece,
an automaton over all token strings finds, for every prefix, the tokens that
end there. Exactly one of them is the last token of that prefix's encoding: the
one that the last token before it may precede. It is stored, and following the
stored tokens back from the end gives the ids.

Two tokens may stand side by side if applying the merges to their joined bytes
would never join a part of one to a part of the other. ``_may_follow`` decides
this from the merge ranks along the two edges that touch.

Corpora repeat words, so each Python worker remembers the ids of short words in
a dictionary of bounded size. Splitting before white space never cuts a piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tablestats.llm.corpus import documents, id_and_text, map_slices

# Unicode white space as a regular-expression class body.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WORDS = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
CACHED_WORDS = 600_000
CACHED_LENGTH = 32


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _WordIds(dict):
    """Ids of words as bytes of 32-bit integers, computed when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """A byte-level BPE vocabulary read from a tokenizer's JSON description."""

    def __init__(self, description: str):
        spec = json.loads(description)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if model["type"] != "BPE" or not plain or spec["normalizer"]:
            raise ValueError("Only byte-level BPE vocabularies without a normalizer are supported")
        to_byte = byte_of_char()
        raw = {token: bytes(map(to_byte.__getitem__, token)) for token in model["vocab"]}
        self.token_bytes = {i: raw[token] for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = model["vocab"]
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(merges)}
        self.matches = ahocorasick.Automaton()
        for i, b in self.token_bytes.items():
            if len(b) == 1 or i in self.parts:
                self.matches.add_word(b.decode("latin-1"), (i, len(b)))
        self.matches.make_automaton()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("Added tokens that match by context are not supported")
        self.token_bytes |= {i: t.encode() for t, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.may_follow = lru_cache(1 << 18)(self._may_follow)
        self.words = _WordIds(self._encode_word)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stand at one side while ``token`` is built, each with the rank that ends its turn."""
        edge: list[tuple[int, float]] = [(token, float("inf"))]
        while token in self.parts:
            rank = self.rank[self.parts[token]]
            token = self.parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the joined bytes of two tokens encode to just these two tokens."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            joined = self.rank.get((x, y))
            # Of equal ranks, the leftmost pair is merged first.
            if joined is not None and joined < x_ends and joined <= y_ends:
                return False
            if x_ends <= y_ends:
                if i + 1 == len(a):
                    return True
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece whose bytes are given as Latin-1 characters."""
        last = [0] * (len(piece) + 1)
        starts = [-1] * (len(piece) + 1)
        may_follow = self.may_follow
        for end, (token, length) in self.matches.iter(piece):
            end += 1
            if starts[end] < 0:
                start = end - length
                if start == 0 or may_follow(last[start], token):
                    last[end] = token
                    starts[end] = start
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at = starts[at]
        ids.reverse()
        return ids

    def _encode_word(self, word: str) -> bytes:
        ids = array("I")
        for piece in PIECES.findall(word):
            ids.extend(self._encode_piece(piece.encode().decode("latin-1")))
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; the strings of added tokens inside it become their ids."""
        if self.added_pattern is None:
            return self._plain(text)
        parts = self.added_pattern.split(text)
        ids = [np.array([self.added[p]], "u4") if k % 2 else self._plain(p) for k, p in enumerate(parts)]
        return np.concatenate(ids)

    def _plain(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(text))), dtype="u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, added tokens included; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(2)
def vocabulary(description: str) -> ByteBpe:
    """The vocabulary of a JSON description, built once in each Python process."""
    return ByteBpe(description)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ids, token count and text, one row per document.

    A null text counts as empty: no ids and an empty decoded text. Rows that
    repeat are encoded one by one; texts are never cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = vocabulary(shared.value)
        ids = [bpe.encode(t) for t in batch.column("text").to_pylist()]
        lengths = np.array([len(x) for x in ids], dtype=np.int32)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        flat = pa.array(np.concatenate([np.empty(0, "u4"), *ids]).astype(np.int32))
        columns = {
            "doc_id": batch.column("doc_id"),
            "ids": pa.ListArray.from_arrays(offsets, flat),
            "decoded": pa.array([bpe.decode(x) for x in ids], pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, run, f"doc_id {id_type}, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document."""
    shared = spark.sparkContext.broadcast(read_description(tokenizer_file("byte_bpe_50k.json", tokenizer_dir)))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = vocabulary(shared.value)
        counts, of_ids, of_text = [], [], []
        for text in batch.column("text").to_pylist():
            ids = bpe.encode(text)
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest())
            of_text.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(of_ids, pa.string()),
            "decoded_sha256": pa.array(of_text, pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(documents(spark, data_dir))
    return map_slices(rows, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
