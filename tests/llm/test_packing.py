from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablestats.llm import packing
from tablestats.llm.bpe import tokenizer_file
from tests.llm.rows import docs_of

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_length_once_and_few_sequences(seed):
    rng = random.Random(seed)
    longest = [1024, 1024, 300, 40, 700, 1024][seed]
    counts = Counter(rng.randint(1, longest) for _ in range([3_000, 40, 5_000, 9_000, 2_000, 1][seed]))
    counts[rng.randint(1, longest)] += 1_000
    plan = packing.plan_sequences(counts, 1024)
    used = Counter()
    for pattern, times in plan:
        assert sum(pattern) <= 1024 and times > 0
        for n in pattern:
            used[n] += times
    assert used == counts
    # No packing needs fewer: by tokens, by lengths over a half, and by lengths over a third (two a sequence).
    over = [sum(c for n, c in counts.items() if n > 1024 / k) / (k - 1) for k in (2, 3)]
    least = max(sum(n * c for n, c in counts.items()) / 1024, *over)
    assert sum(t for _, t in plan) <= least * 1.02 + 1


def test_exact_complements_are_found():
    assert packing.plan_sequences({700: 2, 324: 1, 200: 1, 124: 1}, 1024) == [([700, 324], 1), ([700, 200, 124], 1)]
    assert packing.plan_sequences({900: 1, 60: 1, 40: 1, 24: 1}, 1024) == [([900, 60, 40, 24], 1)]
    assert packing.plan_sequences({}, 1024) == []


def test_pieces_cover_the_ids_without_gaps(spark):
    texts = ["a b c", "a b c", None, "", "many words here " * 3_000, "x1 " * 341, *(f"{i} word " * (i % 90) for i in range(300))]
    docs = docs_of(spark, texts)
    placed = packing.pack(docs, PATH)
    tokenizer = Tokenizer.from_file(PATH)
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    pieces, places = defaultdict(list), defaultdict(list)
    for r in placed.collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    for i, parts in pieces.items():
        parts.sort()
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert [p[1] for p in parts] == [sum(q[2] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[2] for p in parts) == len(ids[i]) and all(p[2] == 1024 for p in parts[1:])
    assert len(pieces) == len(texts)
    for parts in places.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 1024
    assert len(places) <= sum(map(len, ids)) / 1024 * 1.02 + 1

    built = packing.sequences(docs, placed, PATH).collect()
    assert sum(len(r.ids) for r in built) == sum(map(len, ids))
    assert packing.pack(docs.limit(0), PATH).count() == 0


def test_long_white_space_gives_the_same_ids():
    library = Tokenizer.from_file(PATH)
    encoding = packing.fast_encoding(packing.read_description(PATH))
    for text in (" " * 1_200_000 + "word", "a" + "\n" * 20_000 + " b" + "\t" * 1_100_000, " " * 12_000 + "\x1c.", "x 　" * 9000):
        assert packing.text_ids(encoding, text).tolist() == library.encode(text, add_special_tokens=False).ids
