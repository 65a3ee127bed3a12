from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablestats.llm import token_counts
from tablestats.llm.bpe import tokenizer_file
from tests.llm.rows import docs_of

TEXTS = ["one two", "one two", None, "", "it's  a\n\ntest <|endoftext|>", "Éa 漢字 🙂", "word " * 40_000, "x" * 9_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library_and_are_cached(spark, scratch_dir, name):
    path, cache = tokenizer_file(name), os.path.join(scratch_dir, "cache")
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        expected = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in TEXTS]
    else:
        expected = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in TEXTS]
    got = token_counts.count_tokens(docs_of(spark, TEXTS), path, cache).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == expected
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in TEXTS]
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})

    # A second run encodes only what is new.
    again = token_counts.count_tokens(docs_of(spark, ["one two", "new words"]), path, cache)
    assert again.count() == 2
    assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS}) + 1
    assert token_counts.count_tokens(docs_of(spark, TEXTS).limit(0), path, cache).count() == 0
