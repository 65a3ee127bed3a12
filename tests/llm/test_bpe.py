from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablestats.llm import bpe, packing
from tablestats.tables import load
from tests.llm.rows import docs_of

PATH = bpe.tokenizer_file("byte_bpe_50k.json")
ODD = ["", " ", "a  b\n\n c", "it's they'll", "<|endoftext|>x <|endoftext|>", "é漢字🙂　z  ", "a" * 5_000, "\x00\x1c\x85", " \t\n" * 99]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'stlaehioné<|>endoftext1"), st.characters(codec="utf-8")), max_size=60))
def test_ids_equal_the_library(library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    description = bpe.read_description(PATH)
    assert bpe.vocabulary(description).encode(text).tolist() == expected
    assert packing.fast_encoding(description).encode(text, allowed_special="all") == expected


def test_ids_of_invalid_utf8_decode_like_the_library(library):
    ids = np.array([447, 50256, 100, 220, 160], "u4")
    assert bpe.vocabulary(bpe.read_description(PATH)).decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_documents_round_trip(spark, sf0001, library):
    docs = load(spark, sf0001, "documents").select("doc_id", "text").unionByName(docs_of(spark, [*ODD, None], -99).select("doc_id", "text"))
    got = bpe.encode_and_decode(docs, PATH)
    for r, text in zip(got.orderBy("doc_id").collect(), [t or "" for _, t in sorted(map(tuple, docs.collect()))]):
        assert r.decoded == text and r.ids == library.encode(text, add_special_tokens=False).ids
    assert bpe.encode_and_decode(docs.limit(0), PATH).count() == 0
