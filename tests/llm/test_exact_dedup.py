from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablestats.llm import exact_dedup
from tests.helpers import assert_same_rows, sql_frame
from tests.llm.rows import docs_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = exact_dedup.exact_document_copies(spark, data_dir)
    assert_same_rows(got, sql_frame(data_dir, exact_dedup.EXACT_COPIES_SQL))


def test_longest_original_stays_and_odd_rows_have_results(spark):
    texts = ["a b", "a  b", "a b", None, "", " \n", "A b", "a b", "long " * 50_000]
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs_of(spark, texts)).collect()}
    assert [got[i].keep_id for i in range(9)] == [1, 1, 2, 5, 5, 5, 6, 1, 8]
    assert got[0].group_size == 3 and got[1].kept and not got[7].kept


def test_texts_with_one_hash_are_told_apart(spark):
    docs = docs_of(spark, ["a", "b", "a", "c"])
    got = exact_dedup.exact_copies(docs, content_hash=lambda c: F.lit("same")).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(0, 0, 2), (1, 1, 1), (2, 0, 2), (3, 3, 1)}


def test_drop_keeps_one_row_a_text_and_all_columns(spark):
    docs = docs_of(spark, ["a", "b", "a", None, ""])
    twice = docs.unionByName(docs)
    got = exact_dedup.drop_exact_copies(twice)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [0, 1, 3]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0
