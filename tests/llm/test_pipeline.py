from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablestats.tables import load


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_keep_columns_and_take_effect(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    docs = load(spark, data_dir, "documents").withColumn("key", F.lit("x")).withColumn("part", F.lit(1))
    counts = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{i}")
        result = spark.read.parquet(f"{scratch_dir}/{i}")
        if name != "best-fit packing":
            assert result.columns == docs.columns and not result.exceptAll(result.dropDuplicates(["doc_id"])).count()
            counts.append(result.count())
        docs = result
    assert counts[0] > counts[1] > counts[2] >= counts[3] == counts[4] > counts[0] // 2
    assert docs.select("doc_id").distinct().count() == counts[4]


def test_empty_table(spark, sf0001):
    docs = load(spark, sf0001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_run_goes_on_after_a_failure(spark, sf0001, scratch_dir, monkeypatch):
    calls = []

    def keep(name, fails=False):
        def stage(spark, docs, data_dir):
            calls.append(name)
            if fails:
                raise RuntimeError("made up for the test")
            return docs.where("doc_id % 2 = 0") if name == "a" else docs.select("doc_id")

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep("a"), keep("b", fails=True)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf0001, scratch_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep("a"), keep("b")])
    got = corpus_pipeline.run(spark, sf0001, scratch_dir)
    assert calls == ["a", "b", "b"] and got.columns == ["doc_id"] and got.where("doc_id % 2 = 1").isEmpty()


def test_passages_of_over_fifty_words_are_cut(spark):
    rng = np.random.default_rng(5)

    def words(n, longest):
        return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(1, longest + 1))) for _ in range(n))

    # Invented words, all passages under 400 bytes; with the two signs around it, the last has 50 words and stays.
    usual, tiny, few = words(49, 7), words(49, 1), words(48, 7)
    assert max(map(len, (usual, tiny, few))) < 390
    passages = [usual, usual, tiny, tiny, few, few]
    texts = [f"{words(30, 7)}{i} = {passage} = {i}{words(30, 7)}" for i, passage in enumerate(passages)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = dict(corpus_pipeline.without_repeated_passages(spark, docs, "").collect())
    expected = [t.replace(f" = {usual} = ", "").replace(f" = {tiny} = ", "") for t in texts]
    assert [left[i] for i in range(6)] == expected
