from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from tablestats.llm import crf, language, toxicity
from tablestats.llm.samples import first_by_hash
from tablestats.tables import load
from tests.llm.rows import docs_of


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    field = crf.Crf(3)
    field.moves = rng.normal(size=(3, 3))
    scores, text = rng.normal(size=(9, 3)).astype(np.float32), np.array([0, 0, 0, 0, 2, 2, 3, 3, 3])
    chains = crf.Chains(text)
    marginals, log_z, pairs = field.forward_backward(scores, chains, weigh=True)
    for t in (0, 2, 3):
        at = np.flatnonzero(text == t)
        total, expected, moved = 0.0, np.zeros((len(at), 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=len(at)):
            weight = np.exp(scores[at, labels].sum() + sum(field.moves[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            expected[range(len(at)), labels] += weight
            for a, b in zip(labels, labels[1:]):
                moved[a, b] += weight
        chain = int(np.flatnonzero(chains.text == t)[0])
        assert np.allclose(marginals[at], expected / total, atol=1e-4)
        assert np.isclose(log_z[chain], np.log(total), atol=1e-4) and np.allclose(pairs[chain], moved / total, atol=1e-4)


def test_language_on_held_out_documents(spark, sf001):
    docs = load(spark, sf001, "documents").select("doc_id", "lang")
    found = language.identify_documents(spark, sf001).where("held_out").join(docs, "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 150 and right / n > 0.95


def test_language_of_odd_texts_and_switched_words(spark, sf001):
    docs = load(spark, sf001, "documents")
    model = language.fit_on_documents(docs, per_label=60)
    got = language.identify(docs_of(spark, [None, "", "12 ½² ① !? 🙂", "the and of that"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "en"] and got[0].score == 0
    words, p = model.word_probabilities(["the and of that with this " * 3 + "der und die nicht das ist " * 3])
    best = [model.languages[i] for i in p.argmax(axis=1)]
    assert best[:12].count("en") > 9 and best[-12:].count("de") > 9
    assert language.identify(docs.limit(0), model).count() == 0
    assert language.identify(docs_of(spark, ["x"]), None).first().lang_pred == "und"


def test_toxicity_on_held_out_documents(spark, sf01):
    labels = load(spark, sf01, "labels")
    found = toxicity.score_documents(spark, sf01).where("held_out").join(labels, "doc_id").where("toxic is not null")
    caught, toxic, wrong, clean = found.agg(
        *(F.expr(f"count_if({c})") for c in ("predicted = 1 and toxic = 1", "toxic = 1", "predicted = 1 and toxic = 0", "toxic = 0"))
    ).first()
    assert caught / toxic > 0.75 and wrong / clean < 0.02


def test_toxic_words_and_odd_rows(spark):
    # Made-up insults and filler words for the test.
    texts = [f"word{i % 7} été other{i % 5} " + ("You GRUMPF now" if i % 2 else "You friend now") for i in range(200)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    model = toxicity.fit_on_documents(docs, labels)
    got = toxicity.score(docs_of(spark, ["été GRUMPF", "été fine", None, "", "x " * 50_000]), model).orderBy("doc_id").collect()
    assert got[0].score > 0.7 and ["été GRUMPF"[w.start : w.end] for w in got[0].toxic_words] == ["GRUMPF"]
    assert max(r.score for r in got[1:]) < 0.7 and got[2].score == got[3].score == 0
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id % 2 for r in kept.collect()} == {0}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 200
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_words_are_found_once_for_scores_and_spans(spark, monkeypatch):
    # Made-up insults for the test.
    texts = ["you GRUMPF now", "", "you friend now", "été GRUMPF"]
    model = toxicity.fit([(f"{w} {i % 7}", w == "GRUMPF") for i in range(200) for w in ("GRUMPF", "friend")])
    found = []
    words_of = toxicity.words_of
    monkeypatch.setattr(toxicity, "words_of", lambda some: found.append(some) or words_of(some))
    monkeypatch.setattr(toxicity, "map_slices", lambda rows, run, schema: run(rows.orderBy("doc_id").toArrow().to_batches()[0]))
    got = toxicity.score(docs_of(spark, texts), model)
    assert found == [texts]
    assert [len(spans) for spans in got.column("toxic_words").to_pylist()] == [1, 0, 0, 1]
    assert [p > 0.7 for p in got.column("score").to_pylist()] == [True, False, False, True]
    bare = toxicity.score(docs_of(spark, texts), None)
    assert bare.column("score").to_pylist() == [0] * 4 and bare.column("toxic_words").to_pylist() == [[]] * 4


def test_few_labels_are_ranked_for_a_sample(spark):
    labels = spark.range(200_000).selectExpr("id as doc_id", "id % 100 = 0 as label")
    ranked = first_by_hash(labels, 1500)
    ids = {label: [r.doc_id for r in ranked.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).collect()] for label in (False, True)}
    for label, found in ids.items():
        first = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id")).limit(1500).collect()
        assert found[:1500] == [r.doc_id for r in first] and len(found) < 1700
