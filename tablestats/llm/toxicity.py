"""Toxic spans and document scores from a linear-chain conditional random field.

Every word is tagged clean or toxic. Labels say only whether a document is
toxic, so the tags are learned from them directly: a clean document must have
all its words clean, a toxic one at least one toxic word. The probability that
all words are clean comes from forward-backward, and so do its gradients.

The field is fitted on a bounded sample of labelled documents (``per_label``);
scoring covers all documents and whole texts. Null and empty texts hold no
toxic word and score 0. Without labelled documents of both kinds every score is
0. Repeated rows get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.corpus import documents, id_and_text, map_slices, slices
from tablestats.llm.crf import AdaGrad, Chains, Crf, Words, shared_features, words_in_parts, words_of
from tablestats.llm.samples import crc32_of_id, labelled_sample
from tablestats.tables import load

# Of a word without known features: so low that even very long clean texts stay clean.
FIRST_SCORE = -14.0


def _document_log_z(crf: Crf, features: np.ndarray, text: np.ndarray, n_texts: int, weigh: bool = False):
    """Per text, minus the log probability that all its words are clean; and what forward-backward gives."""
    chains = Chains(text)
    scores = np.zeros((len(features), 2), np.float32)
    scores[:, 1] = crf.scores(features)[:, 1] + FIRST_SCORE
    marginals, log_z, pairs = crf.forward_backward(scores, chains, weigh)
    return np.maximum(np.bincount(chains.text, log_z, minlength=n_texts), 0), marginals[:, 1], pairs, chains


def fit(sample: list[tuple[str, object]], steps: int = 360, batch: int = 100, seed: int = 1) -> Crf | None:
    """Fit the field on (text, 0 or 1) pairs; None unless both labels occur."""
    toxic = np.array([bool(label) for _, label in sample])
    if not toxic.any() or toxic.all():
        return None
    words, crf = words_in_parts([t for t, _ in sample]), Crf(2)
    ends = np.searchsorted(words.text, np.arange(len(sample) + 1))
    ascent, rng = AdaGrad(crf, shared_features(words), rate=0.3, shrink=0.03), np.random.default_rng(seed)
    order: list[int] = []
    for _ in range(steps):
        if len(order) < batch:
            order += rng.permutation(len(sample)).tolist()
        some, order = np.array(order[:batch]), order[batch:]
        at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in some])
        text = np.repeat(np.arange(len(some)), ends[some + 1] - ends[some])
        log_z, marginal, pairs, chains = _document_log_z(crf, words.features[at], text, len(some), weigh=True)
        # d log P(some word toxic) = P(clean) / P(toxic) * marginal; d log P(all clean) = - marginal.
        clean = np.exp(-log_z)
        pull = np.where(toxic[some], clean / np.maximum(1 - clean, 1e-6), -1.0)
        gradient = np.zeros((len(at), 2))
        gradient[:, 1] = pull[text] * marginal
        moves = np.tensordot(pull[chains.text], pairs, 1) / batch
        moves[0, 0] = 0  # the all-clean labelling keeps the score 0
        ascent.step(words.features[at], gradient, moves)
    return crf


@dataclass
class Tagged:
    """Texts with their words, how likely each word is toxic, and per text minus the log probability that none is."""

    texts: list[str]
    words: Words
    toxic: np.ndarray
    log_z: np.ndarray


def tag(crf: Crf | None, texts: list[str]) -> Tagged:
    """Find and tag the words of ``texts``; without a field no text has any."""
    if crf is None:
        return Tagged(texts, words_of([]), np.zeros(0), np.zeros(len(texts)))
    words = words_of(texts)
    log_z, marginal, _, _ = _document_log_z(crf, words.features, words.text, len(texts))
    return Tagged(texts, words, marginal, log_z)


def score_texts(tagged: Tagged) -> np.ndarray:
    """Probability that a text has a toxic word."""
    return 1 - np.exp(-tagged.log_z)


def toxic_words(tagged: Tagged, least: float = 0.5) -> list[list[dict]]:
    """Per text, its toxic words: first character, character after the last, and probability."""
    texts, words = tagged.texts, tagged.words
    found: list[list[dict]] = [[] for _ in texts]
    for i in np.flatnonzero(tagged.toxic >= least):
        raw, a, b = texts[words.text[i]].encode("utf-8", "replace"), words.start[i], words.end[i]
        start = len(raw[:a].decode("utf-8", "replace"))
        end = start + len(raw[a:b].decode("utf-8", "replace"))
        found[words.text[i]].append({"start": start, "end": end, "probability": float(tagged.toxic[i])})
    return found


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_label: int = 1500
) -> Crf | None:
    """Fit on up to ``per_label`` toxic and as many clean documents; a third of the ids is never learned from."""
    known = labels.where(crc32_of_id(F.col("doc_id")) % 3 != 1).select("doc_id", F.col("toxic").alias("label"))
    return fit(labelled_sample(id_and_text(docs, id_col, text_col), known, per_label))


def score(docs: DataFrame, crf: Crf | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score and toxic words of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(crf)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tagged = tag(shared.value, batch.column("text").to_pylist())
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
        columns = {
            "doc_id": batch.column("doc_id"),
            "score": pa.array(score_texts(tagged)),
            "toxic_words": pa.array(toxic_words(tagged), spans),
        }
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start: int, end: int, probability: double>>"
    return map_slices(rows, run, f"doc_id {id_type}, score double, toxic_words {spans}")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    crf = fit_on_documents(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(crf)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        parts = slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]))
        return pd.Series(np.concatenate([score_texts(tag(shared.value, p.column("text").to_pylist())) for p in parts]))

    return docs.where(toxicity(F.coalesce("text", F.lit(""))) < threshold)


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label could be learned from."""
    docs = documents(spark, data_dir)
    scored = score(docs, fit_on_documents(docs, load(spark, data_dir, "labels")))
    return scored.select(
        "doc_id",
        (crc32_of_id(F.col("doc_id")) % 3 == 1).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "toxic_words",
    )
