"""Language of each word and of whole texts, from a linear-chain conditional random field.

The field labels every word with a language, so it also marks where a text
switches between languages. It learns from documents of known language, whose
words all carry that language. A text's language is the one with the largest
sum of marginal probabilities over its words.

The field is fitted on a bounded sample (``per_label`` documents a language);
labelling covers all documents and whole texts. A text without a letter, or a
null one, is ``und`` with score 0, as is every text if no language is known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.corpus import documents, id_and_text, map_slices
from tablestats.llm.crf import AdaGrad, Chains, Crf, shared_features, words_in_parts, words_of
from tablestats.llm.samples import crc32_of_id, labelled_sample

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


class LanguageModel:
    """A field over the languages of its training texts."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.crf = Crf(len(languages))

    def word_probabilities(self, texts: list[str]):
        """The words of ``texts`` and each word's probability of each language."""
        words = words_of(texts)
        marginals, _, _ = self.crf.forward_backward(self.crf.scores(words.features), Chains(words.text))
        return words, marginals

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        words, marginals = self.word_probabilities(texts)
        sums = np.stack([np.bincount(words.text, m, minlength=len(texts)) for m in marginals.T], axis=1)
        best = sums.argmax(axis=1)
        share = sums[np.arange(len(texts)), best] / np.maximum(sums.sum(axis=1), 1e-9)
        known = [bool(LETTER.search(t)) for t in texts]
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, [min(float(s), 1.0) if k else 0.0 for s, k in zip(share, known)]


def fit(sample: list[tuple[str, object]], steps: int = 150, batch: int = 30, seed: int = 1) -> LanguageModel | None:
    """Fit on (text, language) pairs; None if there are none."""
    if not sample:
        return None
    model = LanguageModel(sorted({str(label) for _, label in sample}))
    truth = np.array([model.languages.index(str(label)) for _, label in sample])
    words, n = words_in_parts([t for t, _ in sample]), len(model.languages)
    ends = np.searchsorted(words.text, np.arange(len(sample) + 1))
    ascent, rng = AdaGrad(model.crf, shared_features(words), rate=0.2, shrink=0.01), np.random.default_rng(seed)
    for _ in range(steps):
        some = rng.integers(0, len(sample), batch)
        at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in some])
        label = np.repeat(truth[some], ends[some + 1] - ends[some])
        chains = Chains(np.repeat(np.arange(batch), ends[some + 1] - ends[some]))
        marginals, _, pairs = model.crf.forward_backward(model.crf.scores(words.features[at]), chains, weigh=True)
        observed = np.diag(np.bincount(label[chains.step > 0], minlength=n))
        ascent.step(words.features[at], np.eye(n)[label] - marginals, (observed - pairs.sum(axis=0)) / batch)
    return model


def fit_on_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_label: int = 300
) -> LanguageModel | None:
    """Fit on up to ``per_label`` documents a language; a quarter of the ids is never learned from."""
    known = docs.select(docs[id_col].alias("doc_id"), docs[lang_col].alias("label"))
    return fit(labelled_sample(id_and_text(docs, id_col, text_col), known.where(crc32_of_id(F.col("doc_id")) % 4 != 2), per_label))


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document, and the share of its words' probability that the language has."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        names, scores = shared.value.predict(texts) if shared.value else ([UNKNOWN] * len(texts), [0.0] * len(texts))
        columns = {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
        return pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, run, f"doc_id {id_type}, lang_pred string, score double")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its own language could be learned from."""
    docs = documents(spark, data_dir)
    found = identify(docs, fit_on_documents(docs))
    return found.select("doc_id", (crc32_of_id(F.col("doc_id")) % 4 == 2).alias("held_out"), "lang_pred", "score")
