"""From raw documents to packed training sequences.

Five stages, in order: drop toxic documents, drop exact copies, keep one of
each group of near copies, cut passages that repeat anywhere, and pack what is
left into sequences of 1,024 tokens. Each stage reads what the one before it
wrote. A run that is given a folder can be started again with it after a
failure, and goes on from the last stage that finished.

    corpus_pipeline.run(spark, data_dir, "/shared/run-7").write.parquet("...")

The folder must hold the tables ``documents`` and ``labels``; the environment
variable TOKENIZER_DIR names the folder with the tokenizer's file. An empty
table, or one that a stage empties, gives an empty result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.bpe import tokenizer_file
from tablestats.llm.corpus import documents, shared_folder, stored_once
from tablestats.llm.exact_dedup import drop_exact_copies
from tablestats.llm.packing import pack
from tablestats.llm.simhash import drop_near_copies
from tablestats.llm.suffix_dedup import cut_repeats
from tablestats.llm.toxicity import drop_toxic
from tablestats.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.7 for toxicity, by a model fitted on the folder's labels."""
    return drop_toxic(docs, load(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text, white space aside."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints of three-word shingles lie within two bits."""
    return drop_near_copies(docs, shingle=3, radius=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages of over 50 words, or of 400 bytes or more, that occur elsewhere too."""
    cut = cut_repeats(docs, words=50)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``.

    ``work_dir`` keeps each stage's result in a folder of its own, for this input
    only; by default a new folder beside the session's checkpoints is taken.
    """
    docs, work_dir = documents(spark, data_dir), work_dir or shared_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        folder = f"{work_dir}/{number}-{name.replace(' ', '-').lower()}"
        docs = stored_once(partial(stage, spark, docs, data_dir), spark, folder)
    return docs
