"""Token counts from a cache of digests, so that no text is encoded twice.

A cache is a Parquet folder with one row per text and tokenizer: the SHA-256 of
the text's UTF-8 bytes, the SHA-256 of the tokenizer's file, and the count. A
run joins the digests of its texts to the cache, encodes one copy of each text
that it lacks, appends those counts, and reads every count from the cache. A
changed tokenizer file has another digest, so its counts never mix with old ones.

A null text counts as empty, has no tokens and shares the digest of the empty
text. Repeated rows each get a row in the result. Texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.bpe import CACHED_LENGTH, CACHED_WORDS, WORDS, tokenizer_file
from tablestats.llm.corpus import documents, id_and_text, map_slices, shared_folder
from tablestats.operators.ranking import materialize

CACHE_SCHEMA = "content_digest string, tokenizer_digest string, n_tokens long"


class _WordCounts(dict):
    """Counts of short words for tokenizers that always split before white space."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def count(self, text: str) -> int:
        words = WORDS.findall(text)
        new = [w for w in set(words) if w not in self]
        counts = dict(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        get = (self | counts).__getitem__ if len(counts) > len(self) else lambda w: self[w] if w in self else counts[w]
        total = sum(map(get, words))
        if len(self) + len(counts) > CACHED_WORDS:
            self.clear()
        self.update((w, n) for w, n in counts.items() if len(w) <= CACHED_LENGTH)
        return total


@lru_cache(2)
def _counter(kind: str, content: bytes):
    """A function from texts to their token counts, built once in each Python process."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    spec = json.loads(content)
    split = spec["pre_tokenizer"] or {}
    if not spec["normalizer"] and split.get("type") == "ByteLevel" and not split["add_prefix_space"]:
        words = _WordCounts(tokenizer)
        return lambda texts: [words.count(t) for t in texts]
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """UTF-8 length and token count of every text; counts that ``cache_path`` lacks are appended to it.

    ``tokenizer_path`` is a file of the tokenizers library (.json) or of
    sentencepiece (.model). Begin, end and other special tokens are not added.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    kind, shared = os.path.splitext(tokenizer_path)[1], spark.sparkContext.broadcast(content)
    version = hashlib.sha256(content).hexdigest()

    texts = id_and_text(docs, id_col, text_col).withColumn("content_digest", F.sha2("text", 256))
    rows = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content_digest"))
    known = _read_cache(spark, cache_path).where(F.col("tokenizer_digest") == version)
    missing = texts.select("content_digest", "text").join(known, "content_digest", "left_anti")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = _counter(kind, shared.value)(batch.column("text").to_pylist())
        columns = {
            "content_digest": batch.column("content_digest"),
            "tokenizer_digest": pa.array([version] * batch.num_rows, pa.string()),
            "n_tokens": pa.array(counts, pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    map_slices(missing.dropDuplicates(["content_digest"]), run, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    # Two runs that share a cache may both have appended a text.
    counts = _read_cache(spark, cache_path).where(F.col("tokenizer_digest") == version)
    counts = counts.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "content_digest").select("doc_id", "n_bytes", "n_tokens", "content_digest")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, cache_path: str | None = None, limit: int = 512
) -> DataFrame:
    """Token counts of every document, and which documents have more than ``limit`` tokens."""
    counts = count_tokens(
        documents(spark, data_dir),
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        cache_path or shared_folder(spark, "token-counts"),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
