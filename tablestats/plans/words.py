"""Word frequencies over prose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import words
from ..sources.files import write_csv
from ..tables import load


def count_words(texts: DataFrame, column: str) -> DataFrame:
    """(word, count): split on ASCII white space and punctuation, lower-cased,
    empty pieces dropped. Counting is a hash aggregate, so frequent words are
    combined map-side before the shuffle."""
    w = texts.select(F.explode(words(column)).alias("word")).where(F.col("word") != "")
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of all documents, most frequent first, then by word."""
    return count_words(load(spark, data_dir, "documents"), "text").orderBy(F.col("count").desc(), F.col("word"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+')) AS word
      FROM documents)
WHERE word <> '' GROUP BY word
"""


def write_word_count(texts: DataFrame, column: str, out: str) -> None:
    """Write (word, count) as CSV ordered by count descending then word, replacing ``out``."""
    write_csv(count_words(texts, column).orderBy(F.col("count").desc(), F.col("word")), out)
