"""Exact duplicates: texts that are equal once white space is deleted.

Rows are grouped by a 128-bit hash of the normalised text. Digests and lengths
are computed in one pass and written down once, so grouping moves about a
hundred bytes a row. Texts themselves are read again only for groups with more
than one row, where an aggregate on the text compares them byte for byte.

A group's size and its surviving row are partial and final aggregates, so a
text that a third of all rows share is reduced before the shuffle.

Defined results for odd rows: a null text counts as empty, and all empty texts
are copies of each other. Rows that repeat an id with an equal text count as
copies; each of them says ``kept`` if its id is the surviving one. A null id
orders after every other id. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.llm.corpus import ascii_space_removed, documents, id_and_text
from tablestats.operators.ranking import materialize

EXACT_COPIES_SQL = r"""
WITH n AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS norm
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY norm ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY norm ORDER BY n_chars DESC, doc_id) AS kept,
       sha256(norm) AS text_sha256
FROM n
"""


def _digested(rows: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    norm = ascii_space_removed(F.col("text"))
    return rows.select("doc_id", F.length("text").alias("n_chars"), norm.alias("norm")).select(
        "doc_id", "n_chars", "norm", content_hash(F.col("norm")).alias("h"), F.sha2("norm", 256).alias("text_sha256")
    )


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per document: the row that stays for its text, and how many rows share the text.

    Of equal texts, the row with the most code points before normalisation
    stays, then the smallest id. ``content_hash`` deals texts into groups; a
    group that holds different texts is taken apart by their SHA-256 digests,
    and the job fails if two different texts share both digests.
    """
    texts = id_and_text(docs, id_col, text_col)
    rows = materialize(_digested(texts, content_hash).drop("norm"))
    groups = rows.groupBy("h", "text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first"),
    )
    # A hash held by several rows: read their texts and compare them.
    repeated = rows.groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h")
    suspects = rows.join(repeated, "h", "left_semi").select("doc_id")
    suspect_texts = texts.join(suspects, texts["doc_id"].eqNullSafe(suspects["doc_id"]), "left_semi")
    compared = _digested(suspect_texts, content_hash).groupBy("h", "text_sha256", "norm").agg(F.lit(1).alias("one"))
    clashes = compared.groupBy("h", "text_sha256").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    checked = groups.join(clashes, ["h", "text_sha256"], "left").select(
        "h",
        "text_sha256",
        F.when(F.col("texts").isNull(), F.col("group_size"))
        .otherwise(F.raise_error(F.lit("Different texts share both digests")).cast("long"))
        .alias("group_size"),
        F.col("first.doc_id").alias("keep_id"),
    )
    return rows.join(checked, ["h", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one row for each different text."""
    kept = exact_copies(docs, id_col, text_col).where("kept")
    kept = kept.select(F.col("doc_id").alias("_ts_keep"), F.col("text_sha256").alias("_ts_kept_digest"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.withColumn("_ts_digest", F.sha2(ascii_space_removed(text), 256))
    same = marked[id_col].eqNullSafe(kept["_ts_keep"]) & (marked["_ts_digest"] == kept["_ts_kept_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["_ts_digest"]).drop("_ts_digest")


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``exact_copies`` over the whole ``documents`` table."""
    return exact_copies(documents(spark, data_dir))
