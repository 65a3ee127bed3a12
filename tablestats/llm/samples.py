"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def crc32_of_id(column: Column) -> Column:
    """CRC-32 of an id's decimal digits; splits documents into folds that never change."""
    return F.crc32(column.cast("string").cast("binary"))


def first_by_hash(labels: DataFrame, per_label: int) -> DataFrame:
    """The rows of ``labels`` with the ``per_label`` smallest hashes of ``doc_id`` of each label, and few others.

    Counts of hashes by range show up to where they reach, so that no task has to rank all rows of a label.
    """
    part = F.shiftright(F.xxhash64("doc_id"), 52)
    counts = labels.groupBy("label", part.alias("_ts_part")).agg(F.count(F.lit(1)).alias("_ts_n"))
    before = F.sum("_ts_n").over(Window.partitionBy("label").orderBy("_ts_part")) - F.col("_ts_n")
    needed = counts.withColumn("_ts_before", before).where(F.col("_ts_before") < per_label)
    last = needed.groupBy("label").agg(F.max("_ts_part").alias("_ts_last"))
    return labels.join(F.broadcast(last), "label").where(part <= F.col("_ts_last")).drop("_ts_last")


def labelled_sample(texts: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """Up to ``per_label`` different whole texts of each label, as (text, label).

    ``texts`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label``.
    The ids are chosen by their hash, so the sample is spread over the table and
    the same in every run. Only the chosen rows reach the Spark driver.
    """
    spread = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    chosen = first_by_hash(chosen, per_label)
    chosen = chosen.withColumn("_ts_n", F.row_number().over(spread)).where(F.col("_ts_n") <= per_label).drop("_ts_n")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect()
    return list(dict.fromkeys((r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))))
