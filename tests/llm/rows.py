"""Small document tables for the tests of corpus operators. All texts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def docs_of(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A documents table with one row per text, plus columns whose names invite clashes."""
    rows = [(i, t, "en", "made-up", len(t or ""), "x", 1) for i, t in enumerate(texts, first_id)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, h string, keep_id int"
    return spark.createDataFrame(rows, schema)
