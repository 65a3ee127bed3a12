"""Helpers that the corpus operators share: tables, text columns and batches."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablestats.tables import load

SLICE_BYTES = 2 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder, with all its columns."""
    return load(spark, data_dir, "documents")


def shared_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder beside the session's checkpoints, which all executors can reach.

    Only a session without a checkpoint folder, as in a local trial, is given a temporary one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: computed once, compressed, and safe from lost executors."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_once(make: Callable[[], DataFrame], spark: SparkSession, path: str) -> DataFrame:
    """The table that an earlier run finished writing below ``path``, or else the result of ``make``, written there.

    Every attempt has a folder of its own, so what a lost run left behind does no harm.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if done:
        return spark.read.parquet(done[0].getPath().getParent().toString())
    attempt = f"{path}/{uuid.uuid4().hex}"
    make().write.parquet(attempt)
    return spark.read.parquet(attempt)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, ``doc_id`` and ``text``; other columns are never read. A null text counts as empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def ascii_space_removed(text: Column) -> Column:
    """``text`` without blanks, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    for space in " \n\r\t\x0b\x0c":
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def slices(batch: pa.RecordBatch, text_col: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``size`` bytes of text each.

    A record batch can hold thousands of very long texts; work arrays that
    grow with the text stay small when it is taken in parts. A single text is
    never cut.
    """
    texts = batch.column(text_col)
    start = total = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if total and total + (n or 0) > size:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text_col: str = "text"
) -> DataFrame:
    """Apply ``function`` to bounded parts of every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield function(part)

    return df.mapInArrow(run, schema)
