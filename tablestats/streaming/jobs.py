"""Streaming jobs. Each reads a stream of new files from a source folder,
keeps its progress (and any aggregation state) in ``checkpoint``, runs until
the files available at start are processed, and returns the current result.

Started again with the same checkpoint, a job continues with the files that
arrived since, so the result after the last run equals the batch job over
all rows. Aggregates run in update mode: every micro-batch emits the new
totals of the keys it touched, and these are upserted into the result table.
No watermark is set, because rows may arrive arbitrarily late and must still
count in their own group; the state therefore holds one entry per group (and
one per comment id where repeated deliveries are dropped), which the RocksDB
state store keeps on local disk instead of the JVM heap.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import epoch_seconds, floor_minutes, utc_hour
from ..functions.text import words
from ..operators.ranking import group_max_rows
from ..plans.logs import correlate_hosts, parse_lines
from ..plans.pages import file_hour
from ..plans.weather import _monthly, canadian_tmax
from .upsert import VersionedTable

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """New files of ``path`` as a stream with a declared schema (no inference)."""
    reader = spark.readStream.format(fmt)
    if fmt != "text":
        reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _run(query_writer) -> None:
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _state_store(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_upserting(
    aggregated: DataFrame, keys: Sequence[str], checkpoint: str, out: str, name: str | None = None
) -> VersionedTable:
    """Run an update-mode aggregate to the end of the available input, upserting into ``out``."""
    spark = aggregated.sparkSession
    _state_store(spark)
    table = VersionedTable(out, keys, aggregated.schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    _run(writer.foreachBatch(upsert))
    return table


def _paths(workdir: str) -> tuple[str, str]:
    return os.path.join(workdir, "checkpoint"), os.path.join(workdir, "result")


# --- comments ---------------------------------------------------------------


def community_averages(comments: DataFrame, workdir: str) -> DataFrame:
    """Mean score per community over every comment streamed so far."""
    agg = comments.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("score_n")
    )
    ck, out = _paths(workdir)
    table = run_upserting(agg, ["subreddit"], ck, out)
    cur = table.read(comments.sparkSession)
    return cur.select("subreddit", F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("avg_score"))


def hourly_comment_counts(comments: DataFrame, workdir: str) -> DataFrame:
    """Distinct comment ids per (community, UTC hour), repeated deliveries dropped."""
    secs = epoch_seconds("created_utc")
    rows = comments.dropDuplicates(["id"]).select("subreddit", secs.alias("_s")).where(F.col("_s").isNotNull())
    agg = rows.groupBy("subreddit", utc_hour("_s").alias("hour")).agg(F.count(F.lit(1)).alias("comment_count"))
    ck, out = _paths(workdir)
    return run_upserting(agg, ["subreddit", "hour"], ck, out).read(comments.sparkSession)


# --- page counts --------------------------------------------------------------


def hourly_top_pages(pagecounts: DataFrame, workdir: str) -> DataFrame:
    """Most-viewed English pages per hour over the page counts streamed so far.

    Views of an hour can only raise its maximum, so each micro-batch merges its
    own candidate rows with the current top rows of the hours it touches and
    keeps those at the new maximum; other hours are left as they are.
    """
    spark = pagecounts.sparkSession
    en = pagecounts.where(
        (F.col("lang") == "en") & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    ).select(file_hour().alias("hour"), "title", "views")
    ck, out = _paths(workdir)
    table = VersionedTable(out, ["hour"], en.schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        cur = table.read(batch.sparkSession, before=batch_id)
        hours = batch.select("hour").distinct()
        touched = cur.join(hours, "hour", "left_semi")
        tops = group_max_rows(touched.unionByName(batch), ["hour"], "views").distinct()
        table.replace(tops, batch_id)

    _run(en.writeStream.option("checkpointLocation", ck).foreachBatch(merge))
    return table.read(spark)


# --- access log -----------------------------------------------------------------


def log_correlation(lines: DataFrame, workdir: str) -> DataFrame:
    """n_hosts, r and r² of request counts against bytes, per-host totals kept as state."""
    agg = parse_lines(lines).groupBy("hostname").agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("bytes").alias("total_bytes")
    )
    ck, out = _paths(workdir)
    stats = run_upserting(agg, ["hostname"], ck, out).read(lines.sparkSession)
    return correlate_hosts(stats)


# --- weather ----------------------------------------------------------------------


def precip_monthly_totals(obs: DataFrame, workdir: str) -> DataFrame:
    """Valid precipitation total and count per (station, month), late rows included."""
    agg = _monthly(obs).groupBy("station", "month").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("observations")
    )
    ck, out = _paths(workdir)
    return run_upserting(agg, ["station", "month"], ck, out).read(obs.sparkSession)


def weather_etl(obs: DataFrame, workdir: str) -> DataFrame:
    """Append unflagged Canadian maxima (°C) as gzip JSON lines; the file sink's
    log makes every row appear exactly once across restarts."""
    spark = obs.sparkSession
    ck, out = _paths(workdir)
    rows = canadian_tmax(obs)
    _run(
        rows.writeStream.format("json").outputMode("append").option("compression", "gzip")
        .option("checkpointLocation", ck).option("path", out)
    )
    return spark.read.schema(rows.schema).json(out)


# --- sensors ----------------------------------------------------------------------


def sensor_window_means(readings: DataFrame, workdir: str, minutes: int = 10) -> DataFrame:
    """Readings, mean temperature and mean CPU per (host, ten-minute window)."""
    clean = {c: F.when(~F.isnan(c), F.col(c)) for c in ("temperature", "cpu_percent")}
    agg = readings.groupBy("host", floor_minutes("timestamp", minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(clean["temperature"]).alias("t_sum"), F.count(clean["temperature"]).alias("t_n"),
        F.sum(clean["cpu_percent"]).alias("c_sum"), F.count(clean["cpu_percent"]).alias("c_n"),
    )
    ck, out = _paths(workdir)
    cur = run_upserting(agg, ["host", "window_start"], ck, out).read(readings.sparkSession)
    return cur.select(
        "host", "window_start", "n",
        F.try_divide(F.col("t_sum"), F.col("t_n")).alias("mean_temperature"),
        F.try_divide(F.col("c_sum"), F.col("c_n")).alias("mean_cpu_percent"),
    )


# --- words --------------------------------------------------------------------------


def word_count(texts: DataFrame, column: str, workdir: str) -> DataFrame:
    """Running word frequencies."""
    w = texts.select(F.explode(words(column)).alias("word")).where(F.col("word") != "")
    agg = w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ck, out = _paths(workdir)
    return run_upserting(agg, ["word"], ck, out).read(texts.sparkSession)
