"""File readers and writers.

Every reader takes a declared schema, so no inference pass reads the data
twice, and every column is nullable. Writers replace their output folder and
leave the file count to adaptive execution unless a count is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Headerless daily observations: station, date (yyyymmdd), element, value, flags, time.
WEATHER_SCHEMA = "station STRING, date STRING, observation STRING, value INT, mflag STRING, qflag STRING, sflag STRING, obstime STRING"

# City table with a header: name, population, area (m²), latitude, longitude.
CITIES_SCHEMA = "name STRING, population BIGINT, area DOUBLE, latitude DOUBLE, longitude DOUBLE"

# Hourly page-count files: project code, title, views, bytes.
PAGECOUNTS_SCHEMA = StructType(
    [
        StructField("lang", StringType()),
        StructField("title", StringType()),
        StructField("views", LongType()),
        StructField("bytes", LongType()),
    ]
)

# The comment fields most jobs need.
COMMENT_SCORE_SCHEMA = "author STRING, score BIGINT, subreddit STRING"


def read_csv(spark: SparkSession, path: str, schema, header: bool = True, sep: str = ",") -> DataFrame:
    """CSV with quoted fields (a quote inside a field is doubled); an empty field is null.

    CR LF and LF line ends are both accepted.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema, sep: str = ",") -> DataFrame:
    """Folder of headerless records (plain or compressed by extension) with a
    declared schema; an empty field is null and a field that does not fit its
    type is null."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_pagecounts(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated page-count files with quoting off, plus the hour from
    each file's name ('yyyyMMdd-HH', characters 12 to 22).

    With quoting on, a title starting with '"' would swallow the following
    fields; here a quote is an ordinary character.
    """
    df = (
        spark.read.schema(PAGECOUNTS_SCHEMA)
        .option("sep", " ")
        .option("header", False)
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.withColumn("hour", F.substring(F.col("_metadata.file_name"), 12, 11))


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    """JSON lines, plain or gzip (by extension); only the declared fields are parsed."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = False, files: int | None = None) -> None:
    """CSV (or TSV with ``sep='\\t'``) replacing ``path``.

    ``files`` caps the number of part files; ``files=1`` keeps a global order
    made by ``orderBy`` because coalescing does not reshuffle.
    """
    out = df.coalesce(files) if files else df
    # Quotes are doubled and spaces kept, as read_csv expects.
    options = {"sep": sep, "header": header, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(**options).csv(path)


def write_jsonl(df: DataFrame, path: str, compression: str | None = None) -> None:
    """JSON lines replacing ``path``, optionally compressed (e.g. 'gzip')."""
    w = df.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.json(path)


# GPX documents: tracks, their segments, and the points' lat / lon attributes.
GPX_SCHEMA = "trk array<struct<trkseg: array<struct<trkpt: array<struct<_lat: double, _lon: double>>>>>>"


def read_tracks(spark: SparkSession, path: str) -> DataFrame:
    """(track_id, seq, lat, lon) from a folder of GPX files named '<track_id>.gpx'.

    Each document is one record of the XML source; its points are flattened
    over tracks and segments and numbered from 0 in document order. Child
    elements of a point (elevation, time) are not parsed.
    """
    docs = spark.read.format("xml").option("rowTag", "gpx").schema(GPX_SCHEMA).load(path)
    points = F.flatten(F.flatten(F.transform("trk", lambda t: F.transform(t["trkseg"], lambda s: s["trkpt"]))))
    named = docs.select(
        F.regexp_extract(F.col("_metadata.file_name"), r"^(\d+)", 1).cast("bigint").alias("track_id"),
        points.alias("_pts"),
    )
    return named.select("track_id", F.posexplode("_pts").alias("seq", "_pt")).select(
        "track_id", F.col("seq").cast("int").alias("seq"), F.col("_pt._lat").alias("lat"), F.col("_pt._lon").alias("lon")
    )
