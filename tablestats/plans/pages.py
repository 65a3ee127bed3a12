"""Hourly page-view counts: top pages per hour, per-language volume and
popularity ranks.

``Main_Page`` and a few titles are very hot; every per-hour or per-title
result here is a hash aggregate, and the global ranks are computed by range
partitions (``global_rank``) rather than by a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_rank, group_max_rows
from ..sources.files import read_pagecounts, write_csv
from ..tables import load


def file_hour(file_name="file_name"):
    """'yyyyMMdd-HH' from characters 12 to 22 of a page-count file name."""
    return F.substring(F.col(file_name), 12, 11)


def file_day(file_name="file_name"):
    """'yyyyMMdd' from characters 12 to 19 of a page-count file name."""
    return F.substring(F.col(file_name), 12, 8)


def top_english_pages(counts: DataFrame) -> DataFrame:
    """Distinct (hour, title, views) of English pages, other than the main page
    and 'Special:' pages, whose views equal their own hour's maximum."""
    en = counts.where(
        (F.col("lang") == "en") & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    ).select("hour", "title", "views")
    return group_max_rows(en, ["hour"], "views").distinct()


def hourly_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed English pages of each hour, ties kept, ordered by hour and title."""
    counts = load(spark, data_dir, "pagecounts").withColumn("hour", file_hour())
    return top_english_pages(counts).orderBy("hour", "title")


HOURLY_TOP_PAGES_SQL = """
WITH e AS (SELECT substr(file_name, 12, 11) AS hour, title, views FROM pagecounts
           WHERE lang = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')),
m AS (SELECT hour, max(views) AS mx FROM e GROUP BY hour)
SELECT DISTINCT e.hour, e.title, e.views FROM e JOIN m ON e.hour = m.hour AND e.views = m.mx
"""


def write_hourly_top_pages(spark: SparkSession, input_dir: str, out: str) -> None:
    """Read space-separated page-count files (hour from each file's name) and
    write the hourly top pages as CSV ordered by hour and title."""
    write_csv(top_english_pages(read_pagecounts(spark, input_dir)).orderBy("hour", "title"), out)


def language_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total views, total bytes and the busiest page's views per (hour, language)."""
    counts = load(spark, data_dir, "pagecounts")
    return counts.groupBy(file_hour().alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("views").alias("total_views"),
        F.sum("bytes").alias("total_bytes"),
        F.max("views").alias("max_views"),
    )


LANGUAGE_HOURLY_TOTALS_SQL = """
SELECT substr(file_name, 12, 11) AS hour, lang, count(*) AS pages, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, max(views) AS max_views
FROM pagecounts GROUP BY ALL
"""


def page_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based global rank of every (lang, title) by total views, ties by lang then title."""
    totals = load(spark, data_dir, "pagecounts").groupBy("lang", "title").agg(F.sum("views").alias("total_views"))
    ranked = global_rank(totals, [F.col("total_views").desc(), F.col("lang").asc(), F.col("title").asc()])
    return ranked.select("lang", "title", "total_views", "rank")


PAGE_RANK_CURVE_SQL = """
WITH t AS (SELECT lang, title, CAST(sum(views) AS BIGINT) AS total_views FROM pagecounts GROUP BY ALL)
SELECT lang, title, total_views,
       row_number() OVER (ORDER BY total_views DESC, lang COLLATE "C", title COLLATE "C") - 1 AS rank
FROM t
"""


def compare_popularity(
    spark: SparkSession, data_dir: str, first_day: str = "20160801", second_day: str = "20160802"
) -> DataFrame:
    """Pages ranked by views on ``first_day``, with their views on ``second_day``.

    Both days' sums come from one aggregate with conditional sums; pages are
    matched on (lang, title). views2 is null when the page is absent on the
    second day.
    """
    counts = load(spark, data_dir, "pagecounts").withColumn("_day", file_day())
    on1 = F.col("_day") == first_day
    on2 = F.col("_day") == second_day
    both = (
        counts.where(on1 | on2)
        .groupBy("lang", "title")
        .agg(
            F.count(F.when(on1, F.lit(1))).alias("_n1"),
            F.sum(F.when(on1, F.col("views"))).alias("views1"),
            F.sum(F.when(on2, F.col("views"))).alias("views2"),
        )
        .where(F.col("_n1") > 0)
    )
    ranked = global_rank(both, [F.col("views1").desc(), F.col("lang").asc(), F.col("title").asc()])
    return ranked.select("lang", "title", "rank", "views1", "views2")


COMPARE_POPULARITY_SQL = """
WITH a AS (SELECT lang, title, CAST(sum(views) AS BIGINT) AS views1 FROM pagecounts
           WHERE substr(file_name, 12, 8) = '20160801' GROUP BY ALL),
b AS (SELECT lang, title, CAST(sum(views) AS BIGINT) AS views2 FROM pagecounts
      WHERE substr(file_name, 12, 8) = '20160802' GROUP BY ALL)
SELECT a.lang, a.title,
       row_number() OVER (ORDER BY views1 DESC, a.lang COLLATE "C", a.title COLLATE "C") - 1 AS rank,
       views1, views2
FROM a LEFT JOIN b ON a.lang = b.lang AND a.title = b.title
"""
