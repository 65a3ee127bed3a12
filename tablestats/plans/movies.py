"""Movie ratings typed by users: correcting titles against the list of valid
titles and averaging the ratings per corrected title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from ..operators.fuzzy import fuzzy_match
from ..sources.files import write_csv
from ..tables import load


def title_matches(ratings: DataFrame, titles: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """(raw_title, title, score): the closest valid title of each distinct typed title."""
    m = fuzzy_match(ratings, "title", titles, "title", cutoff)
    return m.select(F.col("raw").alias("raw_title"), F.col("match").alias("title"), "score")


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest valid title (score at least 0.6) of each distinct user-typed title."""
    return title_matches(load(spark, data_dir, "movie_ratings"), load(spark, data_dir, "movie_titles"))


def mean_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Mean rating per corrected title, two decimals (half to even on the binary value).

    Ratings are first summed and counted per typed title, so a hot title is
    reduced map-side and the join with the matches carries one row per typed
    title; a second aggregate combines typed titles that map to the same
    valid title.
    """
    per_raw = (
        ratings.where(F.col("title").isNotNull())
        .groupBy(F.col("title").alias("raw_title"))
        .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_n"))
    )
    matches = title_matches(ratings, titles).select("raw_title", "title")
    joined = per_raw.join(matches, "raw_title")
    per_title = joined.groupBy("title").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return per_title.where(F.col("_n") > 0).select(
        "title", round_half_even(F.col("_sum") / F.col("_n"), 2).alias("rating")
    )


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per corrected movie title, ordered by title."""
    return mean_ratings(load(spark, data_dir, "movie_ratings"), load(spark, data_dir, "movie_titles")).orderBy("title")


def write_average_ratings(ratings: DataFrame, titles: DataFrame, out: str) -> None:
    """Write (title, rating) as tab-separated text with a header, ordered by title."""
    write_csv(mean_ratings(ratings, titles).orderBy("title"), out, sep="\t", header=True)
