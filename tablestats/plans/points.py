"""Profiles of many small sets of points, to compare their summaries side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null
from ..operators.summaries import describe, pearson_r
from ..tables import load

STATISTICS = ["count", "mean", "std", "min", "q1", "median", "q3", "max"]


def profiles(points: DataFrame) -> DataFrame:
    """Summary of ``x`` and ``y`` and their correlation for each ``dataset``.

    Both columns are stacked into one, so that exact quartiles of all sets and
    both columns come from a single running count.
    """
    clean = points.select("dataset", nan_to_null("x").alias("x"), nan_to_null("y").alias("y"))
    stacked = clean.select("dataset", F.explode(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("x", "y")
    ])).alias("v")).select("dataset", "v.axis", "v.value")
    found = describe(stacked, "value", ["dataset", "axis"])
    wide = found.groupBy("dataset").agg(*[
        F.max(F.when(F.col("axis") == axis, F.col(name))).alias(f"{axis}_{name}")
        for axis in ("x", "y") for name in STATISTICS
    ])
    # Equal values can leave a tiny deviation by rounding; the range tells a constant for sure.
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    spread = [F.max(F.when(both, F.col(c))) > F.min(F.when(both, F.col(c))) for c in ("x", "y")]
    r = clean.groupBy("dataset").agg(F.when(spread[0] & spread[1], pearson_r("x", "y")).alias("r"))
    r = r.withColumnRenamed("dataset", "_set")
    return wide.join(r, F.col("dataset").eqNullSafe(F.col("_set")), "left").drop("_set")


def point_set_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, range and quartiles of x and y, and their correlation, for each point set."""
    return profiles(load(spark, data_dir, "point_sets"))


POINT_SET_PROFILES_SQL = """
WITH p AS (SELECT dataset, CASE WHEN NOT isnan(x) THEN x END AS x, CASE WHEN NOT isnan(y) THEN y END AS y FROM point_sets),
b AS (SELECT dataset, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS r
      FROM p WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY dataset)
SELECT p.dataset, count(x) AS x_count, avg(x) AS x_mean, stddev_samp(x) AS x_std, min(x) AS x_min,
       quantile_cont(x, 0.25) AS x_q1, quantile_cont(x, 0.5) AS x_median, quantile_cont(x, 0.75) AS x_q3, max(x) AS x_max,
       count(y) AS y_count, avg(y) AS y_mean, stddev_samp(y) AS y_std, min(y) AS y_min,
       quantile_cont(y, 0.25) AS y_q1, quantile_cont(y, 0.5) AS y_median, quantile_cont(y, 0.75) AS y_q3, max(y) AS y_max,
       any_value(r) AS r
FROM p LEFT JOIN b ON p.dataset IS NOT DISTINCT FROM b.dataset GROUP BY p.dataset
"""
