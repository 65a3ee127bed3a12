"""Repeated timings of sort methods: which differ in mean run time, and by how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stats
from ..tables import load


def finite_timings(timings: DataFrame) -> DataFrame:
    """Rows whose ``run_time`` is a finite number (NaN sorts above infinity)."""
    return timings.where(F.abs("run_time") < float("inf"))


def sort_timing_comparison(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Every pair of sort methods with the difference of their mean run times and its Tukey interval."""
    return stats.tukey_hsd(finite_timings(load(spark, data_dir, "sort_timings")), "run_time", "sort_type", alpha)


def sort_timing_intervals(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mean run time of each sort method with its comparison interval."""
    return stats.tukey_intervals(finite_timings(load(spark, data_dir, "sort_timings")), "run_time", "sort_type", alpha)
