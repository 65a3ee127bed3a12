"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``.

    Parquet keeps the scan columnar: the projections and filters of the
    caller's plan are pushed into it by the optimizer.
    """
    return spark.read.parquet(table_path(data_dir, name))
