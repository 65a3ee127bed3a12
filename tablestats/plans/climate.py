"""Which station does a year of monthly climate belong to? Monthly means per
station-year as 60 features, a classifier trained on earlier years, and its
labels for the latest year."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import compact_date
from ..operators.ranking import materialize
from ..tables import load
from .weather import MISSING

# Daily elements averaged per month, in feature order.
ELEMENTS = ["tmax", "tmin", "prcp", "snow", "snwd"]
FEATURES = [f"{e}-{m:02d}" for e in ELEMENTS for m in range(1, 13)]
TRAIN_YEARS = (2010, 2018)
SCORED_YEAR = 2019
BLOCK = 64


def station_year_climate(obs: DataFrame) -> DataFrame:
    """(station, year, tmax-01 … snwd-12): mean daily value per element and month.

    The pivot names its 60 columns up front, so it is one hash aggregate with
    no pass to discover the values.
    """
    day = compact_date("date")
    rows = obs.where(
        F.col("observation").isin([e.upper() for e in ELEMENTS])
        & (F.col("value") != MISSING) & day.isNotNull()
    ).select(
        "station",
        F.year(day).alias("year"),
        F.concat(F.lower("observation"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0")).alias("feature"),
        F.col("value").cast("double").alias("value"),
    )
    return rows.groupBy("station", "year").pivot("feature", FEATURES).agg(F.avg("value"))


def standardize(train: DataFrame, others: list[DataFrame], cols: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Centre and scale by the training rows' mean and population deviation;
    a null becomes the training mean (0 after scaling). One aggregate row of
    2 × len(cols) numbers reaches the Spark driver."""
    stats = train.agg(
        *[F.avg(F.col(f"`{c}`")).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(f"`{c}`")).alias(f"s{i}") for i, c in enumerate(cols)],
    ).collect()[0]

    def scaled(df: DataFrame) -> DataFrame:
        exprs = []
        for i, c in enumerate(cols):
            m = stats[f"m{i}"] if stats[f"m{i}"] is not None else 0.0
            s = stats[f"s{i}"] if stats[f"s{i}"] else 1.0
            exprs.append(((F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(m)) - m) / s).alias(f"_f{i}"))
        return df.select("*", *exprs)

    return scaled(train), [scaled(o) for o in others]


def classify_station_years(climate: DataFrame, seed: int = 7) -> DataFrame:
    """(station, year, predicted) for the scored year: the station whose mean
    training climate is nearest, looked for among the stations of similar climate.

    The stations' mean climates are clustered into about sqrt(stations) cells,
    and a scored row is compared with the stations of its own cell, so the work
    grows far slower than the square of the stations. Only the cell centres
    and their sizes reach the Spark driver. Without training rows every prediction is null.

    The stations of a cell come in blocks of about ``BLOCK``, and a scored row keeps
    only the nearest of each, so no pair of a row and a station is ever stored.
    """
    climate = materialize(climate)
    scored = climate.where(F.col("year") == SCORED_YEAR)
    train, (scored,) = standardize(climate.where(F.col("year").between(*TRAIN_YEARS)), [scored], FEATURES)
    scaled = [f"_f{i}" for i in range(len(FEATURES))]
    asm = VectorAssembler(inputCols=scaled, outputCol="_x")
    stations = materialize(asm.transform(train.groupBy("station").agg(*[F.avg(c).alias(c) for c in scaled])).select("station", "_x"))
    scored = asm.transform(scored).select("station", F.col("year").cast("int").alias("year"), "_x")
    n = stations.count()
    if n == 0:
        return scored.select("station", "year", F.lit(None).cast("string").alias("predicted"))

    cells = KMeans(featuresCol="_x", predictionCol="_cell", k=max(2, math.isqrt(n)), seed=seed).fit(stations)
    known = cells.transform(stations).select("_cell", F.col("station").alias("predicted"), vector_to_array("_x").alias("_known"))
    # A centre can be left without stations; its rows go to the nearest centre that has some.
    centres = np.array(cells.clusterCenters())
    sizes = dict(known.groupBy("_cell").count().collect())
    used = np.array(sorted(sizes))
    nearest = [int(used[((centres[used] - c) ** 2).sum(axis=1).argmin()]) for c in centres]
    cell = F.array(*map(F.lit, nearest))[F.col("_cell")]
    rows = cells.transform(scored).select("station", "year", cell.alias("_cell"), vector_to_array("_x").alias("_own"))
    parts = F.array(*[F.lit(math.ceil(sizes.get(c, 1) / BLOCK)) for c in range(len(centres))])[F.col("_cell")]
    part = F.pmod(F.xxhash64("predicted"), parts)
    blocks = known.groupBy("_cell", part.alias("_part")).agg(F.collect_list(F.struct("predicted", "_known")).alias("_block"))

    def away(station):
        squares = F.zip_with("_own", station["_known"], lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
        return F.struct(distance.alias("distance"), station["predicted"].alias("predicted"))

    nearest_of_block = F.array_min(F.transform("_block", away)).alias("_near")
    # Dealt out before they are compared, the rows no longer carry their blocks when they are sorted.
    found = rows.join(blocks, "_cell").select("station", "year", nearest_of_block).repartition("station", "year")
    return found.groupBy("station", "year").agg(F.min("_near").alias("_best")).select("station", "year", "_best.predicted")


def station_climate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station of each 2019 station-year, predicted from its monthly climate."""
    return classify_station_years(station_year_climate(load(spark, data_dir, "weather_obs")))


def station_year_climate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 monthly mean features of every station and year."""
    return station_year_climate(load(spark, data_dir, "weather_obs"))
