"""Joins Spark has no single operator for: nearest place on the sphere and
relative-to-group-mean.

``nearest_join`` is exact without pairing every left row with every right row.
Points become 3-D unit vectors, among which a space tree finds the nearest. Left
rows are reduced to distinct coordinates first, since the answer depends on
nothing else, and right rows to the smallest id per coordinate, since only it
can win a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine, unit_vector
from .ranking import materialize
from .spacetree import nearest_points


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    left_lat: str,
    left_lon: str,
    right_id: str,
    right_lat: str,
    right_lon: str,
    radius: float,
    distance_col: str = "distance",
) -> DataFrame:
    """Attach to every left row the nearest right row by great-circle distance.

    No radius limit; a distance tie goes to the smallest ``right_id``. Left
    rows with a null coordinate get nulls. The right columns other than its
    coordinates are carried along; ``distance_col`` is in the unit of ``radius``.
    """
    carried = [right_id] + [c for c in right.columns if c not in (right_id, right_lat, right_lon)]
    places = (
        right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull())
        .groupBy(F.col(right_lat).alias("_rlat"), F.col(right_lon).alias("_rlon"))
        .agg(F.min(F.struct(*carried)).alias("_r"))
        .withColumn("_at", F.array(*unit_vector("_rlat", "_rlon")))
    )
    wanted = (
        left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull())
        .select(F.col(left_lat).alias("_llat"), F.col(left_lon).alias("_llon"))
        .distinct()
    )
    wanted = materialize(wanted.withColumn("_at", F.array(*unit_vector("_llat", "_llon"))))
    near = nearest_points(wanted.select("_at").distinct(), places).drop("_at", "_away")
    # Places as near as rounding can tell are compared by the distance that is returned.
    pairs = wanted.join(near, wanted["_at"] == near["_query"])
    away = haversine("_llat", "_llon", "_rlat", "_rlon", radius)
    best = pairs.groupBy("_llat", "_llon").agg(F.min(F.struct(away.alias("_d"), F.col("_r"))).alias("_b"))
    answers = best.select("_llat", "_llon", *[F.col("_b._r").getField(c).alias(c) for c in carried], F.col("_b._d").alias(distance_col))
    cond = (F.col(left_lat) == F.col("_llat")) & (F.col(left_lon) == F.col("_llon"))
    return left.join(answers, cond, "left").drop("_llat", "_llon")


def relative_to_mean(df: DataFrame, key: str, value: str, out_col: str = "rel_value") -> DataFrame:
    """``value`` divided by the mean of its ``key`` group, for groups whose mean is above 0.

    The means hold one row per group; adaptive execution broadcasts them when
    their measured size allows and otherwise splits a hot key's partition.
    """
    means = df.groupBy(key).agg(F.avg(value).alias("_mean")).where(F.col("_mean") > 0)
    return df.join(means, key).withColumn(out_col, F.col(value) / F.col("_mean")).drop("_mean")
