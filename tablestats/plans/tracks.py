"""GPS tracks: length along the points, Kalman smoothing of positions, and
GPX export of the smoothed tracks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import haversine
from ..operators.ranking import positions_within
from ..operators.statespace import StateModel, kalman_smooth
from ..tables import load

# Random-walk model of a walker's position in degrees: observation and process
# noise deviations for latitude and longitude.
GPS_MODEL = StateModel.of(
    [[1.0, 0.0], [0.0, 1.0]], observation_sd=[0.000004, 0.000001626], process_sd=[0.000002, 0.000000813]
)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "track_points").select("track_id", "seq", "lat", "lon").distinct()


def path_lengths(points: DataFrame, key: str = "track_id", order: str = "seq") -> DataFrame:
    """(key, n_points, length_m): metres along consecutive points in ``order``.

    Consecutive points are paired by an equi-join on (key, position + 1),
    positions coming from a range-partitioned rank, so a long track is spread
    over many tasks.
    """
    pos = positions_within(points, [key], [F.col(order)], "_pos")
    nxt = pos.select(F.col(key).alias("_k"), (F.col("_pos") - 1).alias("_p"), F.col("lat").alias("_lat2"), F.col("lon").alias("_lon2"))
    legs = pos.join(nxt, (pos[key] == nxt["_k"]) & (pos["_pos"] == nxt["_p"]), "left")
    step = haversine("lat", "lon", "_lat2", "_lon2")
    return legs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum(step), F.lit(0.0)).alias("length_m")
    )


def track_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length in metres of each track along its points in seq order."""
    return path_lengths(_points(spark, data_dir))


TRACK_LENGTH_SQL = """
WITH p AS (SELECT DISTINCT track_id, seq, lat, lon FROM track_points),
l AS (SELECT track_id, lat, lon, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM p
      WINDOW w AS (PARTITION BY track_id ORDER BY seq))
SELECT track_id, count(*) AS n_points,
       coalesce(sum(CASE WHEN lat2 IS NOT NULL THEN 2 * 6371000 * asin(sqrt(least(1.0,
           pow(sin(radians(lat2 - lat) / 2), 2) + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))) END), 0.0) AS length_m
FROM l GROUP BY track_id
"""


def smooth_tracks(points: DataFrame, chunk: int = 100_000) -> DataFrame:
    """(track_id, seq, lat, lon) with positions replaced by their RTS-smoothed values."""
    out = kalman_smooth(points, ["track_id"], [F.col("seq")], ["lat", "lon"], GPS_MODEL, ["_slat", "_slon"], chunk)
    return out.select("track_id", "seq", F.col("_slat").alias("lat"), F.col("_slon").alias("lon"))


def track_kalman_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kalman-smoothed positions of every track point."""
    return smooth_tracks(_points(spark, data_dir))


def length_before_after(points: DataFrame, chunk: int = 100_000) -> DataFrame:
    raw = path_lengths(points).select("track_id", F.col("length_m").alias("raw_length_m"))
    smooth = path_lengths(smooth_tracks(points, chunk)).select("track_id", F.col("length_m").alias("smoothed_length_m"))
    return raw.join(smooth, "track_id")


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's length before and after Kalman smoothing."""
    return length_before_after(_points(spark, data_dir))


def gpx_lines(points: DataFrame) -> DataFrame:
    """The lines of one GPX document, one ``trk`` per track, points in seq order.

    Every line is a row with a sort key (place in the document, track, part, seq): the
    document header, then per track its opening tags, points and closing tags,
    then the footer. Sorting range-partitions the rows, so the ordered part
    files concatenate into the document and no task holds a whole track.
    """
    point = F.format_string('<trkpt lat="%.8f" lon="%.8f"></trkpt>', F.col("lat"), F.col("lon"))

    def lines(rows: DataFrame, part: int, seq: Column, value: Column) -> DataFrame:
        return rows.select(F.lit(1).alias("_place"), F.col("track_id").alias("_t"), F.lit(part).alias("_part"), seq.cast("long").alias("_s"), value.alias("value"))

    tracks = points.select("track_id").distinct()
    edges = points.sparkSession.createDataFrame(
        [
            (0, 0, 0, 0, '<?xml version="1.0" encoding="UTF-8"?>'),
            (0, 0, 1, 0, '<gpx version="1.1" creator="tablestats" xmlns="http://www.topografix.com/GPX/1/1">'),
            (2, 0, 0, 0, "</gpx>"),
        ],
        "_place int, _t long, _part int, _s long, value string",
    )
    opens, closes = (lines(tracks, part, F.lit(0), F.lit(tag)) for part, tag in ((0, "<trk><trkseg>"), (2, "</trkseg></trk>")))
    return lines(points, 1, F.col("seq"), point).unionByName(opens).unionByName(closes).unionByName(edges)


def write_gpx(points: DataFrame, out: str) -> None:
    """Write the tracks as GPX text under ``out`` (part files in name order form the document)."""
    gpx_lines(points).orderBy("_place", "_t", "_part", "_s").select("value").write.mode("overwrite").text(out)


def write_clean_tracks(spark: SparkSession, data_dir: str, out: str, chunk: int = 100_000) -> DataFrame:
    """Write the smoothed tracks as GPX under ``out``; return lengths before and after."""
    points = _points(spark, data_dir)
    write_gpx(smooth_tracks(points, chunk), out)
    return length_before_after(points, chunk)
