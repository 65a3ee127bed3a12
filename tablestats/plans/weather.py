"""Daily weather observations: extraction, precipitation summaries,
temperature comparisons and the nearest station of each city.

``weather_obs`` is skewed (one station holds about a tenth of the rows), so
every summary here is a partial/final hash aggregate: the hot station is
reduced map-side and no task receives its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import compact_date, year_month
from ..functions.distributions import normal_pvalue
from ..functions.numeric import safe_ratio
from ..operators import stats, summaries
from ..operators.joins import nearest_join
from ..operators.ranking import materialize
from ..sources.files import write_csv, write_jsonl
from ..tables import load

MISSING = -9999

OBS_COLUMNS = ["station", "date", "observation", "value", "mflag", "qflag", "sflag", "obstime"]


def valid_precip(obs: DataFrame) -> DataFrame:
    """PRCP rows without the missing marker, with their parsed day and month."""
    d = compact_date("date")
    return (
        obs.where((F.col("observation") == "PRCP") & (F.col("value") != MISSING))
        .select("station", "value", d.alias("day"))
    )


def _monthly(obs: DataFrame) -> DataFrame:
    return valid_precip(obs).where(F.col("day").isNotNull()).withColumn("month", year_month("day"))


def precip_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and count of valid precipitation rows per (station, 'yyyy-MM')."""
    return (
        _monthly(load(spark, data_dir, "weather_obs"))
        .groupBy("station", "month")
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("observations"))
    )


PRECIP_MONTHLY_TOTALS_SQL = """
SELECT station, strftime(try_strptime(date, '%Y%m%d'), '%Y-%m') AS month,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS observations
FROM weather_obs
WHERE observation = 'PRCP' AND value <> -9999 AND try_strptime(date, '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""


def precip_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station x 'yyyy-MM' table of valid precipitation totals, both axes sorted;
    a month without observations is null."""
    return summaries.pivot_wide(_monthly(load(spark, data_dir, "weather_obs")), "station", "month", "value", "sum")


def write_precipitation_report(obs: DataFrame, out: str) -> None:
    """Write the wide monthly totals and counts as CSV with a header under ``out``
    ('totals' and 'counts'), ordered by station."""
    monthly = _monthly(obs)
    for name, how in (("totals", "sum"), ("counts", "count")):
        write_csv(summaries.pivot_wide(monthly, "station", "month", "value", how), f"{out.rstrip('/')}/{name}", header=True)


def driest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station with the lowest precipitation total; the smallest id wins a tie."""
    totals = (
        valid_precip(load(spark, data_dir, "weather_obs"))
        .groupBy("station")
        .agg(F.sum("value").alias("total"))
    )
    return summaries.arg_min(totals, "station", "total")


DRIEST_STATION_SQL = """
SELECT station, CAST(sum(value) AS BIGINT) AS total
FROM weather_obs WHERE observation = 'PRCP' AND value <> -9999
GROUP BY station ORDER BY total, station LIMIT 1
"""


def precip_pooled_mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ precipitation / Σ observations per month over all stations together."""
    pooled = summaries.pooled_mean(
        _monthly(load(spark, data_dir, "weather_obs")).withColumn("_one", F.lit(1)), ["month"], "value", "_one"
    )
    return pooled.select("month", "observations", F.col("mean").alias("mean_precip"))


PRECIP_POOLED_MEAN_BY_MONTH_SQL = """
SELECT strftime(try_strptime(date, '%Y%m%d'), '%Y-%m') AS month, count(*) AS observations,
       sum(value)::DOUBLE / count(*) AS mean_precip
FROM weather_obs
WHERE observation = 'PRCP' AND value <> -9999 AND try_strptime(date, '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""


def precip_pooled_mean_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, total and pooled mean precipitation per station."""
    return (
        valid_precip(load(spark, data_dir, "weather_obs"))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("value").alias("total"))
        .withColumn("mean_precip", F.col("total") / F.col("observations"))
    )


PRECIP_POOLED_MEAN_BY_STATION_SQL = """
SELECT station, count(*) AS observations, CAST(sum(value) AS BIGINT) AS total,
       sum(value)::DOUBLE / count(*) AS mean_precip
FROM weather_obs WHERE observation = 'PRCP' AND value <> -9999
GROUP BY station
"""


def precip_quarterly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation totals per station, year and calendar quarter."""
    p = valid_precip(load(spark, data_dir, "weather_obs")).where(F.col("day").isNotNull())
    return p.groupBy(
        "station", F.year("day").alias("year"), F.quarter("day").alias("quarter")
    ).agg(F.sum("value").alias("total"))


PRECIP_QUARTERLY_TOTALS_SQL = """
SELECT station, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(sum(value) AS BIGINT) AS total
FROM (SELECT *, try_strptime(date, '%Y%m%d') AS d FROM weather_obs
      WHERE observation = 'PRCP' AND value <> -9999)
WHERE d IS NOT NULL
GROUP BY ALL
"""


def precip_year_over_year_diff(
    spark: SparkSession, data_dir: str, first_year: int = 2018, second_year: int = 2019
) -> DataFrame:
    """Σ |total(second) - total(first)| over (station, month-of-year) cells in
    both years, and the number of cells present in only one year."""
    p = valid_precip(load(spark, data_dir, "weather_obs")).where(F.col("day").isNotNull())
    cells = p.groupBy("station", F.year("day").alias("year"), F.month("day").alias("m")).agg(
        F.sum("value").alias("total")
    )
    a = cells.where(F.col("year") == first_year).drop("year")
    b = cells.where(F.col("year") == second_year).drop("year")
    return summaries.table_diff(a, b, ["station", "m"], "total")


PRECIP_YEAR_OVER_YEAR_DIFF_SQL = """
WITH c AS (
  SELECT station, year(d) AS y, month(d) AS m, sum(value) AS total
  FROM (SELECT *, try_strptime(date, '%Y%m%d') AS d FROM weather_obs
        WHERE observation = 'PRCP' AND value <> -9999)
  WHERE d IS NOT NULL GROUP BY ALL),
a AS (SELECT * FROM c WHERE y = 2018), b AS (SELECT * FROM c WHERE y = 2019)
SELECT CAST(coalesce(sum(abs(b.total - a.total)) FILTER (WHERE a.total IS NOT NULL AND b.total IS NOT NULL), 0) AS BIGINT) AS abs_diff,
       count(*) FILTER (WHERE a.total IS NULL OR b.total IS NULL) AS unmatched
FROM a FULL JOIN b ON a.station = b.station AND a.m = b.m
"""


def valid_tmax(obs: DataFrame) -> DataFrame:
    """TMAX rows without the missing marker, in degrees Celsius."""
    return obs.where((F.col("observation") == "TMAX") & (F.col("value") != MISSING)).select(
        "station", (F.col("value") / 10.0).alias("tmax")
    )


def station_avg_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean daily maximum temperature (°C) per station."""
    return (
        valid_tmax(load(spark, data_dir, "weather_obs"))
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("tmax").alias("avg_tmax"))
    )


STATION_AVG_TMAX_SQL = """
SELECT station, count(*) AS n, avg(value / 10.0) AS avg_tmax
FROM weather_obs WHERE observation = 'TMAX' AND value <> -9999
GROUP BY station
"""


def canadian_tmax(obs: DataFrame) -> DataFrame:
    """Unflagged TMAX rows of stations whose id starts with 'CA', in °C.

    Nothing else is cleaned: the missing marker becomes -999.9, as delivered.
    Both prefix tests are case-sensitive and fail on null.
    """
    return obs.where(
        F.col("qflag").isNull() & F.col("station").startswith("CA") & F.col("observation").startswith("TMAX")
    ).select("station", "date", (F.col("value") / 10.0).alias("tmax"))


def weather_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """(station, date, tmax) of unflagged Canadian daily maxima."""
    return canadian_tmax(load(spark, data_dir, "weather_obs"))


WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND starts_with(observation, 'TMAX')
"""


def write_weather_etl(obs: DataFrame, out: str) -> None:
    """Write the extraction as gzip-compressed JSON lines, replacing ``out``."""
    write_jsonl(canadian_tmax(obs), out, compression="gzip")


def weather_obs_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct observation row once, all eight columns compared, nulls equal.

    Nearly all rows differ, so they are dealt out before they are compared: a
    table of the different rows of a whole input split would save no traffic.
    """
    return load(spark, data_dir, "weather_obs").select(*OBS_COLUMNS).repartition(*OBS_COLUMNS).distinct()


WEATHER_OBS_DEDUP_SQL = "SELECT DISTINCT * FROM weather_obs"


DAILY_ELEMENTS = {"TMAX": 10.0, "TMIN": 10.0, "PRCP": 10.0, "SNOW": 1.0, "SNWD": 1.0}  # value units in one °C or mm


def rejection(obs: DataFrame) -> DataFrame:
    """Add ``reason``: why an observation can't be used, null for a sound one."""
    # Text such as '2010115' is not a date, though a lenient parser takes it.
    dated = F.col("date").rlike(r"^[0-9]{8}\z") & compact_date("date").isNotNull()
    return obs.withColumn(
        "reason",
        F.when(~F.coalesce(dated, F.lit(False)), "no date")
        .when(F.col("qflag").isNotNull(), "failed quality check")
        .when(F.col("value") == MISSING, "missing value"),
    )


def daily_table(obs: DataFrame, elements: dict[str, float] = DAILY_ELEMENTS) -> DataFrame:
    """One row per station and day with temperatures, precipitation and snow, or those ``elements`` asked for.

    An element delivered with several different values on one day gets their
    mean, each different value taken once; repeated rows change nothing. Rows are
    dealt out by station and day first, so one shuffle serves both steps and no
    task holds the different rows of a whole input split.
    """
    sound = rejection(obs).where(F.col("reason").isNull() & F.col("observation").isin(*elements))
    values = sound.select("station", compact_date("date").alias("date"), "observation", "value")
    once = values.repartition("station", "date").distinct()
    columns = [
        F.avg(F.when(F.col("observation") == name, F.col("value") / unit)).alias(name.lower())
        for name, unit in elements.items()
    ]
    return once.groupBy("station", "date").agg(*columns)


def daily_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily table of all stations, from the raw observations."""
    return daily_table(load(spark, data_dir, "weather_obs"))


DAILY_WEATHER_TABLE_SQL = """
WITH o AS (
  SELECT DISTINCT station, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date, observation, value FROM weather_obs
  WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
    AND qflag IS NULL AND value IS DISTINCT FROM -9999 AND observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD'))
SELECT station, date,
       avg(value / 10) FILTER (observation = 'TMAX') AS tmax, avg(value / 10) FILTER (observation = 'TMIN') AS tmin,
       avg(value / 10) FILTER (observation = 'PRCP') AS prcp,
       avg(value) FILTER (observation = 'SNOW') AS snow, avg(value) FILTER (observation = 'SNWD') AS snwd
FROM o GROUP BY station, date
"""


def write_daily_table(obs: DataFrame, out: str, rejected: str) -> None:
    """Write the daily table to ``out`` and every rejected row, with its reason, to ``rejected``; both are replaced."""
    daily_table(obs).write.mode("overwrite").parquet(out)
    rejection(obs).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(rejected)


def country_tmax_tukey(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pairwise Tukey HSD of mean daily maximum temperature between countries
    (the first two letters of the station id)."""
    t = valid_tmax(load(spark, data_dir, "weather_obs")).withColumn("country", F.substring("station", 1, 2))
    return stats.tukey_hsd(t, "tmax", "country", alpha)


def city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density and nearest-station mean TMAX of complete cities of at most 10,000 km².

    Candidate stations need coordinates and at least one valid TMAX row; the
    nearest one is found by ``nearest_join`` on a sphere of diameter 12,742 km.
    """
    cities = load(spark, data_dir, "cities")
    cols = ["name", "population", "area", "latitude", "longitude"]
    kept = cities.na.drop("any", subset=cols).where(F.col("area") / 1e6 <= 10000)
    tmax = station_avg_tmax(spark, data_dir).select("station", "avg_tmax")
    stations = load(spark, data_dir, "stations").select("station", "latitude", "longitude").join(tmax, "station")
    near = nearest_join(kept, stations, "latitude", "longitude", "station", "latitude", "longitude", 6371.0, "distance_km")
    area_km2 = F.col("area") / 1e6
    return near.select(
        "name",
        "population",
        area_km2.alias("area_km2"),
        safe_ratio("population", area_km2).alias("density"),
        "station",
        "distance_km",
        "avg_tmax",
    )


CITY_CLIMATE_SQL = """
WITH c AS (
  SELECT * FROM cities WHERE name IS NOT NULL AND population IS NOT NULL AND area IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND area / 1e6 <= 10000),
t AS (SELECT station, avg(value / 10.0) AS avg_tmax FROM weather_obs
      WHERE observation = 'TMAX' AND value <> -9999 GROUP BY station),
s AS (SELECT s.station, s.latitude, s.longitude, t.avg_tmax FROM stations s JOIN t USING (station)
      WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL),
c2 AS (SELECT row_number() OVER () AS rid, * FROM c),
p AS (
  SELECT c2.*, s.station, s.avg_tmax,
         12742 * asin(sqrt(least(1.0, pow(sin(radians(s.latitude - c2.latitude) / 2), 2)
           + cos(radians(c2.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - c2.longitude) / 2), 2)))) AS distance_km
  FROM c2, s),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance_km, station) AS k FROM p)
SELECT name, population, area / 1e6 AS area_km2, population / (area / 1e6) AS density, station, distance_km, avg_tmax
FROM r WHERE k = 1
"""


def seasonal_trend(daily: DataFrame) -> DataFrame:
    """Seasonal Kendall trend of each station's monthly mean of ``tmax``, from a daily table.

    Values of one calendar month are compared between years only, so the seasons
    don't matter; a station has at most as many pairs as its years allow.
    ``slope`` is the median change in °C per decade, ``z`` and ``p_value`` test it with
    ties taken into account. Means closer than 1e-9 count as equal.
    """
    monthly = daily.where("tmax IS NOT NULL").groupBy("station", F.month("date").alias("month"), F.year("date").alias("year")).agg(F.avg("tmax").alias("v"))
    monthly = materialize(monthly)
    other = monthly.select("station", "month", F.col("year").alias("year2"), F.col("v").alias("v2"))
    rise = F.col("v2") - F.col("v")
    way = F.when(F.abs(rise) < 1e-9, 0).otherwise(F.signum(rise)).cast("long")
    pairs = monthly.join(other, ["station", "month"]).where("year <> year2").withColumn("way", way)
    later = pairs.where("year < year2").groupBy("station").agg(
        (10 * F.percentile(rise / (F.col("year2") - F.col("year")), F.lit(0.5))).alias("slope"), F.sum("way").alias("s")
    )
    # Each of t equal values has t - 1 others, so adding up (t - 1)(2t + 5) over values gives the groups' t(t - 1)(2t + 5).
    equal = pairs.where("way = 0").groupBy("station", "month", "year").agg(F.count(F.lit(1)).alias("others"))
    ties = equal.groupBy("station").agg(F.sum(F.col("others") * (2 * F.col("others") + 7)).alias("ties"))
    months = monthly.groupBy("station", "month").agg(F.count(F.lit(1)).alias("n"))
    sizes = months.groupBy("station").agg(F.sum("n").alias("months"), F.sum(F.expr("n * (n - 1) * (2 * n + 5)")).alias("all"))
    found = sizes.join(later, "station", "left").join(ties, "station", "left")
    variance = (F.col("all") - F.coalesce("ties", F.lit(0))) / 18
    z = F.when(variance > 0, (F.col("s") - F.signum("s")) / F.sqrt(variance))
    return found.select("station", "months", "slope", z.alias("z")).withColumn("p_value", normal_pvalue("z"))


def daily_maxima(obs: DataFrame) -> DataFrame:
    """The maximum temperatures of ``daily_table``; other elements are never dealt out."""
    return daily_table(obs, {"TMAX": DAILY_ELEMENTS["TMAX"]})


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend of the monthly maximum temperature at every station, with its significance."""
    return seasonal_trend(daily_maxima(load(spark, data_dir, "weather_obs")))


STATION_WARMING_TREND_SQL = f"""
WITH d AS ({DAILY_WEATHER_TABLE_SQL}),
m AS (SELECT station, month(date) AS month, year(date) AS year, avg(tmax) AS v FROM d WHERE tmax IS NOT NULL GROUP BY ALL),
p AS (SELECT a.station, (b.v - a.v) / (b.year - a.year) AS change,
             CASE WHEN abs(b.v - a.v) < 1e-9 THEN 0 ELSE sign(b.v - a.v) END AS way
      FROM m a JOIN m b ON a.station = b.station AND a.month = b.month AND a.year < b.year),
q AS (SELECT station, 10 * median(change) AS slope, sum(way) AS s FROM p GROUP BY station),
g AS (SELECT station, month, count(*) AS t FROM m GROUP BY station, month, round(v, 7)),
c AS (SELECT station, month, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS ties FROM g GROUP BY ALL),
v AS (SELECT station, sum(n) AS months, sum(n * (n - 1) * (2 * n + 5) - ties) / 18 AS var FROM c GROUP BY station)
SELECT station, CAST(months AS BIGINT) AS months, slope, CASE WHEN var > 0 THEN (s - sign(s)) / sqrt(var) END AS z,
       NULL::DOUBLE AS p_value
FROM v LEFT JOIN q USING (station)
"""
