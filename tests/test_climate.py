from __future__ import annotations

import numpy as np

from tablestats.plans import climate
from tablestats.tables import load
from tests.helpers import sql_frame


def test_features_match_sql(spark, sf001):
    got = climate.station_year_climate(load(spark, sf001, "weather_obs")).toPandas().set_index(["station", "year"]).sort_index()
    exp = sql_frame(sf001, """
        SELECT station, year(strptime(date, '%Y%m%d')) AS year,
               lower(observation) || '-' || lpad(CAST(month(strptime(date, '%Y%m%d')) AS VARCHAR), 2, '0') AS f, avg(value) AS v
        FROM weather_obs WHERE observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') AND value <> -9999
        GROUP BY ALL""").pivot_table(index=["station", "year"], columns="f", values="v")
    assert list(got.columns) == climate.FEATURES
    exp = exp.reindex(columns=climate.FEATURES).reindex(got.index)
    assert np.allclose(got.to_numpy(dtype=float), exp.to_numpy(dtype=float), equal_nan=True)


def test_accuracy_floor(spark, sf001):
    out = climate.station_climate_classifier(spark, sf001).toPandas()
    train = sql_frame(sf001, """SELECT DISTINCT station, year(strptime(date, '%Y%m%d')) AS y FROM weather_obs
        WHERE observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') AND value <> -9999""")
    train = train[(train.y >= 2010) & (train.y <= 2018)]
    assert set(out.predicted) <= set(train.station)
    seen = out[out.station.isin(set(train.station))]
    top_share = train.station.value_counts(normalize=True).iloc[0]
    assert len(seen) > 0 and (seen.predicted == seen.station).mean() >= 2 * top_share


def test_feature_table_keeps_every_station_year(spark, odd):
    got = climate.station_year_climate_table(spark, odd).toPandas()
    exp = sql_frame(odd, """SELECT DISTINCT station, year(strptime(date, '%Y%m%d')) AS year FROM weather_obs
        WHERE observation IN ('TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD') AND value <> -9999
          AND try_strptime(date, '%Y%m%d') IS NOT NULL""")
    assert len(got) == len(exp) == len(got[["station", "year"]].drop_duplicates())


def test_nearest_climate_on_few_stations(spark):
    schema = "station string, year int, " + ", ".join(f"`{c}` double" for c in climate.FEATURES)
    rows = [(s, y, *[level + 0.1 * (y % 3)] * 59, None) for s, level in (("cold", -9.0), ("mild", 8.0), ("hot", 30.0)) for y in (2017, 2018, 2019)]
    got = climate.classify_station_years(spark.createDataFrame(rows, schema)).collect()
    assert {(r.station, r.year, r.predicted) for r in got} == {(s, 2019, s) for s in ("cold", "mild", "hot")}
    untrained = climate.classify_station_years(spark.createDataFrame([r for r in rows if r[1] == 2019], schema)).collect()
    assert len(untrained) == 3 and all(r.predicted is None for r in untrained)


def test_nearest_climate_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(climate, "BLOCK", 3)
    schema = "station string, year int, " + ", ".join(f"`{c}` double" for c in climate.FEATURES)
    rows = [(f"s{i:02d}", y, *[float(i)] * 60) for i in range(30) for y in (2018, 2019)]
    got = climate.classify_station_years(spark.createDataFrame(rows, schema))
    # Whole climates must not be carried into the sort that finds the nearest station.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "zip_with" in line]
    assert {(r.station, r.predicted) for r in got.collect()} == {(f"s{i:02d}", f"s{i:02d}") for i in range(30)}
