from __future__ import annotations

import pytest

from tablestats.plans import weather
from tests.helpers import assert_same_rows, sql_frame

CASES = [
    (weather.precip_monthly_totals, weather.PRECIP_MONTHLY_TOTALS_SQL),
    (weather.driest_station, weather.DRIEST_STATION_SQL),
    (weather.precip_pooled_mean_by_month, weather.PRECIP_POOLED_MEAN_BY_MONTH_SQL),
    (weather.precip_pooled_mean_by_station, weather.PRECIP_POOLED_MEAN_BY_STATION_SQL),
    (weather.precip_quarterly_totals, weather.PRECIP_QUARTERLY_TOTALS_SQL),
    (weather.precip_year_over_year_diff, weather.PRECIP_YEAR_OVER_YEAR_DIFF_SQL),
    (weather.station_avg_tmax, weather.STATION_AVG_TMAX_SQL),
    (weather.weather_etl, weather.WEATHER_ETL_SQL),
    (weather.weather_obs_dedup, weather.WEATHER_OBS_DEDUP_SQL),
    (weather.city_climate, weather.CITY_CLIMATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_weather_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql_frame(data_dir, sql))


def test_monthly_pivot_matches_long_totals(spark, sf001):
    from tablestats.operators.summaries import margin_totals

    wide = weather.precip_monthly_pivot(spark, sf001)
    long = sql_frame(sf001, weather.PRECIP_MONTHLY_TOTALS_SQL)
    got = wide.toPandas().set_index("station")
    assert list(got.columns) == sorted(long.month.unique())
    assert list(got.index) == sorted(got.index)
    exp = long.pivot_table(index="station", columns="month", values="total", aggfunc="sum").reindex(index=got.index, columns=got.columns)
    assert ((got.isna() & exp.isna()) | (got == exp)).all().all()
    rows = margin_totals(wide, "station", "rows").toPandas().set_index("station")
    assert (rows.total.round(6) == long.groupby("station").total.sum().reindex(rows.index).astype(float)).all()
    cols = margin_totals(wide, "station", "columns").toPandas().set_index("column")
    assert (cols.total == long.groupby("month").total.sum().reindex(cols.index)).all()


def _aggregates_before_shuffle(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    last = max(i for i, line in enumerate(plan) if "Exchange" in line)
    return [line for line in plan[last:] if "Aggregate" in line]


def test_different_rows_are_not_held_for_a_whole_input_split(spark, sf001):
    assert not _aggregates_before_shuffle(weather.weather_obs_dedup(spark, sf001))


def test_daily_table_deals_rows_out_by_station_and_day_first(spark, sf001):
    daily = weather.daily_weather_table(spark, sf001)
    assert not _aggregates_before_shuffle(daily)
    assert daily._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_warming_trend_holds_no_days_of_a_whole_input_split(spark):
    rows = [("S1", f"{y}0{m}15", "TMAX", 100 + 10 * (y - 2010), None) for y in range(2010, 2016) for m in (1, 2) for _ in range(2)]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value long, qflag string")
    assert not _aggregates_before_shuffle(weather.daily_table(obs))
    (trend,) = weather.seasonal_trend(weather.daily_table(obs)).collect()
    assert trend.months == 12 and abs(trend.slope - 10.0) < 1e-9


def test_warming_trend_deals_out_maxima_only(spark):
    rows = [("S1", f"201001{d:02}", e, v, None) for d in range(1, 20) for e in ("TMAX", "PRCP") for v in (d, d, 3)] + [("S2", "20100101", "PRCP", 1, None)]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value long, qflag string")
    maxima = weather.daily_maxima(obs)
    assert "PRCP" not in maxima._jdf.queryExecution().optimizedPlan().toString()
    whole = weather.daily_table(obs).where("tmax IS NOT NULL").select("station", "date", "tmax")
    assert_same_rows(maxima, whole.toPandas())
