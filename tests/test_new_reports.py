from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from tablestats.operators.stats import tukey_hsd, tukey_intervals
from tablestats.plans import colours, comments, logs, points, weather
from tests.helpers import assert_same_rows, sql_frame

WITH_SQL = {
    "daily weather": (weather.daily_weather_table, weather.DAILY_WEATHER_TABLE_SQL),
    "shared commenters": (comments.community_overlap, comments.COMMUNITY_OVERLAP_SQL),
    "visits": (logs.host_sessions, logs.HOST_SESSIONS_SQL),
    "point sets": (points.point_set_profiles, points.POINT_SET_PROFILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_equals_sql(spark, request, name, folder):
    job, sql = WITH_SQL[name]
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql_frame(data_dir, sql))


def test_pause_of_exactly_half_an_hour_continues_a_visit(spark):
    start = datetime.datetime(2000, 1, 1, tzinfo=datetime.timezone.utc)
    seconds = [0, 1800, 3601, 5401, 7202, 7202, 20_000]
    rows = [("h", start + datetime.timedelta(seconds=s), 1) for s in seconds]
    got = logs.sessions(spark.createDataFrame(rows, "hostname string, time timestamp, bytes long"))
    assert sorted(r.requests for r in got.collect()) == [1, 2, 2, 2]


def test_visits_read_their_requests_once(spark):
    computed = spark.sparkContext.accumulator(0)
    schema = "hostname string, time timestamp, bytes long"

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # One host makes most of the requests.
    rows = spark.range(4000).selectExpr(
        "concat('h', if(id % 5 = 4, 1 + id % 7, 0)) hostname",
        "timestamp_seconds(id * 900) time", "id bytes",
    )
    requests = rows.mapInArrow(counted, schema)
    got = logs.sessions(requests).collect()
    assert computed.value == 4000
    assert sorted(r.requests for r in got if r.hostname == "h0")[-1] == 3200  # one visit of many weeks
    assert sum(r.requests for r in got) == 4000 and sum(r.total_bytes for r in got) == sum(range(4000))


def test_requests_of_unknown_hosts_are_not_joined_to_visits(spark):
    start = datetime.datetime(2000, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(h, start + datetime.timedelta(minutes=m), 1) for h in (None, "h") for m in (0, 5, 20, 40)] + [("h", None, 1)]
    got = logs.sessions(spark.createDataFrame(rows, "hostname string, time timestamp, bytes long")).collect()
    assert sorted((r.hostname or "", r.requests) for r in got) == [("", 1), ("", 1), ("", 2), ("h", 1), ("h", 4)]


def test_rejected_rows_are_kept_with_their_reason(spark, odd, scratch_dir):
    obs = spark.read.parquet(odd + "/weather_obs.parquet")
    weather.write_daily_table(obs, scratch_dir + "/daily", scratch_dir + "/rejected")
    rejected = spark.read.parquet(scratch_dir + "/rejected")
    sound = weather.rejection(obs).where("reason is null").drop("reason")
    assert rejected.where("reason is null").isEmpty()
    assert sorted(map(str, rejected.drop("reason").unionAll(sound).collect())) == sorted(map(str, obs.collect()))


def test_comparison_intervals_of_few_groups(spark):
    one = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    assert [(r.mean, r.lower) for r in tukey_intervals(one, "v", "g").collect()] == [(1.5, None)]
    two = one.unionAll(spark.createDataFrame([("b", 4.0), ("b", 6.0), ("b", 8.0)], one.schema))
    width = sum(r.upper - r["mean"] for r in tukey_intervals(two, "v", "g").collect())
    pair = tukey_hsd(two, "v", "g").first()
    assert width == pytest.approx(pair.upper - pair.meandiff)
    single = spark.createDataFrame([("a", 1.0), ("b", 2.0)], one.schema)
    assert all(r.lower is None for r in tukey_intervals(single, "v", "g").collect())
    assert tukey_hsd(single, "v", "g").first().reject is None


def test_grid_holds_the_chosen_models(spark, sf0001):
    grid = {(r.model, r.features, r.setting): r for r in colours.colour_model_grid(spark, sf0001).collect()}
    assert len(grid) == 32 and len({r.test_rows for r in grid.values()}) == 1
    chosen = {r.model: r.accuracy for r in colours.colour_models(spark, sf0001).collect()}
    assert grid["knn", "rgb", 8.0].accuracy == pytest.approx(chosen["knn_rgb"])
    assert grid["knn", "lab", 10.0].accuracy == pytest.approx(chosen["knn_lab"])
    assert grid["svm", "rgb", 1000.0].accuracy == pytest.approx(chosen["svm_rgb"])
