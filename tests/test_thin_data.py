"""Reports keep their promised rows when a table has little or nothing in them."""

from __future__ import annotations

import pytest

from tablestats.operators.stats import linear_trend
from tablestats.operators.summaries import histogram
from tablestats.plans.abtest import ab_test
from tablestats.plans.comments import weekend_effect


def test_trend_without_points_is_one_row(spark):
    rows = linear_trend(spark.createDataFrame([], "x double, y double"), "x", "y").collect()
    assert len(rows) == 1 and rows[0].n == 0 and rows[0].slope is None and rows[0].p_value is None


def test_ab_test_without_instructors(spark, scratch_dir):
    users = [(i, False, 1, i % 3) for i in range(40)]
    users = spark.createDataFrame(users, "uid long, is_instructor boolean, login_count long, search_count long")
    users.write.parquet(scratch_dir + "/ab_users.parquet")
    got = {r.population: r for r in ab_test(spark, scratch_dir).collect()}
    assert set(got) == {"all", "instructors"}
    assert got["all"].u is not None and got["instructors"].chi2 is None and got["instructors"].u is None


def test_weekend_tests_without_weekends(spark, scratch_dir):
    monday = 1_325_462_400  # 2012-01-02
    rows = [(f"c{i}", "canada", str(monday + i % 4 * 86_400)) for i in range(30)]
    spark.createDataFrame(rows, "id string, subreddit string, created_utc string").write.parquet(scratch_dir + "/comments.parquet")
    got = weekend_effect(spark, scratch_dir).collect()
    assert len({r.test for r in got}) == len(got) == 12


def test_histogram_counts_follow_the_published_edges(spark):
    values = [i / 100 for i in range(101)]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", 50).collect()
    assert sum(b["count"] for b in bins) == len(values)
    for b in bins:
        inside = [v for v in values if b.lower <= v < b.upper or b.bin == 49 and v == b.upper]
        assert b["count"] == len(inside)
