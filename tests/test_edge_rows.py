from __future__ import annotations

import pytest

from tablestats.functions.calendar import epoch_seconds, utc_date
from tablestats.functions.text import words
from tablestats.plans.tracks import path_lengths
from tablestats.sources.files import read_csv, write_csv


def test_lengths_of_one_and_two_points(spark):
    rows = [(1, 0, 0.0, 0.0), (1, 1, 0.0, 1.0), (2, 0, 5.0, 5.0)]
    points = spark.createDataFrame(rows, "track_id long, seq int, lat double, lon double")
    got = {r.track_id: r.length_m for r in path_lengths(points).collect()}
    assert got[1] == pytest.approx(111_194.93, abs=0.01) and got[2] == 0


def test_quotes_and_spaces_survive_csv(spark, scratch_dir):
    df = spark.createDataFrame([(' a ',), ('"x, y',), ('say "z"',)], "t string")
    write_csv(df, scratch_dir + "/out", header=True)
    assert sorted(r.t for r in read_csv(spark, scratch_dir + "/out", "t string").collect()) == [' a ', '"x, y', 'say "z"']


def test_dates_out_of_range_and_final_letters(spark):
    df = spark.createDataFrame([("9999999999999999", "\u039f\u0394\u039f\u03a3.\u0391\u0392"), ("86400", "A")], "s string, t string")
    got = df.select(utc_date(epoch_seconds("s")).alias("day"), words("t").alias("w")).collect()
    assert got[0].day is None and str(got[1].day) == "1970-01-02"
    assert "\u03bf\u03b4\u03bf\u03c2" in got[0].w
