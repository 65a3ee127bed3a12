"""Jobs that write files: order, header, separator, compression and replacement of earlier output."""

from __future__ import annotations

import glob
import gzip
import json

import pytest

from tablestats.plans import abtest, comments, logs, movies, pages, tracks, weather, words
from tablestats.sources.files import read_lines, write_jsonl
from tablestats.tables import load


def lines(folder: str) -> list[str]:
    """All lines of a folder's part files, in the order of the files' names."""
    found = []
    for name in sorted(glob.glob(f"{folder}/part-*")):
        with (gzip.open if name.endswith(".gz") else open)(name, "rt", encoding="utf-8") as file:
            found += file.read().splitlines()
    return found


@pytest.fixture()
def out(spark, scratch_dir) -> str:
    """An output path that already holds files of an earlier run."""
    for name in ("out", "out-subreddit", "out-score", "out/totals", "out/counts"):
        spark.range(3, numPartitions=3).selectExpr("cast(id as string) as value").write.mode("overwrite").text(f"{scratch_dir}/{name}")
    return f"{scratch_dir}/out"


def test_weather_etl(spark, sf0001, out):
    weather.write_weather_etl(load(spark, sf0001, "weather_obs"), out)
    assert glob.glob(f"{out}/*.json.gz")
    expected = [(r.station, str(r.date), r.tmax) for r in weather.weather_etl(spark, sf0001).collect()]
    assert sorted((r["station"], r["date"], r["tmax"]) for r in map(json.loads, lines(out))) == sorted(expected)


def test_community_averages(spark, sf0001, out):
    rows = load(spark, sf0001, "comments")
    comments.write_community_averages(rows, out)
    by_name, by_score = ([(n, float(x)) for n, x in (line.rsplit(",", 1) for line in lines(f"{out}-{o}"))] for o in ("subreddit", "score"))
    assert by_name == sorted(map(tuple, comments.average_scores(rows).collect()))
    assert by_score == sorted(by_name, key=lambda r: (r[1], r[0]))


def test_best_authors(spark, sf0001, out):
    comments.write_best_authors(load(spark, sf0001, "comments"), out)
    got = [(r["subreddit"], r["author"], r["rel_score"]) for r in map(json.loads, lines(out))]
    assert sorted(got) == sorted(map(tuple, comments.best_authors(spark, sf0001).select("subreddit", "author", "rel_score").collect()))


def test_hourly_top_pages(spark, scratch_dir, out):
    # Made-up page counts; quotes are part of a title.
    for hour, some in (("01", ['en A"b 9 1', "en Main_Page 99 1", "de A 50 2"]), ("00", ["en Z 4 1", "en B 4 1", "en C 3 1"])):
        with open(f"{scratch_dir}/pagecounts-20160801-{hour}0000", "w", encoding="utf-8") as file:
            file.write("\n".join(some))
    pages.write_hourly_top_pages(spark, f"{scratch_dir}/pagecounts-*", out)
    assert [line.replace('"', "") for line in lines(out)] == ["20160801-00,B,4", "20160801-00,Z,4", "20160801-01,Ab,9"]


def test_word_count_of_text_files(spark, scratch_dir, out):
    with open(f"{scratch_dir}/some.txt", "w", encoding="utf-8") as file:
        file.write("b A a, c!\nB a\n\nÉ")
    words.write_word_count(read_lines(spark, f"{scratch_dir}/some.txt"), "value", out)
    assert lines(out) == ["a,3", "b,2", "c,1", "é,1"]


def test_log_correlation_of_text_files(spark, sf0001, scratch_dir):
    log = load(spark, sf0001, "access_log")
    log.select("value").write.text(f"{scratch_dir}/log")
    again = logs.correlate_hosts(logs.host_stats(logs.parse_lines(read_lines(spark, f"{scratch_dir}/log")))).first()
    assert again == logs.log_correlation(spark, sf0001).first()


def test_bucket_summary(spark, sf0001, out):
    users = load(spark, sf0001, "ab_users")
    abtest.write_uid_bucket_summary(users, out)
    assert len(glob.glob(f"{out}/part-*")) == 1
    assert lines(out) == [",".join(map(str, r)) for r in abtest.bucket_summary(users).collect()]


def test_average_ratings(spark, sf0001, out):
    ratings, titles = load(spark, sf0001, "movie_ratings"), load(spark, sf0001, "movie_titles")
    movies.write_average_ratings(ratings, titles, out)
    expected = [f"{r.title}\t{r.rating}" for r in movies.average_ratings(spark, sf0001).collect()]
    got = [line.replace('"', "") for line in lines(out)]
    assert got[0] == "title\trating" and [r for r in got if r != got[0]] == [r.replace('"', "") for r in expected]


def test_precipitation_report(spark, sf0001, out):
    obs = load(spark, sf0001, "weather_obs")
    weather.write_precipitation_report(obs, out)
    totals, counts = ([line.split(",") for line in lines(f"{out}/{name}")] for name in ("totals", "counts"))
    assert totals[0] == counts[0] and totals[0][0] == "station" and totals[0][1:] == sorted(totals[0][1:])
    months = weather.precip_monthly_totals(spark, sf0001).collect()
    cells = lambda rows: {(r[0], m): float(x) for r in rows if r[0] != "station" for m, x in zip(rows[0][1:], r[1:]) if x not in ("", '""')}
    assert {k: v for k, v in cells(totals).items() if cells(counts)[k]} == {(r.station, str(r.month)[:7]): r.total for r in months if r.observations}


def test_gpx_keeps_large_track_numbers_apart(spark, out):
    first = 2**53
    points = [(first + t, s, 50.0 + t, float(s)) for t in (1, 0, 2) for s in (1, 0)]
    tracks.write_gpx(spark.createDataFrame(points, "track_id long, seq int, lat double, lon double"), out)
    body = [f'<trkpt lat="{50 + t}.00000000" lon="{s}.00000000"></trkpt>' for t in range(3) for s in range(2)]
    each = [line for t in range(3) for line in ("<trk><trkseg>", *body[2 * t : 2 * t + 2], "</trkseg></trk>")]
    assert lines(out)[2:] == [*each, "</gpx>"]


def test_json_lines(spark, out):
    write_jsonl(spark.createDataFrame([(1, None), (2, "é\n")], "a int, b string").coalesce(1), out)
    assert list(map(json.loads, lines(out))) == [{"a": 1}, {"a": 2, "b": "é\n"}]


def test_ratings_keep_large_times(spark):
    # Made-up comments, one with a time far beyond any date.
    rows = [("a", "9999999999999999", "13/10"), ("b", "x", "7/10"), ("c", "1300000000", "21/10")]
    got = comments.mined_ratings(spark.createDataFrame(rows, "id string, created_utc string, body string"))
    assert sorted(map(tuple, got.collect())) == [("a", 9999999999999999, 13.0), ("b", None, 7.0)]
