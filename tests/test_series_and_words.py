from __future__ import annotations

import pytest

from tablestats.plans import logs, weather
from tablestats.sources.files import read_lines
from tests.helpers import assert_same_rows, sql_frame


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_warming_trend_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = weather.station_warming_trend(spark, data_dir)
    assert found.where("(z IS NULL) <> (p_value IS NULL) OR p_value NOT BETWEEN 0 AND 1").isEmpty()
    assert_same_rows(found.selectExpr("station", "months", "slope", "z", "cast(null as double) as p_value"), sql_frame(data_dir, weather.STATION_WARMING_TREND_SQL))


def test_log_lines_are_read_or_rejected(spark, odd, scratch_dir):
    lines = spark.read.parquet(f"{odd}/access_log.parquet").select("value")
    # Made-up lines at the edges of the format.
    more = ['h - - [31/Feb/1995:00:00:00 -0400] "GET / HTTP/1.0" 200 1', 'h - bo [01/Jul/1995:00:00:00 +0130] "GET /" 404 -', 'h - - [01/Jul/1995:00:00:00 -0400] "GET /" 200 99999999999999999999', ""]
    lines.union(spark.createDataFrame([(m,) for m in more], "value string")).write.text(f"{scratch_dir}/log")
    read = read_lines(spark, f"{scratch_dir}/log")
    logs.write_access_log_table(read, f"{scratch_dir}/out", f"{scratch_dir}/rejected")
    out, rejected = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("out", "rejected"))
    assert out.count() + rejected.count() == read.count()
    assert {r.line: r.reason for r in rejected.collect()}.items() >= {more[0]: "no valid time", more[2]: "too many bytes", "": "not a log line"}.items()
    (bo,) = out.where("user_name = 'bo'").selectExpr("cast(request_time as string) as t", "protocol", "status", "bytes").collect()
    assert tuple(bo) == ("1995-06-30 22:30:00", None, 404, None)
