from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablestats.plans import abtest, logs, pages, words
from tests.helpers import assert_same_rows, sql_frame
from tests.test_stats import _mwu

CASES = [
    (pages.hourly_top_pages, pages.HOURLY_TOP_PAGES_SQL),
    (pages.language_hourly_totals, pages.LANGUAGE_HOURLY_TOTALS_SQL),
    (pages.page_rank_curve, pages.PAGE_RANK_CURVE_SQL),
    (pages.compare_popularity, pages.COMPARE_POPULARITY_SQL),
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.host_request_stats, logs.HOST_REQUEST_STATS_SQL),
    (logs.log_correlation, logs.LOG_CORRELATION_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (abtest.ab_contingency, abtest.AB_CONTINGENCY_SQL),
    (abtest.uid_bucket_summary, abtest.UID_BUCKET_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql_frame(data_dir, sql))


def test_word_split_rules(spark):
    df = spark.createDataFrame([("Don't a_b.",), ("x—y z  ÉTÉ",), (None,)], "text string")
    got = sorted(tuple(r) for r in words.count_words(df, "text").collect())
    assert got == sorted([("don", 1), ("t", 1), ("a", 1), ("b", 1), ("x—y z", 1), ("été", 1)])


def test_log_line_rules(spark):
    lines = [
        '1.2.3.4 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 123',
        'h - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 -',
        'h - bob [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 5',
        'h - - [01/Jul/1995:00:00:01 -0400] "GET /a" 200 5',
        'h - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 5 extra',
        'big - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 99999999999999999999',
    ]
    df = spark.createDataFrame([(l,) for l in lines], "value string")
    assert [tuple(r) for r in logs.parse_lines(df).collect()] == [("1.2.3.4", 123)]


def test_global_rank_many_partitions(spark):
    rows = [(i % 7, f"t{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, t string").repartition(5)
    from pyspark.sql import functions as F

    from tablestats.operators.ranking import global_rank

    got = global_rank(df, [F.col("v").desc(), F.col("t")], partitions=6).toPandas()
    exp = pd.DataFrame(rows, columns=["v", "t"]).sort_values(["v", "t"], ascending=[False, True]).reset_index(drop=True)
    exp["rank"] = range(len(exp))
    merged = got.merge(exp, on=["v", "t"], suffixes=("", "_e"))
    assert len(merged) == 200 and (merged["rank"] == merged["rank_e"]).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ab_test_matches_numpy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.population: r for r in abtest.ab_test(spark, data_dir).collect()}
    u = sql_frame(data_dir, "SELECT * FROM ab_users")
    u["new"] = u.uid % 2 == 1
    for pop, d in (("all", u), ("instructors", u[u.is_instructor])):
        obs = np.array(
            [[((d.new) & (d.search_count > 0)).sum(), ((d.new) & (d.search_count <= 0)).sum()],
             [((~d.new) & (d.search_count > 0)).sum(), ((~d.new) & (d.search_count <= 0)).sum()]],
            dtype=float,
        )
        exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
        chi2 = (np.maximum(np.abs(obs - exp) - 0.5, 0) ** 2 / exp).sum()
        assert got[pop].chi2 == pytest.approx(chi2, rel=1e-9)
        assert got[pop].chi2_p == pytest.approx(math.erfc(math.sqrt(chi2 / 2)), rel=1e-9)
        u1, p = _mwu(d[d.new].search_count.values.astype(float), d[~d.new].search_count.values.astype(float))
        assert got[pop].u == pytest.approx(u1)
        assert got[pop].u_p == pytest.approx(p, rel=1e-9)
