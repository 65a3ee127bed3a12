from __future__ import annotations

import math

import numpy as np
import pytest

from tablestats.plans import comments
from tests.helpers import assert_same_rows, sql_frame

CASES = [
    (comments.community_averages, comments.COMMUNITY_AVERAGES_SQL),
    (comments.best_authors, comments.BEST_AUTHORS_SQL),
    (comments.daily_comment_counts, comments.DAILY_COMMENT_COUNTS_SQL),
    (comments.canada_weekly_means, comments.CANADA_WEEKLY_MEANS_SQL),
    (comments.comment_ratings, comments.COMMENT_RATINGS_SQL),
    (comments.community_score_profile, comments.COMMUNITY_SCORE_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_comments_match_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql_frame(data_dir, sql))


def test_rating_trend_statistics(spark, sf001):
    got = comments.rating_trend(spark, sf001).toPandas()
    exp = sql_frame(sf001, comments.RATING_TREND_SQL)
    for c in ["n", "slope", "intercept", "r", "stderr"]:
        assert math.isclose(got[c][0], exp[c][0], rel_tol=1e-6), c
    assert 0.0 <= got["p_value"][0] <= 1.0


def test_residual_histogram_counts_all_points(spark, sf001):
    hist = comments.rating_residual_histogram(spark, sf001).toPandas().sort_values("bin")
    pts = sql_frame(sf001, comments.RATING_TREND_SQL.replace("SELECT regr_count", "SELECT count(*) AS c, regr_count"))
    assert list(hist["bin"]) == list(range(50))
    assert hist["count"].sum() == pts["c"][0]
    assert np.allclose(hist["upper"].values[:-1], hist["lower"].values[1:])


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = comments.community_score_quantiles_approx(spark, sf001).toPandas()
    raw = sql_frame(sf001, "SELECT subreddit, score FROM comments")
    for _, row in got.iterrows():
        s = raw[raw.subreddit == row.subreddit].score.values
        n = len(s)
        assert row.n == n
        for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            assert v in s
            assert (s < v).sum() <= p * n + 0.01 * n
            assert (s <= v).sum() >= p * n - 0.01 * n
