from __future__ import annotations

import numpy as np
import pytest

from tablestats.operators.network import link_rank
from tablestats.plans import comments
from tests.helpers import sql_frame


def plain_rank(links: dict[tuple, int]) -> dict:
    """Ranks from the linear system that defines them."""
    nodes = sorted({n for link in links for n in link})
    at, n = {x: i for i, x in enumerate(nodes)}, len(nodes)
    passed = np.zeros((n, n))
    for (a, b), weight in links.items():
        passed[at[b], at[a]] = weight
    sent = passed.sum(axis=0)
    passed[:, sent > 0] /= sent[sent > 0]
    passed[:, sent == 0] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_rank_solves_its_equations(spark):
    links = {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1, ("c", "d"): 9, ("e", "c"): 2, ("f", "g"): 1, ("g", "f"): 1}
    df = spark.createDataFrame([(*k, v) for k, v in links.items()], "source string, target string, weight long")
    got = {r.node: r["rank"] for r in link_rank(df).collect()}
    assert got == pytest.approx(plain_rank(links), rel=1e-3)
    assert link_rank(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_authors_of_replies(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = sql_frame(data_dir, """
        WITH c AS (SELECT DISTINCT id, author, parent_id FROM comments WHERE author <> '[deleted]')
        SELECT a.author AS source, b.author AS target, count(*) AS n FROM c a JOIN c b ON a.parent_id = 't1_' || b.id
        WHERE a.author <> b.author GROUP BY ALL""")
    links = {(r.source, r.target): int(r.n) for r in rows.itertuples()}
    got = {r.author: r for r in comments.author_reply_rank(spark, data_dir).collect()}
    assert {a: r.reply_rank for a, r in got.items()} == pytest.approx(plain_rank(links), rel=1e-3) if links else not got
    for end, column in ((0, "replies_sent"), (1, "replies_received")):
        assert all(r[column] == sum(n for k, n in links.items() if k[end] == a) for a, r in got.items())
