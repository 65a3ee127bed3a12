from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablestats.operators.ranking import global_rank, positions_within, running_sum


def _spread(spark, rows, schema):
    # Many input partitions, so the range exchange samples its bounds from several splits.
    return spark.createDataFrame(rows, schema).repartition(11)


def test_global_rank_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(1)
    rows = [(int(a), int(i)) for i, a in enumerate(rng.integers(0, 50, 20000))]
    df = _spread(spark, rows, "v int, id int")
    got = global_rank(df, [F.col("v").desc(), F.col("id")], "r", partitions=9).toPandas()
    exp = pd.DataFrame(rows, columns=["v", "id"]).sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    got = got.sort_values("r").reset_index(drop=True)
    assert list(got.r) == list(range(len(rows)))
    assert (got[["v", "id"]].to_numpy() == exp[["v", "id"]].to_numpy()).all()


def test_running_sum_matches_cumsum(spark):
    rows = [(i, (i * 7) % 13) for i in range(15000)]
    df = _spread(spark, rows, "k int, v int")
    got = running_sum(df, [F.col("k")], "v", "s", partitions=7).toPandas().sort_values("k")
    assert (got.s.to_numpy() == np.cumsum([v for _, v in rows])).all()


def test_positions_within_each_group(spark):
    # One hot group holding most rows, plus small ones.
    rows = [("hot", i) for i in range(12000)] + [(f"g{j}", i) for j in range(20) for i in range(j + 1)]
    df = _spread(spark, rows, "g string, t int")
    got = positions_within(df, ["g"], [F.col("t")], "pos", partitions=8).toPandas()
    assert (got.pos == got.t).all()


def test_running_sum_within_groups(spark):
    from tablestats.operators.ranking import running_sum_within

    # One group holds most rows; a null group key forms its own group.
    rows = [("hot", i, i % 5) for i in range(9000)] + [(None, i, 2) for i in range(50)] + [("b", i, 1) for i in range(30)]
    df = _spread(spark, rows, "g string, t int, v int")
    got = running_sum_within(df, ["g"], [F.col("t")], "v", "s").toPandas()
    exp = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["t"])
    exp["s"] = exp.groupby(exp.g.fillna("<null>")).v.cumsum()
    merged = got.fillna({"g": "<null>"}).merge(exp.fillna({"g": "<null>"}), on=["g", "t", "v"])
    assert len(merged) == len(rows) and (merged.s_x == merged.s_y).all()


def test_groups_are_summed_without_shuffling_all_rows_for_a_join(spark):
    from tablestats.operators.ranking import running_sum_within

    df = _spread(spark, [(f"g{i % 900}", i, i % 5) for i in range(9000)], "g string, t int, v int")
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = running_sum_within(df, ["g"], [F.col("t")], "v", "s")
        assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)


def test_running_sum_of_negative_values(spark):
    rows = [(i, 3 - i % 9) for i in range(9000)]
    got = running_sum(_spread(spark, rows, "k int, v int"), [F.col("k")], "v", "s", partitions=7).toPandas().sort_values("k")
    assert (got.s.to_numpy() == np.cumsum([v for _, v in rows])).all()
