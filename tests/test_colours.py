from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablestats.functions.colour import lab_from_rgb
from tablestats.operators import models
from tablestats.plans import colours
from tests.helpers import assert_same_rows, sql_frame


def test_lab_matches_sql(spark, sf001):
    exp = sql_frame(sf001, colours.COLOUR_LAB_FEATURES_SQL)
    exp.columns = ["R", "G", "B", "Label", "L", "a", "b"]
    assert_same_rows(colours.colour_lab_features(spark, sf001), exp)


def test_pure_red(spark):
    df = spark.createDataFrame([(255, 0, 0)], "R int, G int, B int")
    l, a, b = lab_from_rgb("R", "G", "B")
    r = df.select(l, a, b).collect()[0]
    assert r[0] == pytest.approx(53.24, abs=0.01) and r[1] == pytest.approx(80.09, abs=0.01) and r[2] == pytest.approx(67.20, abs=0.01)


def test_split_keeps_every_row_and_is_repeatable(spark, odd):
    raw = spark.read.parquet(f"{odd}/colour_samples.parquet").select(*colours.COLUMNS)
    a = models.split_train_test(raw, colours.COLUMNS, 0.25, 7).toPandas()
    b = models.split_train_test(raw.repartition(5).orderBy("G"), colours.COLUMNS, 0.25, 7).toPandas()
    src = raw.toPandas()
    key = colours.COLUMNS
    assert len(a) == len(src)
    ca = a.groupby(key + ["split"], dropna=False).size().sort_index()
    cb = b.groupby(key + ["split"], dropna=False).size().sort_index()
    assert ca.equals(cb)
    assert a.groupby(key, dropna=False).size().sort_index().equals(src.groupby(key, dropna=False).size().sort_index())


def test_split_share_with_a_hot_copy_group(spark):
    # A third of the rows are copies of one sample; the share must still hold.
    rows = [(1, 2, 3, "x")] * 3000 + [(i % 256, (i * 7) % 256, (i * 13) % 256, "y") for i in range(6000)]
    df = spark.createDataFrame(rows, "R int, G int, B int, Label string")
    s = models.split_train_test(df, colours.COLUMNS, 0.25, 1).toPandas()
    assert len(s) == 9000
    assert abs((s.split == "test").mean() - 0.25) < 0.02
    hot = s[s.Label == "x"]
    assert abs((hot.split == "test").mean() - 0.25) < 0.05


def _brute_knn(train, test, k):
    out = []
    for q in test:
        d = np.sqrt(((train[colours.RGB].values - q[:3]) ** 2).sum(1))
        order = np.argsort(d, kind="stable")
        votes = {}
        left = k
        for i in order:
            w = min(train.weight.values[i], left)
            votes[train.Label.values[i]] = votes.get(train.Label.values[i], 0) + w
            left -= w
            if left <= 0:
                break
        best = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        out.append(best)
    return out


def test_knn_matches_brute_force(spark, sf001):
    train, tst = colours._prepared(spark, sf001)
    pred = models.knn_classify(train, tst, colours.RGB, "Label", 8).toPandas()
    tr = train.toPandas()
    exp = _brute_knn(tr, pred[colours.RGB].values, 8)
    # Distance ties may be broken differently; allow a handful of disagreements.
    agree = (pred.predicted.values == np.array(exp)).mean()
    assert agree > 0.97


@pytest.mark.parametrize("query", [colours.colour_naive_bayes, colours.colour_knn_classify, colours.colour_linear_svm])
def test_classifier_quality(spark, sf001, query):
    out = query(spark, sf001).toPandas()
    labels = set(sql_frame(sf001, "SELECT DISTINCT Label FROM colour_samples").Label)
    assert list(out.columns) == ["R", "G", "B", "Label", "predicted"]
    assert set(out.predicted) <= labels
    assert (out.predicted == out.Label).mean() >= 0.6


def test_costs_fitted_together_predict_as_alone(spark):
    at = np.random.default_rng(3).random((600, 2))
    rows = [(i, float(x), float(y), "abc"[int(x + y > 0.7) + int(x + 0.1 * (i % 5) > 0.9)], 1.0) for i, (x, y) in enumerate(at)]
    samples = spark.createDataFrame(rows, "i long, x double, y double, name string, weight double").persist()
    costs = [0.01, 1.0, 100.0]
    each = models.linear_svm_each(samples, samples, ["x", "y"], "name", costs)
    columns = ["i", "predicted"]
    for c in costs:
        alone = models.linear_svm(samples, samples, ["x", "y"], "name", c)
        assert_same_rows(each.where(F.col("c") == c).select(*columns), alone.select(*columns).toPandas())


def test_separable_classes_and_a_missing_feature(spark):
    rows = [(float(x), float(y), "near" if x + y < 9 else "far", 1.0) for x in range(10) for y in range(10) if x + y != 9]
    train = spark.createDataFrame(rows, "x double, y double, name string, weight double")
    test = train.unionByName(spark.createDataFrame([(None, 1.0, "far", 1.0)], train.schema))
    found = models.linear_svm_each(train, test, ["x", "y"], "name", [1.0, 1000.0]).collect()
    assert len(found) == 2 * (len(rows) + 1) and all(r.predicted == r.name for r in found)
