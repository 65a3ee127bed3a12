"""Colour names from RGB samples: CIELAB features, a repeatable split and
three classifiers (Gaussian naive Bayes, k nearest neighbours, linear SVM)
compared on one held-out split."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.colour import lab_from_rgb
from ..operators import models
from ..tables import load

COLUMNS = ["R", "G", "B", "Label"]
# Feature column names; distinct from R, G, B even when names are case-insensitive.
RGB = ["red01", "green01", "blue01"]
LAB = ["lab_l", "lab_a", "lab_b"]
SEED = 42


def with_lab(df: DataFrame) -> DataFrame:
    """Add L, a, b (CIELAB, D65) computed from the 0-255 channels R, G, B."""
    l, a, b = lab_from_rgb("R", "G", "B")
    return df.select(*df.columns, l.alias("L"), a.alias("a"), b.alias("b"))


def colour_lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """CIELAB coordinates of every colour sample, input columns kept."""
    return with_lab(load(spark, data_dir, "colour_samples").select(*COLUMNS))


COLOUR_LAB_FEATURES_SQL = """
WITH c AS (SELECT *, R / 255.0 AS c_r, G / 255.0 AS c_g, B / 255.0 AS c_b FROM colour_samples),
l AS (SELECT *, CASE WHEN c_r > 0.04045 THEN pow((c_r + 0.055) / 1.055, 2.4) ELSE c_r / 12.92 END AS lin_r,
                CASE WHEN c_g > 0.04045 THEN pow((c_g + 0.055) / 1.055, 2.4) ELSE c_g / 12.92 END AS lin_g,
                CASE WHEN c_b > 0.04045 THEN pow((c_b + 0.055) / 1.055, 2.4) ELSE c_b / 12.92 END AS lin_b FROM c),
x AS (SELECT *, (0.412453 * lin_r + 0.357580 * lin_g + 0.180423 * lin_b) / 0.95047 AS t_x,
                (0.212671 * lin_r + 0.715160 * lin_g + 0.072169 * lin_b) / 1.0 AS t_y,
                (0.019334 * lin_r + 0.119193 * lin_g + 0.950227 * lin_b) / 1.08883 AS t_z FROM l),
f AS (SELECT *, CASE WHEN t_x > 0.008856 THEN cbrt(t_x) ELSE 7.787 * t_x + 16.0 / 116 END AS f_x,
                CASE WHEN t_y > 0.008856 THEN cbrt(t_y) ELSE 7.787 * t_y + 16.0 / 116 END AS f_y,
                CASE WHEN t_z > 0.008856 THEN cbrt(t_z) ELSE 7.787 * t_z + 16.0 / 116 END AS f_z FROM x)
SELECT R, G, B, Label, 116 * f_y - 16 AS L, 500 * (f_x - f_y) AS a, 200 * (f_y - f_z) AS lab_b FROM f
"""


def colour_train_test_split(spark: SparkSession, data_dir: str, test: float = 0.25, seed: int = SEED) -> DataFrame:
    """Every colour sample once with a repeatable 'train' or 'test' split."""
    return models.split_train_test(load(spark, data_dir, "colour_samples").select(*COLUMNS), COLUMNS, test, seed)


def _prepared(spark: SparkSession, data_dir: str, test: float = 0.25, seed: int = SEED):
    """Distinct samples with RGB and LAB features and their train/test copy counts."""
    counts = models.split_counts(load(spark, data_dir, "colour_samples").select(*COLUMNS), COLUMNS, test, seed)
    l, a, b = lab_from_rgb("R", "G", "B")
    feats = counts.select(
        "*",
        *[(F.col(c) / 255.0).alias(n) for c, n in zip(("R", "G", "B"), RGB)],
        *[e.alias(n) for e, n in zip((l, a, b), LAB)],
    ).where(F.col("Label").isNotNull())
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(F.col("n_train") > 0).withColumn("weight", F.col("n_train").cast("double"))
    tst = feats.where(F.col("n_test") > 0).withColumn("weight", F.col("n_test").cast("double"))
    return train, tst


def _test_rows(pred: DataFrame) -> DataFrame:
    """Expand distinct test samples back to one row per test copy."""
    return models.expand_weighted(pred, "weight").select(*COLUMNS, "predicted")


def colour_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on LAB features; one row per test sample."""
    train, tst = _prepared(spark, data_dir)
    return _test_rows(models.naive_bayes(train, tst, LAB, "Label"))


def colour_knn_classify(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Vote of the k = 8 nearest training samples on RGB / 255; one row per test sample."""
    train, tst = _prepared(spark, data_dir)
    return _test_rows(models.knn_classify(train, tst, RGB, "Label", k))


def colour_linear_svm(spark: SparkSession, data_dir: str, c: float = 1000.0) -> DataFrame:
    """One-against-one linear SVM (C = 1000) on RGB / 255; one row per test sample."""
    train, tst = _prepared(spark, data_dir)
    return _test_rows(models.linear_svm(train, tst, RGB, "Label", c))


def colour_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of six classifiers on one shared split.

    Accuracy is computed on the distinct test samples weighted by their copy
    counts, which equals the accuracy over all test rows.
    """
    train, tst = _prepared(spark, data_dir)
    specs = [
        ("bayes_rgb", lambda: models.naive_bayes(train, tst, RGB, "Label")),
        ("bayes_lab", lambda: models.naive_bayes(train, tst, LAB, "Label")),
        ("knn_rgb", lambda: models.knn_classify(train, tst, RGB, "Label", 8)),
        ("knn_lab", lambda: models.knn_classify(train, tst, LAB, "Label", 10)),
        ("svm_rgb", lambda: models.linear_svm(train, tst, RGB, "Label", 1000.0)),
        ("svm_lab", lambda: models.linear_svm(train, tst, LAB, "Label", 10.0)),
    ]
    # The fits are independent Spark jobs; submitting them from several driver
    # threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        fitted = list(pool.map(lambda spec: spec[1](), specs))
    runs = [(name, pred) for (name, _), pred in zip(specs, fitted)]
    parts = []
    for name, pred in runs:
        hit = (F.col("predicted") == F.col("Label")).cast("double") * F.col("weight")
        parts.append(
            pred.agg((F.sum(hit) / F.sum("weight")).alias("accuracy"), F.sum("weight").cast("long").alias("test_rows"))
            .select(F.lit(name).alias("model"), "accuracy", "test_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def colour_model_grid(
    spark: SparkSession,
    data_dir: str,
    neighbours: Sequence[int] = tuple(range(2, 11)),
    costs: Sequence[float] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0),
) -> DataFrame:
    """Held-out accuracy of nearest-neighbour and linear SVM classifiers over all
    searched settings, on RGB and LAB features of one shared split.

    One neighbour search serves all numbers of neighbours, and one fit all costs.
    """
    train, tst = _prepared(spark, data_dir)
    tst = tst.select("Label", "weight", *RGB, *LAB)
    fits = []
    for name, features in (("rgb", RGB), ("lab", LAB)):
        fits.append((name, "knn", lambda f=features: models.knn_classify_each(train, tst, f, "Label", neighbours)))
        fits.append((name, "svm", lambda f=features: models.linear_svm_each(train, tst, f, "Label", costs).withColumnRenamed("c", "k")))
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        fitted = list(pool.map(lambda fit: fit[2](), fits))
    hit = F.when(F.col("predicted") == F.col("Label"), F.col("weight")).otherwise(0.0)
    parts = [
        found.groupBy(F.lit(model).alias("model"), F.lit(name).alias("features"), F.col("k").cast("double").alias("setting"))
        .agg((F.sum(hit) / F.sum("weight")).alias("accuracy"), F.sum("weight").cast("long").alias("test_rows"))
        for (name, model, _), found in zip(fits, fitted)
    ]
    return reduce(DataFrame.unionByName, parts)
