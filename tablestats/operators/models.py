"""Train/test splitting and classifiers over tables.

Repeated rows are common in labelled samples, and a group of identical rows
may be a large share of a table. The split therefore works on distinct rows
with their copy counts, and the classifiers train on distinct rows weighted
by how many copies went to training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from .spacetree import nearest_points

# Copies generated per array when distinct rows are expanded back to rows.
_EXPAND_CHUNK = 10_000
# Training rows that one task of a fit takes.
_FIT_ROWS = 20_000


def _uniform(seed: int, cols: Sequence[str]):
    """A repeatable number in [0, 1) from a row's values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def split_counts(df: DataFrame, cols: Sequence[str], test: float = 0.25, seed: int = 0) -> DataFrame:
    """Distinct rows with ``n_test`` and ``n_train`` copy counts.

    A distinct row with c copies sends floor(test * c + u) of them to the test
    side, u being uniform from the row's hash: the expected share is exactly
    ``test``, and the result depends on neither partitioning nor row order.
    """
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    n_test = F.floor(F.col("_c") * test + _uniform(seed, cols)).cast("long")
    return counted.select(*cols, n_test.alias("n_test"), (F.col("_c") - n_test).alias("n_train"))


def expand_split(counts: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per original row with its ``split`` ('train' or 'test').

    Copies are generated in arrays of at most ``_EXPAND_CHUNK`` elements; the
    chunks of a heavily repeated row are spread over tasks before expansion.
    """
    c = F.col("n_test") + F.col("n_train")
    chunked = counts.select(
        *cols, "n_test", c.alias("_c"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / _EXPAND_CHUNK).cast("long"))).alias("_k"),
    )
    spread = chunked.repartition(*[F.col(x) for x in cols], F.col("_k"))
    lo = F.col("_k") * _EXPAND_CHUNK
    hi = F.least(F.col("_c"), lo + _EXPAND_CHUNK) - 1
    copies = spread.select(*cols, "n_test", F.explode(F.sequence(lo, hi)).alias("_j"))
    return copies.select(*cols, F.when(F.col("_j") < F.col("n_test"), "test").otherwise("train").alias("split"))


def split_train_test(df: DataFrame, cols: Sequence[str], test: float = 0.25, seed: int = 0) -> DataFrame:
    """Every row once, with a repeatable random ``split`` of about ``test`` share."""
    return expand_split(split_counts(df, cols, test, seed), cols)


def _weighted(counts: DataFrame, side: str) -> DataFrame:
    w = "n_train" if side == "train" else "n_test"
    return counts.where(F.col(w) > 0).withColumn("weight", F.col(w).cast("double"))


def expand_weighted(df: DataFrame, weight: str) -> DataFrame:
    """Repeat each row ``weight`` times (copies generated in bounded arrays)."""
    chunked = df.withColumn(
        "_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(weight) - 1) / _EXPAND_CHUNK).cast("long")))
    )
    lo = F.col("_k") * _EXPAND_CHUNK
    hi = F.least(F.col(weight).cast("long"), lo + _EXPAND_CHUNK) - 1
    return chunked.withColumn("_j", F.explode(F.sequence(lo, hi))).drop("_k", "_j")


def _label_index(train: DataFrame, label: str) -> list[str]:
    """Training labels in string order with their index; the label set is one
    row per class, a small result collected once."""
    labels = [r[0] for r in train.select(label).distinct().orderBy(label).collect()]
    return labels


def naive_bayes(
    train: DataFrame, test: DataFrame, features: Sequence[str], label: str, weight: str = "weight"
) -> DataFrame:
    """Gaussian naive Bayes (per-label means and population variances, empirical
    priors) fitted on weighted training rows; adds ``predicted`` to ``test``."""
    labels = _label_index(train, label)
    index = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)) - 1
    asm = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    fit_rows = asm.transform(train.withColumn("_label", index.cast("double")))
    model = NaiveBayes(
        modelType="gaussian", featuresCol="_features", labelCol="_label", weightCol=weight, smoothing=0.0
    ).fit(fit_rows)
    out = model.transform(asm.transform(test))
    names = F.array(*[F.lit(x) for x in labels])
    return out.withColumn("predicted", F.element_at(names, F.col("prediction").cast("int") + 1)).drop(
        "_features", "rawPrediction", "probability", "prediction"
    )


def knn_classify(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    k: int,
    weight: str = "weight",
) -> DataFrame:
    """Majority vote of the k nearest weighted training rows (Euclidean); a tied
    vote goes to the smallest label. Adds ``predicted`` to ``test``."""
    return knn_classify_each(train, test, features, label, [k], weight).drop("k")


def knn_classify_each(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    ks: Sequence[int],
    weight: str = "weight",
) -> DataFrame:
    """``knn_classify`` for several numbers of neighbours from one search: each
    row of ``test`` once for every ``k``, with the columns ``k`` and ``predicted``.

    The search is exact and uses a space tree instead of pairing every test row
    with every training row. Weights are whole numbers, such as copy counts. Test
    rows with a null or NaN feature get a null.
    """
    at = F.array(*[F.col(f).cast("double") for f in features])
    whole = F.forall(at, lambda x: x.isNotNull() & ~F.isnan(x))
    known = train.where((F.col(weight) > 0) & whole).groupBy(at.alias("_at"), F.col(label).alias("_lab")).agg(F.sum(weight).alias("_w"))
    pairs = nearest_points(test.where(whole).select(at.alias("_at")).distinct(), known, max(ks))
    order = Window.partitionBy("_query").orderBy("_away", "_lab").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_cum") - F.col("_w")
    voting = pairs.withColumn("_cum", F.sum("_w").over(order)).withColumn("_k", F.explode(F.array(*map(F.lit, ks)))).where(before < F.col("_k"))
    votes = voting.groupBy("_query", "_k", "_lab").agg(F.sum(F.least(F.col("_w"), F.col("_k") - before)).alias("_v"))
    # Highest vote; among equal votes the smallest label.
    chosen = votes.groupBy("_query", "_k").agg(F.min(F.struct((-F.col("_v")).alias("_less"), F.col("_lab").alias("predicted"))).alias("_b"))
    chosen = chosen.select("_query", "_k", "_b.predicted")
    each = test.withColumn("k", F.explode(F.array(*map(F.lit, ks))))
    return each.join(chosen, (at == F.col("_query")) & (F.col("k") == F.col("_k")), "left").drop("_query", "_k")


def linear_svm(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    c: float,
    weight: str = "weight",
    max_iter: int = 30,
) -> DataFrame:
    """Multiclass linear SVM by one-against-one voting; adds ``predicted``.

    A test row gets one vote per pair of classes; the most votes win, ties go to
    the smallest label. See ``linear_svm_each`` for the fit.
    """
    return linear_svm_each(train, test, features, label, [c], weight, max_iter).drop("c")


def _margin_sums(labels: int, theta: np.ndarray, direction: np.ndarray, grid: np.ndarray):
    """Per task, one row of sums for each cost, pair of classes and step of ``grid`` along ``direction``.

    The sums are the loss and the Newton system of the rows inside the margin. ``theta`` and
    ``direction`` hold one classifier for each cost and pair.
    """
    m = theta.shape[2]
    upper = np.triu_indices(m)

    def run(batches):
        sums = np.zeros((*theta.shape[:2], len(grid), 1 + len(upper[0]) + m))
        for pdf in batches:
            own, w = pdf["_li"].to_numpy(), pdf["_w"].to_numpy(dtype=float)
            at = np.column_stack([*np.stack(pdf["_at"].to_numpy()).T, np.ones(len(pdf))]) if len(pdf) else np.zeros((0, m))
            for a in np.unique(own):
                z, weights = at[own == a], w[own == a, None]
                square = z[:, upper[0]] * z[:, upper[1]]
                for b in range(labels):
                    if a == b:
                        continue
                    pair, y = min(a, b) * labels + max(a, b), 1.0 if a > b else -1.0
                    for i in range(len(theta)):
                        gap = np.maximum(1.0 - y * (z @ theta[i, pair])[:, None] - y * (z @ direction[i, pair])[:, None] * grid, 0.0)
                        inside = np.where(gap > 0, weights, 0.0)
                        sums[i, pair, :, 0] += (inside * gap * gap).sum(0)
                        sums[i, pair, :, 1 : 1 + len(upper[0])] += inside.T @ square
                        sums[i, pair, :, 1 + len(upper[0]) :] += y * (inside.T @ z)
        places = np.argwhere(sums.any(3))
        yield pd.DataFrame({"_i": places[:, 0], "_p": places[:, 1], "_k": places[:, 2], "_s": list(sums[tuple(places.T)])})

    return run


def linear_svm_each(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    label: str,
    costs: Sequence[float],
    weight: str = "weight",
    max_iter: int = 30,
) -> DataFrame:
    """``linear_svm`` for several costs, fitted together: each row of ``test`` once
    for every cost, with the columns ``c`` and ``predicted``.

    Every class pair (a, b) gets a soft-margin linear classifier minimising
    ½|w|² + C Σ weight · max(0, 1 - y (w·x + w0))² (the squared-hinge SVM),
    y = +1 for b and -1 for a. All pair models of all costs are fitted together by
    the finite Newton method: one pass over the rows per iteration gathers, for each
    model, the weighted second moments of the rows inside the margin, and the
    driver solves one (d+1)×(d+1) system per model. The shuffle carries one
    partial sum per model and task, whatever the number of rows.
    """
    labels = _label_index(train, label)
    n_lab, m = len(labels), len(features) + 1
    at = F.array(*[F.col(f).cast("double") for f in features])
    whole = F.forall(at, lambda x: x.isNotNull())
    lab_idx = F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(label)).cast("int") - 1
    rows = train.where((F.col(weight) > 0) & whole).select(at.alias("_at"), lab_idx.alias("_li"), F.col(weight).cast("double").alias("_w"))
    # Every pass starts one Python task per part, so small tables stay in few.
    rows = rows.coalesce(rows.count() // _FIT_ROWS + 1).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = [a * n_lab + b for a in range(n_lab) for b in range(a + 1, n_lab)]
    theta = np.zeros((len(costs), n_lab * n_lab, m))
    direction = np.zeros_like(theta)
    reg = np.eye(m)
    reg[-1, -1] = 1e-9  # the intercept is not penalised; a tiny ridge keeps the system solvable
    upper = np.triu_indices(m)
    steps = 0.5 ** np.arange(10)

    # Each iteration is one pass: for every candidate step along the current
    # direction it sums the objective and the Newton system of the rows inside
    # the margin there; the best step is taken and its system gives the next
    # direction. The first pass, with no direction yet, is plain least squares.
    # A cost whose models no longer change is done.
    going = list(range(len(costs)))
    for it in range(max_iter + 1):
        grid = steps if it > 0 else np.ones(1)
        partial = rows.mapInPandas(_margin_sums(n_lab, theta[going], direction[going], grid), "_i long, _p long, _k long, _s array<double>")
        size = 1 + len(upper[0]) + m
        totals = partial.groupBy("_i", "_p", "_k").agg(*[F.sum(F.col("_s")[j]).alias(f"_s{j}") for j in range(size)]).collect()
        sums = np.zeros((len(going), n_lab * n_lab, len(grid), size))
        for r in totals:
            sums[r["_i"], r["_p"], r["_k"]] = r[3:]
        left = []
        for i, found in zip(going, sums):
            change = 0.0
            for p in pairs:
                tried = theta[i, p] + grid[:, None] * direction[i, p]
                best = int(np.argmin(0.5 * np.einsum("ki,ij,kj->k", tried, reg, tried) + costs[i] * found[p, :, 0]))
                theta[i, p] = tried[best]
                second = np.zeros((m, m))
                second[upper] = found[p, best, 1 : 1 + len(upper[0])]
                second = np.triu(second) + np.triu(second, 1).T
                first = found[p, best, 1 + len(upper[0]) :]
                direction[i, p] = np.linalg.solve(reg + 2.0 * costs[i] * second, 2.0 * costs[i] * first) - theta[i, p]
                change = max(change, float(np.abs(direction[i, p]).max()) / (1.0 + float(np.abs(theta[i, p]).max())))
            if change >= 1e-7:
                left.append(i)
        going = left
        if not going:
            break
    rows.unpersist()

    lower, higher = np.array(pairs, int) // max(n_lab, 1), np.array(pairs, int) % max(n_lab, 1)
    for_higher = np.eye(n_lab)[higher] - np.eye(n_lab)[lower]
    for_lower = np.eye(n_lab)[lower].sum(0)
    models = theta[:, pairs]

    @F.pandas_udf("array<int>")
    def winners(points: pd.Series) -> pd.Series:
        """For each cost, the index of the label with most votes, the smallest on a tie."""
        z = np.column_stack([*np.stack(points.to_numpy()).T, np.ones(len(points))])
        votes = [(~(z @ model.T <= 0)) @ for_higher + for_lower for model in models]
        return pd.Series(list(np.stack([v.argmax(1) for v in votes], axis=1).astype(np.int32)))

    # A row without a feature has no side of any margin: all its votes go to the smaller labels.
    known = F.transform(at, lambda x: F.coalesce(x, F.lit(0.0)))
    names = F.array(*[F.lit(x) for x in labels])
    each = test.withColumn("_won", winners(known)).select("*", F.posexplode("_won").alias("_i", "_best"))
    best = F.when(whole, F.col("_best")).otherwise(0)
    return each.withColumn("c", F.array(*[F.lit(float(c)) for c in costs])[F.col("_i")]).withColumn("predicted", names[best]).drop("_won", "_i", "_best")


def accuracy(df: DataFrame, label: str, predicted: str = "predicted") -> DataFrame:
    """Share of rows whose prediction equals the label, and the row count."""
    return df.agg(
        F.avg((F.col(predicted) == F.col(label)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )
