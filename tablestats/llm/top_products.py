"""Exact nearest vectors by inner product, as a join of Voronoi cells.

Vectors of whole numbers are first placed so that a larger inner product is a
smaller distance: every data vector gets one more coordinate that brings it to
the length of the longest one, every query a zero there. Then:

1. A bounded sample gives the pivots. Each vector belongs to its nearest pivot.
2. Per cell, the number of vectors, the largest distance from the pivot and the
   few smallest ones are all that the bounds need. They say how far the answers
   of a cell's queries can lie at most.
3. Neighbouring cells of queries form groups of about ``QUERIES`` queries. A data
   vector is sent only to groups whose bound it can meet, by the triangle
   inequality. Groups that need many vectors are cut into slices.
4. Each slice multiplies its queries with its vectors and keeps the best ones per
   query; the best of all slices are the answer.

The pivots only decide how much is sent, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablestats.llm.corpus import stored
from tablestats.tables import load

PIVOTS = 256
QUERIES = 4096
VECTORS = 65_536
LARGEST = 1 << 26
CHUNK = 4 << 20


def whole_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``id`` and ``vector``, each component x as floor(scale * x); unusable rows are left out.

    Null ids, null vectors and vectors with a null or non-finite component take no
    part. Of rows that repeat an id, the smallest vector counts. Components are
    held within 2^26, far beyond those of embeddings, so that products fit 64 bits.
    """
    vector = df[vector_col].cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int"))
    rows = df.where(df[id_col].isNotNull() & usable).select(df[id_col].cast("long").alias("id"), held.alias("vector"))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(sizes), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: as doubles where all sums stay below 2^53."""
    most = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * max(x.shape[1], 1)
    return x.astype(float) @ y.T.astype(float) if most < 2**53 else x @ y.T


def _lifted(points: np.ndarray, longest: float | None) -> np.ndarray:
    """``points`` with the coordinate that brings them to the squared length ``longest``; zero for queries."""
    points = points.astype(float)
    rest = np.zeros(len(points)) if longest is None else np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))
    return np.column_stack([points, rest])


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0))


def _in_cells(points: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """``points`` with the number of the nearest pivot, ``cell``, and the distance from it."""
    shared = points.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch.column("vector"), shared.value.shape[1] - 1), longest), shared.value)
            cell = away.argmin(axis=1) if len(away) else np.empty(0, np.int64)
            near = away[np.arange(len(away)), cell]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(near)], ["id", "vector", "cell", "away"])

    return points.mapInArrow(run, "id long, vector array<int>, cell int, away double")


def _neighbouring(pivots: np.ndarray, cells: list[int]) -> list[int]:
    """``cells`` in an order where each is followed by the nearest one left."""
    tour, left = [], set(cells)
    while left:
        tour.append(min(left, key=lambda c: np.square(pivots[c] - pivots[tour[-1]]).sum()) if tour else min(left))
        left.remove(tour[-1])
    return tour


class Plan:
    """Which group each cell of queries belongs to, and which data vectors each group needs."""

    def __init__(self, pivots: np.ndarray, queries: list, data: list, k: int):
        """``queries`` has (cell, number, farthest), ``data`` (cell, number, farthest, nearest distances)."""
        apart, slack = _distances(pivots, pivots), 1e-5 * (1 + np.abs(pivots).max())
        nearest = [(c, d) for c, _, _, some in data for d in some]
        at, near = np.array([c for c, _ in nearest], int), np.array([d for _, d in nearest])
        number = np.zeros(len(pivots), np.int64)
        for c, n, _, _ in data:
            number[c] = n
        farthest = {c: far for c, _, far in queries}
        size = {c: n for c, n, _ in queries}
        self.group = np.full(len(pivots), -1)
        self.low, self.high, self.blocks, self.slices, filled = [], [], [], [], QUERIES
        for c in _neighbouring(pivots, list(size)):
            if filled >= QUERIES:
                filled = 0
                self.low.append(np.full(len(pivots), np.inf))
                self.high.append(np.full(len(pivots), -np.inf))
            # One of the nearest vectors may be the query itself, so one more than k is asked for.
            reach = np.sort(farthest[c] + apart[c, at] + near)
            within = farthest[c] + (reach[k] if len(reach) > k else np.inf) + slack
            self.low[-1] = np.minimum(self.low[-1], apart[c] - within)
            self.high[-1] = np.maximum(self.high[-1], apart[c] + within)
            self.group[c] = len(self.low) - 1
            filled += size[c]
        for g, (low, high) in enumerate(zip(self.low, self.high)):
            far = np.zeros(len(pivots))
            for c, _, most, _ in data:
                far[c] = most
            self.blocks.append(-(-sum(size[c] for c in size if self.group[c] == g) // (2 * QUERIES)))
            self.slices.append(max(-(-int(number[(low <= far) & (high >= 0)].sum()) // VECTORS), 1))


def _spread(points: DataFrame, plan: Plan, is_query: bool) -> DataFrame:
    """Copies of ``points`` for each part of the work, named by group, block of queries and slice of vectors."""
    shared = points.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            ids, cell, away = (batch.column(c).to_numpy() for c in ("id", "cell", "away"))
            # Low digits of ids may all be alike, as in a choice of every fiftieth row.
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            for g, (blocks, slices) in enumerate(zip(plan.blocks, plan.slices)):
                rows = np.flatnonzero(plan.group[cell] == g if is_query else (plan.low[g][cell] <= away) & (away <= plan.high[g][cell]))
                own = (mixed[rows] % np.uint64(blocks if is_query else slices)).astype(np.int64)
                taken = batch.select(["id", "vector"]).take(pa.array(rows))
                for other in range((slices if is_query else blocks) if len(rows) else 0):
                    block, part = (own, other) if is_query else (other, own)
                    names = [np.broadcast_to(x, len(rows)).astype(np.int32) for x in (g, block, part)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, names), *taken.columns], ["group", "block", "part", "id", "vector"])

    return points.mapInArrow(run, "group int, block int, part int, id long, vector array<int>")


def best_products(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The ``k`` best data vectors of each query, other than itself; ties go to smaller ids."""
    width = max((pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0) for t in (queries, data))
    data = data.sort_by("id")
    ids, asked = data.column("id").to_numpy(), queries.column("id").to_numpy()
    x, y = _matrix(queries.column("vector"), width), _matrix(data.column("vector"), width)
    found = [np.empty((3, 0), np.int64)]
    step = max(CHUNK // max(len(ids), 1), 1)
    for start in range(0, len(asked) if len(ids) else 0, step):
        own = asked[start : start + step]
        scores = _products(x[start : start + step], y)
        other = ids != own[:, None]
        least = np.iinfo(np.int64).min
        shown = np.where(other, scores, -np.inf if scores.dtype.kind == "f" else least)
        cut = min(k, len(ids)) - 1
        bar = -np.partition(-shown, cut, axis=1)[:, cut] if scores.dtype.kind == "f" else np.sort(shown, axis=1)[:, len(ids) - 1 - cut]
        row, col = np.nonzero((shown >= bar[:, None]) & other)
        score = scores[row, col].astype(np.int64)
        order = np.lexsort((col, -score, row))
        row, col, score = row[order], col[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(np.stack([own[row[best]], ids[col[best]], score[best]]))
    query, other, score = np.concatenate(found, axis=1)
    return pa.table({"query_id": query, "vec_id": other, "score": score})


def top_products(
    data: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner products for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of the
    vectors of whole numbers (see ``whole_vectors``). A row with the query's id is
    never its answer. Ties go to the smaller id. With fewer than ``k`` candidates
    all are returned; an empty side gives an empty table. A shorter vector counts
    as ending in zeros.
    """
    spark = data.sparkSession
    points = stored(whole_vectors(data, id_col, vector_col, scale), "vectors")
    asked = stored(whole_vectors(queries, id_col, vector_col, scale), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, width = points.agg(F.max(squares), F.max(F.size("vector"))).first()
    if longest is None or asked.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0])
    sample = points.orderBy(F.xxhash64("id")).limit(PIVOTS).select("vector").toArrow()
    pivots = _lifted(np.unique(_matrix(sample.column("vector"), width), axis=0), longest)

    points = stored(_in_cells(points, pivots, longest), "data-cells")
    asked = stored(_in_cells(asked, pivots, None), "query-cells")
    near = Window.partitionBy("cell").orderBy("away")
    nearest = points.select("cell", "away", F.row_number().over(near).alias("nth")).where(F.col("nth") <= k + 1)
    some: dict[int, list[float]] = {}
    for row in nearest.collect():
        some.setdefault(row.cell, []).append(row.away)
    sizes = [F.count(F.lit(1)), F.max("away")]
    plan = Plan(
        pivots,
        [tuple(r) for r in asked.groupBy("cell").agg(*sizes).collect()],
        [(*r, some[r.cell]) for r in points.groupBy("cell").agg(*sizes).collect()],
        k,
    )
    work = ["group", "block", "part"]
    sides = _spread(asked, plan, True).groupBy(*work), _spread(points, plan, False).groupBy(*work)
    best = sides[0].cogroup(sides[1]).applyInArrow(lambda q, d: best_products(q, d, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all ``embeddings`` of every row whose id is divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
