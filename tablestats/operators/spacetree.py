"""Nearest points by a space tree whose cells are smaller where points are dense.

A tree halves space at medians, along the axis on which its points spread most,
until a cell holds few points; only equal points are never parted. Searching
it takes two steps: the points of a query's own cell bound how far its nearest
ones can be, and then only cells within that distance are looked into.

The same search runs twice. A tree over a bounded sample deals points and queries
to shards of bounded size, and each shard has a tree of its own. The answers
are exact; the sample only decides how evenly the work is spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .ranking import materialize

SAMPLE = 20_000
SHARD = 100_000
CELL = 256
BLOCK = 1 << 20


def _wider(distance: np.ndarray) -> np.ndarray:
    """``distance`` and what rounding can add to it; differences below that are left for the caller to decide."""
    return distance * (1 + 1e-9) + 1e-14


def build(points: np.ndarray, size: float) -> list | int:
    """Nested ``[axis, cut, below, above]`` with numbered cells of at most ``size`` different points."""
    numbers = iter(range(1 << 62))

    def grow(points: np.ndarray) -> list | int:
        if len(points) <= size or (spread := np.ptp(points, axis=0)).max() == 0:
            return next(numbers)
        axis = int(spread.argmax())
        cut = float(np.median(points[:, axis]))
        above = points[:, axis] > cut
        if not above.any():
            # Half of the points or more share the largest value.
            cut = float(points[points[:, axis] < cut, axis].max())
            above = points[:, axis] > cut
        return [axis, cut, grow(points[~above]), grow(points[above])]

    return grow(points)


def deal(tree: list | int, points: np.ndarray, reach: np.ndarray, rows: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """The cells within ``reach`` of each point: (cell, rows of ``points``)."""
    rows = np.arange(len(points)) if rows is None else rows
    if not len(rows):
        return
    if not isinstance(tree, list):
        yield tree, rows
        return
    axis, cut, below, above = tree
    beyond = points[rows, axis] - cut
    yield from deal(below, points, reach, rows[beyond <= reach[rows]])
    yield from deal(above, points, reach, rows[beyond > -reach[rows]])


def _pairs(x: np.ndarray, y: np.ndarray, within: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of ``x`` and ``y`` at most ``within`` apart, with the distance, in blocks of bounded size."""
    step = max(BLOCK // max(len(y), 1), 1)
    for start in range(0, len(x), step):
        away = np.sqrt(sum((x[start : start + step, None, i] - y[None, :, i]) ** 2 for i in range(x.shape[1])))
        row, col = np.nonzero(away <= within[start : start + step, None])
        yield row + start, col, away[row, col]


def _farthest(queries: np.ndarray, points: np.ndarray, k: int, tree: list | int, cells: dict[int, np.ndarray]) -> np.ndarray:
    """An upper bound of each query's distance to its ``k`` nearest points, from its own cell alone."""
    found = np.full(len(queries), np.inf)
    for cell, rows in deal(tree, queries, np.zeros(len(queries))):
        near = points[cells.get(cell, np.empty(0, np.int64))]
        step = max(BLOCK // max(len(near), 1), 1)
        for start in range(0, len(rows) if len(near) >= k else 0, step):
            some = rows[start : start + step]
            away = np.sqrt(sum((queries[some, None, i] - near[None, :, i]) ** 2 for i in range(queries.shape[1])))
            found[some] = np.minimum(found[some], np.partition(away, k - 1, axis=1)[:, k - 1])
    return found


def search(queries: np.ndarray, points: np.ndarray, k: int, within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``points`` for each query, and all that are as near as the last: (query, point, distance).

    ``within`` bounds the distances that matter, where that is known.
    """
    tree = build(points, max(CELL, 2 * k))
    cells = dict(deal(tree, points, np.zeros(len(points))))
    within = _wider(np.minimum(_farthest(queries, points, k, tree, cells), np.inf if within is None else within))
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for cell, rows in deal(tree, queries, within):
        if cell in cells:
            found += [(rows[i], cells[cell][j], d) for i, j, d in _pairs(queries[rows], points[cells[cell]], within[rows])]
    query, point, away = map(np.concatenate, zip(*found))
    order = np.lexsort((away, query))
    query, point, away = query[order], point[order], away[order]
    last = np.searchsorted(query, query) + k - 1
    inside = last < np.searchsorted(query, query, "right")
    limit = np.where(inside, away[np.minimum(last, max(len(away) - 1, 0))] if len(away) else away, np.inf)
    kept = away <= _wider(limit)
    return query[kept], point[kept], away[kept]


def _matrix(column: pa.ChunkedArray | pa.Array, axes: int) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, axes)


def _dealt(rows: DataFrame, tree: list | int, axes: int, reach: str | None = None) -> DataFrame:
    """``rows`` once for each shard within ``reach`` of their place ``_at``, with its number ``_shard``."""
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _matrix(batch.column("_at"), axes)
            for shard, some in deal(shared.value, at, batch.column(reach).to_numpy() if reach else np.zeros(len(at))):
                taken = batch.take(pa.array(some))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.full(len(some), shard))], [*batch.schema.names, "_shard"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("_shard", LongType())]))


def nearest_points(queries: DataFrame, points: DataFrame, k: int = 1) -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest rows of ``points``, and any as near as the last of them.

    Both have a place ``_at``, an array of finite doubles of one length; those of
    ``queries`` are distinct. Returns ``_query``, the place of the query, ``_away``,
    the Euclidean distance, and all columns of ``points``. With fewer than ``k``
    points all are returned.
    """
    points, queries = materialize(points), materialize(queries.select("_at"))
    sample = points.select("_at").orderBy(F.xxhash64("_at")).limit(SAMPLE).toArrow().column("_at")
    asked = queries.orderBy(F.xxhash64("_at")).limit(SAMPLE).toArrow().column("_at")
    axes = next((len(places[0]) for places in (sample, asked) if len(places)), 1)
    known = np.unique(_matrix(sample, axes), axis=0)
    total = points.count() + queries.count()
    # Shards are to be even in points and queries together.
    tree = build(np.concatenate([known, _matrix(asked, axes)]), max(2 * SAMPLE * SHARD / max(total, 1), 64))
    shared = queries.sparkSession.sparkContext.broadcast(known)

    def bounded(asked: pa.Table, there: pa.Table) -> pa.Table:
        at = _matrix(asked.column("_at"), axes)
        # A shard can have many queries and few points; the sample has some for all.
        near = np.unique(np.concatenate([_matrix(there.column("_at"), axes), shared.value]), axis=0)
        own = build(near, max(CELL, 2 * k))
        within = _farthest(at, near, k, own, dict(deal(own, near, np.zeros(len(near)))))
        return pa.table({"_at": asked.column("_at"), "_within": _wider(within)})

    def found(asked: pa.Table, there: pa.Table) -> pa.Table:
        query, point, away = search(_matrix(asked.column("_at"), axes), _matrix(there.column("_at"), axes), k, asked.column("_within").to_numpy())
        columns = {"_query": asked.column("_at").take(pa.array(query)), "_away": pa.array(away)}
        taken = there.drop_columns("_shard").take(pa.array(point))
        return pa.table(columns | dict(zip(taken.column_names, taken.columns)))

    dealt = materialize(_dealt(points, tree, axes))
    own = _dealt(queries, tree, axes).groupBy("_shard").cogroup(dealt.select("_at", "_shard").groupBy("_shard"))
    reaching = _dealt(own.applyInArrow(bounded, "_at array<double>, _within double"), tree, axes, "_within")
    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return reaching.groupBy("_shard").cogroup(dealt.groupBy("_shard")).applyInArrow(found, f"_query array<double>, _away double, {rest}")
