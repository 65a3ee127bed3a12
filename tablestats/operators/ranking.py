"""Global ranks, running totals and group-maximum rows without a one-task window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in a single task.
``global_rank`` and ``running_sum`` instead range-partition the rows on the
order, number or sum them inside each range, and add the total of all earlier
ranges. The table of per-range totals has one row per partition, so it is
small by construction and is joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

_PART = "_ts_part"
_LOCAL = "_ts_local"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and pin its partitions.

    With a checkpoint folder on the session the rows are written there (a
    reliable checkpoint, which also survives the loss of an executor);
    otherwise they are cached.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def _range_sorted(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, with their partition id.

    Spark samples the range bounds afresh each time the exchange runs, so the
    per-partition totals and the rows must come from one computation: the
    sorted rows are materialised before they are numbered.
    """
    # Without an explicit count the range exchange uses the session's shuffle
    # partitions, which adaptive execution may merge when they are small.
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = materialize(spread.sortWithinPartitions(*order))
    return ranged.withColumn(_PART, F.spark_partition_id())


def _offsets(per_part: DataFrame, value: str, within: Sequence[str] = ()) -> DataFrame:
    """Exclusive prefix sums of ``value`` over partition ids, for each ``within`` group apart."""
    w = Window.partitionBy(*within).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(_PART, *within, F.coalesce(F.sum(value).over(w), F.lit(0)).alias("_ts_offset"))


def global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add the zero-based position of each row in ``order`` over the whole table.

    ``order`` must be a total order (add tie-breaking columns), so that ranks run
    0 to n - 1 without gaps or repeats. Work per task is one range of the order;
    only a per-partition count reaches a single task.
    """
    ranged = _range_sorted(df, order, partitions)
    # monotonically_increasing_id is (partition index << 33) + row index in the partition.
    local = F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33)
    tagged = ranged.withColumn(_LOCAL, local)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_ts_n"))
    offsets = _offsets(counts, "_ts_n")
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, F.col("_ts_offset") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_ts_offset")
    )


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    out_col: str,
    partitions: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of ``value`` in ``order`` over the whole table.

    Rows that tie in ``order`` are summed in an arbitrary order among
    themselves; pass a total order for a deterministic result. With ``within``,
    the columns that ``order`` begins with, each of their groups has its own sum.
    """
    ranged = _range_sorted(df, order, partitions)
    w = Window.partitionBy(_PART, *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_ts_local_sum", F.sum(value).over(w))
    totals = ranged.groupBy(_PART, *within).agg(F.sum(value).alias("_ts_part_sum"))
    # Only the first group of a range can have begun in an earlier one, so there is at most one offset per partition.
    offsets = _offsets(totals, "_ts_part_sum", within).where("_ts_offset <> 0")
    renamed = {k: f"_ts_key{i}" for i, k in enumerate([_PART, *within])}
    offsets = offsets.select(*[F.col(k).alias(name) for k, name in renamed.items()], "_ts_offset")
    cond = [F.col(k).eqNullSafe(F.col(name)) for k, name in renamed.items()]
    total = F.coalesce("_ts_offset", F.lit(0)) + F.col("_ts_local_sum")
    return local.join(F.broadcast(offsets), cond, "left").select(*df.columns, total.alias(out_col))


def group_max_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their own group; ties are all kept.

    The maximum is a partial/final hash aggregate, which a hot key does not
    unbalance; the per-group maxima are then equi-joined back on the group key
    and the value. The maxima hold one row per group, so adaptive execution
    broadcasts them when their measured size is small and falls back to a
    skew-split sort-merge join otherwise.
    """
    maxima = df.groupBy(*keys).agg(F.max(value).alias("_ts_max"))
    cond = [df[k].eqNullSafe(maxima[k]) for k in keys] + [df[value] == maxima["_ts_max"]]
    return df.join(maxima, cond, "left_semi")


def positions_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], pos_col: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add each row's zero-based position inside its ``keys`` group in ``order``.

    A window partitioned by the keys would give a group holding a third of all
    rows to one task. Instead the rows get a global rank over (keys, order),
    which is range-partitioned, and each group's first rank is subtracted; the
    table of first ranks holds one row per group.
    """
    ranked = global_rank(df, [*[F.col(k) for k in keys], *order], "_ts_grank", partitions)
    first = ranked.groupBy(*keys).agg(F.min("_ts_grank").alias("_ts_first"))
    first = first.select(*[F.col(k).alias(f"_ts_key{i}") for i, k in enumerate(keys)], "_ts_first")
    cond = [F.col(k).eqNullSafe(F.col(f"_ts_key{i}")) for i, k in enumerate(keys)]
    return ranked.join(first, cond).select(
        *df.columns, (F.col("_ts_grank") - F.col("_ts_first")).alias(pos_col)
    )


def running_sum_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out_col: str
) -> DataFrame:
    """Add the inclusive running sum of ``value`` in ``order`` inside each ``keys`` group.

    The rows are range-partitioned on (keys, order) by ``running_sum``, so a hot
    group is split over many tasks.
    """
    keys = list(keys)
    return running_sum(df, [*[F.col(k).asc_nulls_first() for k in keys], *order], value, out_col, within=keys)
