"""Grouped summaries: moments, exact and approximate quantiles, histograms,
pooled means, table differences and the arg-min of a total.

All of them are partial/final hash aggregates, or running counts over the
distinct values of each group computed in range-partitioned pieces, so a
group holding a third of all rows is reduced map-side before any shuffle and
never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import running_sum_within


def pearson_r(x, y) -> Column:
    """Pearson correlation; null when undefined (under two points, a constant side).

    Built from the population covariance and deviations, which Spark keeps as
    centred moments, instead of ``corr``, which raises on a constant column.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xb, yb = F.when(both, xc).cast("double"), F.when(both, yc).cast("double")
    den = F.stddev_pop(xb) * F.stddev_pop(yb)
    r = F.try_divide(F.covar_pop(xb, yb), den)
    return F.when((F.count(xb) >= 2) & (den > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Linearly interpolated quantiles per group, at position (n - 1) * p from 0.

    Rows are first counted per (group, value), which is skew-safe. A running
    count over (group, value) then runs across the whole table in
    range-partitioned pieces, so a group holding a third of all rows is spread
    over many tasks; subtracting each group's starting count gives the
    positions inside the group. Nulls are ignored.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    if not by:
        whole = exact_quantiles(df.withColumn("_q_all", F.lit(0)), value, probs, ["_q_all"], names)
        return whole.drop("_q_all")
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    run = running_sum_within(counts, by, [F.col(value).asc()], "_c", "_end")
    totals = run.groupBy(*by).agg(F.sum("_c").alias("_n"))
    totals = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)], "_n")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(by)]
    ranked = run.join(totals, cond).select(
        *by, value, "_c", "_n", "_end"
    ).withColumn("_start", F.col("_end") - F.col("_c"))
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * float(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.max(pos - lo).alias(f"_fr{i}"))
    picked = ranked.groupBy(*by).agg(*aggs)
    outs = [
        (F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double").alias(name)
        for i, name in enumerate(names)
    ]
    return picked.select(*by, *outs)


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (sample), min, q1, median, q3 and max of ``value`` per group.

    The moments are one hash aggregate; the quartiles come from
    ``exact_quantiles``; the two per-group results are joined on the group keys.
    """
    if not by:
        out = describe(df.withColumn("_ts_all", F.lit(0)), value, ["_ts_all"])
        return out.drop("_ts_all")
    by = list(by)
    v = F.col(value)
    moments = df.groupBy(*by).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quarts = exact_quantiles(df, value, (0.25, 0.5, 0.75), by, names=("q1", "median", "q3"))
    joined = moments.join(quarts, [moments[k].eqNullSafe(quarts[k]) for k in by], "left")
    return joined.select(
        *[moments[k] for k in by], "count", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def approx_quartiles(df: DataFrame, value: str, by: Sequence[str] = (), rank_error: float = 0.01) -> DataFrame:
    """n and approximate q1, median, q3 per group, each an observed value.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so memory
    does not grow with the group. Its relative rank error is 1 / accuracy; the
    accuracy is set ten times tighter than ``rank_error``.
    """
    accuracy = int(round(10.0 / rank_error))
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(v).alias("n"), q.alias("_q"))
        .select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with every bin present.

    Bin i covers [lower, upper); the last also holds the maximum; constant data
    uses [min - 0.5, max + 0.5]. Minimum and maximum come from one aggregate
    row; bins are laid out from that range with ``sequence``, and the counts
    (a hash aggregate on bin) are a left join on bin.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).select(
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    )
    lo = rng.select("_lo").scalar()
    hi = rng.select("_hi").scalar()
    width = (hi - lo) / bins
    edge = lambda i: lo + i * (hi - lo) / bins
    near = F.floor((F.col("_v") - lo) / width).cast("int")
    # The division can round across an edge, so the bin's own edges decide.
    idx = F.when(F.col("_v") < edge(near), near - 1).when(F.col("_v") >= edge(near + 1), near + 1).otherwise(near)
    counted = vals.select(F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)).alias("bin")).groupBy("bin").count()
    layout = rng.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "_lo", "_hi"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("_hi"))
        .otherwise(F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins)
        .alias("upper"),
    )
    return layout.join(counted, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def pooled_mean(df: DataFrame, keys: Sequence[str], total: str, count: str) -> DataFrame:
    """Σ total / Σ count per key: a pooled mean, not a mean of means."""
    return df.groupBy(*keys).agg(
        F.sum(count).alias("observations"),
        F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double")).alias("mean"),
    )


def table_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum of |a - b| over cells keyed in both tables, and the count of cells in one only."""
    left = a.select(*keys, F.col(value).alias("_a"))
    right = b.select(*keys, F.col(value).alias("_b"))
    j = left.join(right, list(keys), "full")
    return j.agg(
        F.coalesce(F.sum(F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.abs(F.col("_b") - F.col("_a")))), F.lit(0)).cast("long").alias("abs_diff"),
        F.count(F.when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit(1))).alias("unmatched"),
    )


def arg_min(df: DataFrame, key: str, value: str) -> DataFrame:
    """The one row with the smallest ``value``, the smallest ``key`` winning a tie.

    ``min_by`` over a (value, key) struct is a single hash aggregate with no sort.
    """
    best = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    return (
        df.where(F.col(value).isNotNull())
        .agg(best.alias("_b"))
        .where(F.col("_b").isNotNull())
        .select(F.col("_b.k").alias(key), F.col("_b.v").alias(value))
    )


def pivot_wide(df: DataFrame, key: str, column: str, value: str, how: str = "sum") -> DataFrame:
    """One row per ``key`` and one column per value of ``column`` (sorted), holding
    the ``how`` ('sum' or 'count') of ``value``; a cell with no rows is null.

    The column values are found first (a distinct over one column, as many as
    there are output columns) and handed to ``pivot``, so the pivot itself is a
    single hash aggregate.
    """
    names = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())
    agg = F.sum(value) if how == "sum" else F.count(value)
    wide = df.groupBy(key).pivot(column, names).agg(agg)
    if how == "count":
        wide = wide.select(key, *[F.when(F.col(f"`{n}`") > 0, F.col(f"`{n}`")).alias(n) for n in names])
    return wide.orderBy(key)


def margin_totals(wide: DataFrame, key: str, axis: str = "rows") -> DataFrame:
    """Totals of a wide table: per row (``key``, total) or per column (column, total).

    Row totals add the cells of each row in one projection; column totals
    unpivot the cells and sum them per column, a hash aggregate.
    """
    cells = [c for c in wide.columns if c != key]
    if axis == "rows":
        total = F.aggregate(F.array(*[F.col(f"`{c}`").cast("double") for c in cells]), F.lit(0.0),
                            lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
        return wide.select(key, total.alias("total"))
    long = wide.unpivot(key, cells, "column", "cell")
    return long.groupBy("column").agg(F.sum("cell").alias("total")).orderBy("column")
