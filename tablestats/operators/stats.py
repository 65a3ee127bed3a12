"""Hypothesis tests and regression on long tables.

Each test reduces its input to a few statistics per group with native
aggregates (counts, centred moments, counts per distinct value) and evaluates
the closed form with native arithmetic. Only the final tail probability is a
Python function, and it runs on the aggregated rows (one per group).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import distributions as dist
from .ranking import materialize, running_sum, running_sum_within
from .summaries import exact_quantiles


def t_test(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Student t test with pooled variance, ``first`` minus ``second``.

    Output per group: n1, n2, statistic, df, p_value (null when undefined).
    """
    d, keys = df, list(by)
    v = F.col(value).cast("double")
    a = F.when(F.col(group) == F.lit(first), v)
    b = F.when(F.col(group) == F.lit(second), v)
    m = d.groupBy(*keys).agg(
        F.count(a).alias("n1"), F.count(b).alias("n2"),
        F.avg(a).alias("m1"), F.avg(b).alias("m2"),
        F.var_samp(a).alias("v1"), F.var_samp(b).alias("v2"),
    )
    dof = F.col("n1") + F.col("n2") - 2
    pooled = (
        (F.col("n1") - 1) * F.coalesce(F.col("v1"), F.lit(0.0)) + (F.col("n2") - 1) * F.coalesce(F.col("v2"), F.lit(0.0))
    ) / dof
    se = F.sqrt(pooled * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    t = F.when((F.col("n1") >= 1) & (F.col("n2") >= 1) & (dof > 0) & (se > 0), (F.col("m1") - F.col("m2")) / se)
    out = m.select(*keys, "n1", "n2", t.alias("statistic"), dof.cast("double").alias("df"))
    out = out.withColumn("p_value", dist.t_pvalue("statistic", "df"))
    return out


def normality_test(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """D'Agostino-Pearson K² test of normality; null below eight values.

    Skewness and kurtosis are Spark's population (biased) moments, which are
    the sample moments the test is defined on. Output: n, statistic, p_value.
    """
    d, keys = df, list(by)
    v = F.col(value).cast("double")
    m = d.groupBy(*keys).agg(F.count(v).alias("n"), F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2"))
    n = F.col("n").cast("double")
    # Skewness part.
    y = F.col("g1") * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2.0 * (beta2 - 1)) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2.0)) / F.sqrt(0.5 * F.log(w2))
    # Kurtosis part.
    b2 = F.col("g2") + 3.0
    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - mean_b2) / F.sqrt(var_b2)
    sb1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    big_a = 6.0 + 8.0 / sb1 * (2.0 / sb1 + F.sqrt(1.0 + 4.0 / (sb1 * sb1)))
    denom = 1.0 + x * F.sqrt(2.0 / (big_a - 4.0))
    z2 = (1.0 - 2.0 / (9.0 * big_a) - F.cbrt((1.0 - 2.0 / big_a) / denom)) / F.sqrt(2.0 / (9.0 * big_a))
    k2 = z1 * z1 + z2 * z2
    ok = (F.col("n") >= 8) & F.col("g1").isNotNull() & F.col("g2").isNotNull() & (denom != 0)
    stat = F.when(ok, k2)
    out = m.select(*keys, "n", stat.alias("statistic")).withColumn(
        "p_value", F.when(F.col("statistic").isNotNull(), F.exp(-F.col("statistic") / 2.0))
    )
    return out


def _one_way_anova(z: DataFrame, value: str, group: str, keys: list[str]) -> DataFrame:
    """One-way F statistic per ``keys`` over the groups of ``group``."""
    g = z.groupBy(*keys, group).agg(
        F.count(value).alias("_ni"), F.avg(value).alias("_mi"), F.var_samp(value).alias("_vi")
    )
    tot = g.groupBy(*keys).agg(
        F.sum("_ni").alias("N"),
        F.count(F.lit(1)).alias("k"),
        (F.sum(F.col("_ni") * F.col("_mi")) / F.sum("_ni")).alias("_grand"),
        F.collect_list(F.struct("_ni", "_mi")).alias("_groups"),
        F.sum(F.coalesce((F.col("_ni") - 1) * F.col("_vi"), F.lit(0.0))).alias("_within"),
    )
    between = F.aggregate(
        "_groups", F.lit(0.0), lambda acc, s: acc + s["_ni"] * F.pow(s["_mi"] - F.col("_grand"), 2)
    )
    dfb = F.col("k") - 1
    dfw = F.col("N") - F.col("k")
    f = F.when((dfb > 0) & (dfw > 0) & (F.col("_within") > 0), (between / dfb) / (F.col("_within") / dfw))
    return tot.select(*keys, F.col("N").alias("n"), f.alias("statistic"), dfb.alias("_d1"), dfw.alias("_d2")).withColumn(
        "p_value", dist.f_pvalue("statistic", "_d1", "_d2")
    ).drop("_d1", "_d2")


def levene_test(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Levene's test of equal variances, centred on each group's median.

    Medians are exact (``exact_quantiles``) and joined back on the group key;
    the F test on absolute deviations then needs two aggregate levels.
    Output: n, statistic, p_value.
    """
    d, keys = df, list(by)
    d = d.where(F.col(value).isNotNull())
    med = exact_quantiles(d, value, (0.5,), [*keys, group], names=("_med",))
    z = d.join(med, [*keys, group]).select(
        *keys, group, F.abs(F.col(value).cast("double") - F.col("_med")).alias("_z")
    )
    return _one_way_anova(z, "_z", group, keys)


def mann_whitney(df: DataFrame, value: str, group: str, first, second, by: Sequence[str] = ()) -> DataFrame:
    """Mann-Whitney U of the ``first`` sample against ``second``, two-sided.

    Ties get midranks: rows are counted per distinct value, and a running count
    over the sorted distinct values gives each value's rank range. The p-value
    is the normal approximation with tie and continuity corrections.
    Output: n1, n2, statistic (U of ``first``), p_value.
    """
    d, keys = df, list(by)
    d = d.where(F.col(value).isNotNull() & F.col(group).isin(first, second))
    counts = d.groupBy(*keys, value).agg(
        F.count(F.when(F.col(group) == F.lit(first), F.lit(1))).alias("_a"),
        F.count(F.when(F.col(group) == F.lit(second), F.lit(1))).alias("_b"),
    ).withColumn("_t", F.col("_a") + F.col("_b"))
    if by:
        ranked = running_sum_within(counts, keys, [F.col(value)], "_t", "_end")
    else:
        ranked = running_sum(counts, [F.col(value)], "_t", "_end")
    midrank = F.col("_end") - F.col("_t") + (F.col("_t") + 1) / 2.0
    agg = ranked.groupBy(*keys).agg(
        F.sum("_a").alias("n1"),
        F.sum("_b").alias("n2"),
        F.sum(F.col("_a") * midrank).alias("_r1"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_ties"),
    )
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    big_n = n1 + n2
    u1 = F.col("_r1") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1) - F.col("_ties") / (big_n * (big_n - 1))))
    z = (F.abs(u1 - n1 * n2 / 2.0) - 0.5) / sigma
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    out = agg.select(*keys, "n1", "n2", F.when(ok, u1).alias("statistic"), F.when(ok & (sigma > 0), z).alias("_z"))
    # A negative z means |U - mean| < 0.5: the corrected two-sided p-value is capped at 1.
    p = F.when(F.col("_z") < 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), dist.normal_pvalue("_z")))
    out = out.withColumn("p_value", F.when(F.col("_z").isNotNull(), p))
    return out.drop("_z")


def chi_square_2x2(df: DataFrame, row: str, col: str, by: Sequence[str] = (), yates: bool = True) -> DataFrame:
    """Chi-square test of independence for a 2 x 2 table of row counts.

    ``row`` and ``col`` are boolean-like; cells are counted with conditional
    counts in one aggregate. Yates' correction moves each |O - E| by at most
    0.5. Output: n, statistic, p_value; null when an expected count is 0.
    """
    d, keys = df, list(by)
    r = F.col(row).cast("boolean")
    c = F.col(col).cast("boolean")
    ok_rows = r.isNotNull() & c.isNotNull()
    cells = d.groupBy(*keys).agg(
        F.count(F.when(ok_rows & r & c, 1)).alias("o11"),
        F.count(F.when(ok_rows & r & ~c, 1)).alias("o10"),
        F.count(F.when(ok_rows & ~r & c, 1)).alias("o01"),
        F.count(F.when(ok_rows & ~r & ~c, 1)).alias("o00"),
    )
    n = F.col("o11") + F.col("o10") + F.col("o01") + F.col("o00")
    r1 = F.col("o11") + F.col("o10")
    r0 = F.col("o01") + F.col("o00")
    c1 = F.col("o11") + F.col("o01")
    c0 = F.col("o10") + F.col("o00")
    shift = 0.5 if yates else 0.0
    terms = []
    for o, rr, cc in (("o11", r1, c1), ("o10", r1, c0), ("o01", r0, c1), ("o00", r0, c0)):
        e = rr.cast("double") * cc.cast("double") / n
        dev = F.greatest(F.abs(F.col(o) - e) - shift, F.lit(0.0))
        terms.append(dev * dev / e)
    ok = (r1 > 0) & (r0 > 0) & (c1 > 0) & (c0 > 0)
    stat = F.when(ok, terms[0] + terms[1] + terms[2] + terms[3])
    out = cells.select(*keys, n.alias("n"), stat.alias("statistic")).withColumn(
        "p_value", dist.chi2_1df_pvalue("statistic")
    )
    return out


def _tukey_groups(df: DataFrame, value: str, group: str, alpha: float) -> tuple[DataFrame, Column, Column]:
    """Size and mean per group, the pooled variance within groups, and the
    studentized-range quantile for them. The data are read once."""
    v = F.col(value).cast("double")
    g = materialize(df.where(v.isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(v).alias("_n"), F.avg(v).alias("_m"), F.var_samp(v).alias("_v")
    ))
    pooled = g.agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_n").alias("_N"),
        F.sum(F.coalesce((F.col("_n") - 1) * F.col("_v"), F.lit(0.0))).alias("_ss"),
    ).select(
        "_k",
        (F.col("_N") - F.col("_k")).alias("_dfw"),
        F.try_divide(F.col("_ss"), (F.col("_N") - F.col("_k")).cast("double")).alias("_mse"),
    ).withColumn("_q", dist.studentized_range_q(F.lit(1.0 - alpha), F.col("_k"), F.col("_dfw")))
    return g, pooled.select("_mse").scalar(), pooled.select("_q").scalar()


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """All pairwise Tukey HSD comparisons (Tukey-Kramer intervals).

    Group moments are one aggregate; the pooled within-group variance and the
    studentized-range quantile are computed once on the k-row group table,
    which is then paired with itself on group1 < group2: k is the number of
    groups, so the pairing is the size of the output, not of the data.
    """
    g, mse, q = _tukey_groups(df, value, group, alpha)
    a = g.select(F.col(group).alias("group1"), F.col("_n").alias("_n1"), F.col("_m").alias("_m1"))
    b = g.select(F.col(group).alias("group2"), F.col("_n").alias("_n2"), F.col("_m").alias("_m2"))
    pairs = a.join(b, F.col("group1") < F.col("group2"))
    half = q * F.sqrt(mse / 2.0 * (1.0 / F.col("_n1") + 1.0 / F.col("_n2")))
    diff = F.col("_m2") - F.col("_m1")
    return pairs.select(
        "group1", "group2",
        diff.alias("meandiff"),
        (diff - half).alias("lower"),
        (diff + half).alias("upper"),
        ((diff - half > 0) | (diff + half < 0)).alias("reject"),
    )


def tukey_intervals(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Mean of each group with its comparison interval: two groups differ where
    their intervals are apart (exactly so for groups of equal size).

    Half-widths are chosen so that those of two groups add up, as nearly as
    unequal sizes allow, to the half-width of their Tukey-Kramer interval.
    They are null for a single group and without variance within groups.
    Output: ``group``, n, mean, lower, upper.
    """
    g, mse, q = _tukey_groups(df, value, group, alpha)
    one = g.select(F.col(group), F.col("_n").alias("n"), F.col("_m").alias("mean"))
    other = g.select(F.col(group).alias("_other"), F.col("_n").alias("_n2"))
    pairs = one.join(other, F.col(group) != F.col("_other"), "left")
    apart = q * F.sqrt(mse / 2.0 * (1.0 / F.col("n") + 1.0 / F.col("_n2")))
    sums = materialize(pairs.groupBy(group, "n", "mean").agg(F.sum(apart).alias("_s"), F.count("_n2").alias("_others")))
    # Every pair is in the sums of both its groups.
    total = sums.agg((F.sum("_s") / 2.0).alias("_t")).scalar()
    others = F.col("_others")
    half = F.when(others == 1, F.col("_s") / 2.0).when(
        others > 1, (others * F.col("_s") - total) / (others * (others - 1))
    )
    return sums.select(group, "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line y = intercept + slope * x with r, slope standard error
    and the two-sided p-value of slope = 0 on n - 2 degrees of freedom.

    Built on the ``regr_*`` aggregates (centred sums of squares), so it is one
    partial/final aggregate. Undefined values (n < 3, constant x or y) are null.
    """
    d, keys = df, list(by)
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    m = d.groupBy(*keys).agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_slope(yc, xc).alias("_slope"),
        F.regr_intercept(yc, xc).alias("_icpt"),
    )
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    resid = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    stderr = F.sqrt(resid / ((F.col("n") - 2) * F.col("_sxx")))
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    out = m.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"),
        F.when(ok, stderr).alias("stderr"),
    )
    t = F.when(F.col("stderr") > 0, F.col("slope") / F.col("stderr")).when(F.col("stderr") == 0, F.lit(float("inf")))
    out = out.withColumn("p_value", F.when(F.col("stderr").isNotNull(), dist.t_pvalue(t, F.col("n") - 2)))
    return out
