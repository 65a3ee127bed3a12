"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves to even on the binary value.

    ``rint(x * 10^d) / 10^d`` matches NumPy's rounding; Spark's ``round`` and
    ``bround`` work on the decimal expansion and disagree on values such as
    7.125 and 1.015.
    """
    scale = float(10 ** digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c * scale) / scale


def nan_to_null(col) -> Column:
    """NaN becomes null, so that it neither spreads through sums nor sorts high."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))
