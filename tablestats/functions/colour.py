"""sRGB to CIELAB (D65 white point) as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# sRGB (linear) to CIE XYZ matrix rows, D65.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
# D65 reference white X, Y, Z.
WHITE_D65 = (0.95047, 1.0, 1.08883)


def _linearize(c: Column) -> Column:
    return F.when(c > 0.04045, F.pow((c + 0.055) / 1.055, 2.4)).otherwise(c / 12.92)


def _f(t: Column) -> Column:
    return F.when(t > 0.008856, F.cbrt(t)).otherwise(7.787 * t + 16.0 / 116.0)


def lab_from_rgb(r, g, b, scale: float = 255.0) -> tuple[Column, Column, Column]:
    """(L, a, b) columns from channel columns in [0, scale]; a null channel gives nulls."""
    chans = [(F.col(c) if isinstance(c, str) else c).cast("double") / scale for c in (r, g, b)]
    lin = [_linearize(c) for c in chans]
    xyz = [
        (row[0] * lin[0] + row[1] * lin[1] + row[2] * lin[2]) / white
        for row, white in zip(RGB_TO_XYZ, WHITE_D65)
    ]
    fx, fy, fz = (_f(t) for t in xyz)
    return 116.0 * fy - 16.0, 500.0 * (fx - fy), 200.0 * (fy - fz)
