"""Great-circle distance as a native expression.

The half-versine (sin²) form is used instead of the cosine form, which loses
all precision for points a few centimetres apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Distance between two points given in degrees, in the unit of ``radius``."""
    rad = math.pi / 180.0
    p1 = _col(lat1) * rad
    p2 = _col(lat2) * rad
    dphi = (_col(lat2) - _col(lat1)) * rad
    dlmb = (_col(lon2) - _col(lon1)) * rad
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push h a hair above 1 for antipodal points. A missing point stays null, which least() would skip.
    return 2 * radius * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """3-D unit vector of a point on the sphere; no pole or date-line cases."""
    rad = math.pi / 180.0
    p = _col(lat) * rad
    l = _col(lon) * rad
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)
