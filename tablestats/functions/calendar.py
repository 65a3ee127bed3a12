"""Calendar columns that do not depend on the session time zone.

Epoch seconds are turned into UTC dates and hours by integer arithmetic, and
zone-less timestamps are measured against a zone-less epoch, so a job gives
the same answer whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp literal."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(text) -> Column:
    """Whole epoch seconds from a string column; null unless it is an integer in the years 1 to 9999."""
    seconds = _col(text).try_cast("bigint")
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def utc_date(seconds) -> Column:
    """UTC calendar day of whole epoch seconds."""
    days = F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(seconds) -> Column:
    """Start of the UTC hour holding epoch seconds, as TIMESTAMP_NTZ."""
    s = _col(seconds)
    return F.timestamp_add("SECOND", s - F.pmod(s, F.lit(3600)), epoch_ntz())


def ntz_epoch_seconds(ts) -> Column:
    """Fractional seconds since 1970 of a zone-less timestamp, read as UTC."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts)) / 1e6


def floor_minutes(ts, minutes: int) -> Column:
    """Zone-less timestamp truncated down to a multiple of ``minutes`` since midnight."""
    micros = F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))
    step = minutes * 60 * 1_000_000
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(step)), epoch_ntz())


def compact_date(text) -> Column:
    """Date from ``yyyyMMdd`` text; null when it does not parse."""
    return F.try_to_date(_col(text), "yyyyMMdd")


def year_month(date) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def is_weekend(date) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(date)) >= 5


def iso_year(date) -> Column:
    """ISO week-numbering year: 2012-12-31 belongs to 2013."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date) -> Column:
    """ISO week number, 1 to 53."""
    return F.weekofyear(_col(date)).cast("int")
