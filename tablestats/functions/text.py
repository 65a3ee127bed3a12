"""Text mining expressions: ratings in prose, web-server log lines, words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating written as a number over ten, such as "13/10" or "12.5/10".
RATING_PATTERN = r"([0-9]+(?:\.[0-9]+)?)/10"

# One Common Log Format line with an anonymous user, a protocol and a byte
# count; groups are host, time, zone, method, path, status, bytes.
ACCESS_LOG_PATTERN = (
    r'^(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)\z'
)

# Separators for words: runs of ASCII white space or ASCII punctuation.
WORD_SEPARATORS = r"""[\s!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]+"""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_rating(text) -> Column:
    """The number of the leftmost ``n/10`` in a text, or null when there is none."""
    t = _col(text)
    return F.when(t.rlike(RATING_PATTERN), F.regexp_extract(t, RATING_PATTERN, 1).try_cast("double"))


def log_host(line) -> Column:
    """Host of a well-formed log line, else null."""
    l = _col(line)
    return F.when(l.rlike(ACCESS_LOG_PATTERN), F.regexp_extract(l, ACCESS_LOG_PATTERN, 1))


def log_bytes(line) -> Column:
    """Bytes sent of a well-formed log line as a long; null if malformed or beyond 64 bits."""
    l = _col(line)
    return F.when(l.rlike(ACCESS_LOG_PATTERN), F.regexp_extract(l, ACCESS_LOG_PATTERN, 7).try_cast("bigint"))


def log_time(line) -> Column:
    """Instant of a well-formed log line, its zone offset applied; null if it is no valid time."""
    l = _col(line)
    stamp = F.concat_ws(" ", F.regexp_extract(l, ACCESS_LOG_PATTERN, 2), F.regexp_extract(l, ACCESS_LOG_PATTERN, 3))
    return F.when(l.rlike(ACCESS_LOG_PATTERN), F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss xx")))


def words(text) -> Column:
    """Array of lower-cased words; may hold empty strings that callers drop."""
    # Some letters have another lower case at the end of a word, so words are split first.
    return F.transform(F.split(_col(text), WORD_SEPARATORS), F.lower)
