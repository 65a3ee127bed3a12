"""Web-server access logs: parsing Common Log Format lines and relating each
host's request count to its bytes transferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import log_bytes, log_host, log_time
from ..operators.ranking import running_sum_within
from ..operators.summaries import pearson_r
from ..tables import load


def parse_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """(hostname, bytes) of well-formed lines; malformed lines, '-' bytes,
    named users, trailing text and byte counts beyond 64 bits are dropped."""
    return lines.select(log_host(column).alias("hostname"), log_bytes(column).alias("bytes")).where(
        F.col("hostname").isNotNull() & F.col("bytes").isNotNull()
    )


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host name and bytes sent of every well-formed log line."""
    return parse_lines(load(spark, data_dir, "access_log"))


PARSE_ACCESS_LOG_SQL = r"""
SELECT regexp_extract(value, '^(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)$', 1) AS hostname,
       TRY_CAST(regexp_extract(value, '^(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)$', 7) AS BIGINT) AS bytes
FROM access_log
WHERE regexp_full_match(value, '(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)')
  AND TRY_CAST(regexp_extract(value, '^(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)$', 7) AS BIGINT) IS NOT NULL
"""


def host_stats(parsed: DataFrame) -> DataFrame:
    """Requests and total bytes per host (a hash aggregate; hot hosts reduce map-side)."""
    return parsed.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("request_count"), F.sum("bytes").alias("total_bytes")
    )


def host_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and total bytes per host of the well-formed log lines."""
    return host_stats(parse_access_log(spark, data_dir))


HOST_REQUEST_STATS_SQL = f"""
SELECT hostname, count(*) AS request_count, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY hostname
"""


def correlate_hosts(stats: DataFrame) -> DataFrame:
    """n_hosts, r and r² between request count and total bytes over hosts."""
    r = pearson_r("request_count", "total_bytes")
    return stats.agg(F.count(F.lit(1)).alias("n_hosts"), r.alias("r")).withColumn("r2", F.col("r") * F.col("r"))


def log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between each host's requests and its bytes."""
    return correlate_hosts(host_request_stats(spark, data_dir))


LOG_CORRELATION_SQL = f"""
SELECT count(*) AS n_hosts,
       CASE WHEN count(*) >= 2 AND stddev_pop(request_count) > 0 AND stddev_pop(total_bytes) > 0
            THEN corr(request_count, total_bytes) END AS r,
       CASE WHEN count(*) >= 2 AND stddev_pop(request_count) > 0 AND stddev_pop(total_bytes) > 0
            THEN corr(request_count, total_bytes) ^ 2 END AS r2
FROM ({HOST_REQUEST_STATS_SQL})
"""


def sessions(requests: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Group each host's requests (``hostname``, ``time``, ``bytes``) into visits.

    A visit ends after more than ``pause_minutes`` without a request. Requests
    are first added up per host and half pause: requests of one such slot are
    never more than a pause apart, so only slots need to be put in order. A
    running count over range partitions then numbers the visits, so that a
    host with very many requests is never sorted in one task.
    """
    pause = pause_minutes * 60
    seconds = F.unix_seconds("time")
    slots = requests.groupBy("hostname", F.floor(seconds / (pause / 2)).alias("slot")).agg(
        F.min(seconds).alias("first"), F.max(seconds).alias("last"),
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"),
    )
    # The request before a slot's first lies in one of the two slots before it, or more than a pause away. So stretches
    # of slots are looked at apart, each with the two slots before it, and a busy host is spread over many tasks.
    stretch = lambda slot: F.floor(slot / 100)
    placed = slots.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch(F.col("slot")), stretch(F.col("slot") + 2)))))
    before = F.lag("last").over(Window.partitionBy("hostname", "stretch").orderBy("slot"))
    # Requests of unknown hosts are not taken for one visitor's.
    goes_on = F.col("hostname").isNotNull() & (F.col("first") - before <= pause)
    marked = placed.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    marked = marked.where(F.col("stretch").eqNullSafe(stretch(F.col("slot")))).drop("stretch")
    numbered = running_sum_within(marked, ["hostname"], [F.col("slot")], "starts", "visit")
    return numbered.groupBy("hostname", "visit").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("total_bytes"),
    ).drop("visit")


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits to the web server: requests of a host with no pause above 30 minutes."""
    lines = load(spark, data_dir, "access_log")
    requests = lines.select(
        log_host("value").alias("hostname"), log_time("value").alias("time"), log_bytes("value").alias("bytes")
    )
    return sessions(requests.dropna())


HOST_SESSIONS_SQL = r"""
WITH l AS (
  SELECT regexp_extract(value, '^(\S+) - - \[(\S+) ([+-][0-9]+)\] "([A-Z]+) (\S+) HTTP/[0-9]\.[0-9]" ([0-9]+) ([0-9]+)$',
                        ['host', 'at', 'zone', 'method', 'path', 'status', 'bytes']) AS g
  FROM access_log),
r AS (
  SELECT g.host AS hostname, TRY_CAST(g.bytes AS BIGINT) AS bytes,
         try_strptime(g.at || ' ' || g.zone, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMPTZ AT TIME ZONE 'UTC' AS t
  FROM l WHERE g.host <> ''),
s AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM r WHERE t IS NOT NULL AND bytes IS NOT NULL WINDOW w AS (PARTITION BY hostname ORDER BY t)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY hostname ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM s)
SELECT hostname, min(t) AS session_start, max(t) AS session_end, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM v GROUP BY hostname, visit
"""


REQUEST_PATTERN = r'^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([A-Z]+) ([^ ]+)(?: ([^ ]+))?" ([0-9]{3}) (-|[0-9]+)\z'


def typed_requests(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every log line as a typed request, with ``reason``: why the line can't be read, null for a sound one.

    ``line`` keeps the text. User names and byte counts of '-' and an absent protocol are null.
    """
    part = lambda n: F.regexp_extract(column, REQUEST_PATTERN, n)
    stamped = F.when(part(4).rlike(r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"), part(4))
    read = lines.select(
        F.col(column).alias("line"),
        F.col(column).rlike(REQUEST_PATTERN).alias("_whole"),
        part(1).alias("hostname"),
        F.nullif(part(3), F.lit("-")).alias("user_name"),
        F.try_to_timestamp(stamped, F.lit("dd/MMM/yyyy:HH:mm:ss xx")).alias("request_time"),
        part(5).alias("method"),
        part(6).alias("path"),
        F.nullif(part(7), F.lit("")).alias("protocol"),
        part(8).try_cast("int").alias("status"),
        part(9).alias("_bytes"),
    )
    size = F.nullif("_bytes", F.lit("-")).try_cast("bigint")
    reason = (
        F.when(~F.coalesce("_whole", F.lit(False)), "not a log line")
        .when(F.col("request_time").isNull(), "no valid time")
        .when((F.col("_bytes") != "-") & size.isNull(), "too many bytes")
    )
    return read.withColumn("bytes", size).withColumn("reason", reason).drop("_whole", "_bytes")


def accepted_requests(lines: DataFrame) -> DataFrame:
    """The requests of all readable lines; repeated lines stay repeated."""
    return typed_requests(lines).where("reason IS NULL").drop("line", "reason")


def write_access_log_table(lines: DataFrame, out: str, rejected: str) -> None:
    """Write the requests to ``out`` and every unreadable line, with the reason, to ``rejected``; both are replaced."""
    accepted_requests(lines).write.mode("overwrite").parquet(out)
    typed_requests(lines).where("reason IS NOT NULL").select("line", "reason").write.mode("overwrite").parquet(rejected)


ACCESS_LOG_TABLE_SQL = r"""
WITH l AS (SELECT unnest(regexp_split_to_array(value, '\r\n|\r|\n')) AS line FROM access_log),
g AS (SELECT regexp_extract(line, '^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "([A-Z]+) ([^ ]+)( [^ ]+)?" ([0-9]{3}) (-|[0-9]+)$',
                            ['host', 'ident', 'who', 'at', 'method', 'path', 'protocol', 'status', 'size']) AS g FROM l)
SELECT g.host AS hostname, nullif(g.who, '-') AS user_name,
       CAST(try_strptime(g.at, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS request_time,
       g.method AS method, g.path AS path, nullif(ltrim(g.protocol), '') AS protocol,
       CAST(g.status AS INTEGER) AS status, TRY_CAST(nullif(g.size, '-') AS BIGINT) AS bytes
FROM g WHERE g.host <> '' AND try_strptime(g.at, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
         AND (g.size = '-' OR TRY_CAST(g.size AS BIGINT) IS NOT NULL)
"""
