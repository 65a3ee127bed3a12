"""Column expressions. Everything here is native Spark SQL, except the
p-value helpers in ``distributions``, which run on aggregated rows only."""
