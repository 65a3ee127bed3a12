"""Ranking the nodes of a weighted, directed network by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import materialize


def link_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4, steps: int = 4) -> DataFrame:
    """``node`` and ``rank`` of every node in ``links`` (``source``, ``target``, ``weight``), ranks adding up to 1.

    A node's rank is what the sources of its links pass on, each its own rank in
    proportion to the links' weights, times ``damping``; the rest, and the rank of
    nodes without links of their own, goes to all nodes alike. That common part
    only scales the result, so it is left out until the end and a step is one join
    and one sum. If a step changes no value by more than a share of ``tolerance``, none is
    off by more than ``tolerance * damping / (1 - damping)``. ``steps`` are taken between two
    such tests.
    """
    sent = links.groupBy("source").agg(F.sum("weight").alias("sent"))
    shares = materialize(links.join(sent, "source").select("source", "target", (damping * F.col("weight") / F.col("sent")).alias("share")))
    nodes = materialize(shares.select(F.explode(F.array("source", "target")).alias("node")).distinct())
    values = nodes.withColumn("value", F.lit(1.0))
    while True:
        for _ in range(steps):
            before = values
            passed = shares.join(values.withColumnRenamed("node", "source"), "source")
            got = passed.groupBy(F.col("target").alias("node")).agg(F.sum(F.col("value") * F.col("share")).alias("got"))
            values = nodes.join(got, "node", "left").select("node", (1 + F.coalesce("got", F.lit(0.0))).alias("value"))
        last = before.select("node", F.col("value").alias("before"))
        both = materialize(values.join(last, "node"))
        values = both.select("node", "value")
        total, change = both.agg(F.sum("value"), F.max(F.abs(F.col("value") - F.col("before")) / F.col("value"))).first()
        if total is None or change <= tolerance:
            return values.select("node", (F.col("value") / F.lit(total or 1.0)).alias("rank"))
