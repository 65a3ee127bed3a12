"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablestats.operators.ranking import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (``a``, ``b``) to one node of its component: ``node``, ``root``.

    Each round moves every node to its smallest neighbour and contracts the
    links accordingly, until none is left. Minima are partial aggregates, so a
    node with very many links is no single task's work. Repeated links and
    links from a node to itself do no harm; no links give an empty table.
    """
    left = materialize(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        moved = materialize(moved.select("node", F.least("node", "least").alias("root")))
        if roots is None:
            roots = moved
        else:
            step = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            roots = materialize(roots)
        of_a = moved.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = moved.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        joined = left.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
        left = materialize(joined.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
