"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.corpus import staged


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with m, the least neighbour of u or u itself."""
    least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """Least reachable node of every node of ``edges`` (u, v): node, root.

    Each round links a node's larger neighbours, then its smaller ones, to its least neighbour, and is
    written before the next one starts. The number of rounds grows with the logarithm of the size.
    Self-loops and repeated edges do no harm; an empty graph gives no rows.
    """
    current = staged(edges.select("u", "v").where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(
                F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root")
            )
        before = state
        both = current.union(current.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        )
        small = _with_least(down.distinct())
        links = small.select("v", "m").union(small.select("u", "m")).toDF("u", "v")
        current = staged(links.where("u <> v").distinct(), "edges")
