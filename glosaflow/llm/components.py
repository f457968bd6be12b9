"""Connected components by alternating star contractions.

Each round hangs the larger neighbours of every node on its smallest neighbour,
then does the same for smaller neighbours. Components become stars around
their smallest node after a number of rounds near the logarithm of the longest
path. A node's smallest neighbour comes from an aggregation, combined before
the shuffle, and returns by a join that adaptive execution can split, so a node
with very many neighbours needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glosaflow.llm.stored import stored


def _hung(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with ``low``, the smallest among a and all its neighbours b."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").withColumn("low", F.least("a", "low"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge.

    ``edges`` has two columns a and b of one type; direction and repeats don't
    matter. Nodes linked only to themselves are left out.
    """
    def state(e: DataFrame):
        return e.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select("b", "a"))
        large = _hung(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _hung(large)
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .union(small.where("b <> low").select("b", "low")).distinct(), "components")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
