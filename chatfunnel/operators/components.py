"""Connected components of a graph held as a table of edges.

Each round turns the edges into stars around ever smaller nodes: first every
node's larger neighbours move to its smallest neighbour, then its smaller ones
do. The number of rounds grows with the logarithm of the graph's size, also for
long chains in any order of ids. All steps are joins and `min` aggregations, so
a node with very many edges is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that is linked to a smaller one.

    ``component`` is the smallest node reachable. Smallest nodes themselves,
    loops and edges with a null end have no row.
    """
    pairs = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("a").alias("b"), F.col("b").alias("a")))
        lowest = both.groupBy(F.col("a").alias("b")).agg(F.least("a", F.min("b")).alias("low"))
        pairs = pairs.join(lowest, "b").select("a", F.col("low").alias("b")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        moved = pairs.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
