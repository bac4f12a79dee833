"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node of ``edges(a long, b long)``.

    In each round every node merges into its smallest neighbour, which at least halves the nodes that still have
    edges, so the number of rounds grows with the logarithm of the graph's size. All rounds are joins and sums; a node
    with very many edges is reduced to one row per task before the shuffle. Loops, repeated edges and edges with a null
    end are allowed; the latter are left out, and a node without another edge has no row in the result.
    """
    rounds = []
    while True:
        edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a < b").distinct(), "graph-edges")
        if edges.isEmpty():
            break
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("parent")).union(edges.select("b", "a"))
        parents = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("parent"))
        rounds.append(parents)
        edges = (edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("new_a")), "a")
                 .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("new_b")), "b")
                 .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for parents in rounds[1:]:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        found = found.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"))
    return found.select("node", F.col("parent").alias("root"))
