"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the least node it is connected to.

    Each round first links the greater neighbours of every node to its least neighbour, then
    the smaller ones, until every component is a star around its least node. The number of
    rounds grows with the logarithm of the size, and no node's neighbours are ever collected.
    """
    pair = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges, before = stored(pair.filter("node <> root").distinct(), "component-links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("root").alias("component")).union(
                edges.select(F.col("root"), F.col("root")).distinct()
            )
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.filter("node <> root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").filter("root <> least").select(F.col("root").alias("node"), "least")
        edges = stored(smaller.union(least).toDF("node", "root").distinct(), "component-links")
