"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.runtime import cut_lineage


def _nearest_smallest(edges: DataFrame, upper: bool) -> DataFrame:
    """Hook neighbours to the smallest node in reach: the larger ones, or the smaller ones."""
    if upper:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    joined = edges.join(least, "a")
    if upper:
        hooked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hooked = (joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(least.select("a", F.col("least").alias("b"))))
    return hooked.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of ids, either order).

    A component is named by its smallest node. Each round hooks all nodes to
    the smallest neighbour of their neighbourhood, in both directions, which
    ends after a number of rounds that grows with the logarithm of the
    longest path. Only two sums a round reach the driver, never edges. Edges
    from a node to itself and repeated edges change nothing; such a node
    alone does not appear.
    """
    x, y = (F.col(c) for c in edges.columns[:2])
    links = cut_lineage(edges.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .where("a != b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = cut_lineage(_nearest_smallest(_nearest_smallest(links, upper=True), upper=False))
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
