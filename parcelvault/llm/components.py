"""Connected components of links between numbered nodes, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.llm.tables import saved


def _stars(links: DataFrame) -> DataFrame:
    """Link every node to the least of itself and its neighbours: large stars, then small ones.

    links: (a, b) with a > b.  A node with very many links is one row on one
    side of the join, whose other side Spark may split.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    joined = large.join(least, "a")
    small = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has links; root is the least node reachable, itself included.

    links: (a, b), in any direction, repeats allowed.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        links, before = saved(_stars(links), "links"), now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
