"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from growthlens.llm.storage import RunFolder


def connected_components(links: DataFrame, folder: RunFolder) -> DataFrame:
    """Return ``node, component`` for every node of `links` (columns ``a, b``).

    The component is its smallest node. Each round points every node at the smallest node
    it knows of and hands that on to its neighbours (the large-star and small-star steps of
    Kiveris et al., 2014), so the number of rounds grows with the logarithm of the longest
    chain. A node with very many neighbours is spread by Spark's partial aggregation.
    """
    links = folder.keep(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    turn, before = 0, None
    while True:
        turn += 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(small_least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                                     F.col("m").alias("b"))
                 .union(small_least.select("a", F.col("m").alias("b"))).distinct())
        links = folder.keep(small, f"links-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    parents = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = parents.select(F.col("component").alias("node"), "component").distinct()
    return parents.union(roots)
