"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has columns a and b; loops and repeats are ignored. Returns (node,
    root), roots included. Rounds of large-star and small-star steps hang each
    node under its smallest neighbour until every component is one star; the
    number of rounds grows with the logarithm of the longest path. Each round
    is a minimum per node and a join, so a node with very many links is summed
    up before the shuffle and its join can be split.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where("a <> b").select(*ordered).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
