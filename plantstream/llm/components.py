"""Connected components of large graphs, without ever holding a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node reachable.

    Each round hangs neighbours on their smallest neighbour, first the larger ones and then the
    smaller ones, until every component is a star. That takes about the logarithm of its size.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = checkpointed(links.where("a <> b").select(*ordered).distinct())
    state = None
    while (now := _state(links)) != state:
        state = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(moved.unionAll(least.select("a", F.col("low").alias("b"))).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)


def _state(links: DataFrame) -> tuple:
    """The number of links and a sum of their hashes; equal for equal links."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(hashed)).first())
