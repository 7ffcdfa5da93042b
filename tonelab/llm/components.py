"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelab.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("a"), F.least("node", "least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    joined = down.join(least, "node")
    return (joined.where("near <> least").select(F.col("near").alias("a"), F.col("least").alias("b"))
            .union(least.select("node", "least")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of a two-column link table; the component is its smallest node.

    Each round leaves every component's nodes nearer to its smallest node, with
    no node ever gathering its neighbours in one place; the number of rounds
    grows with the logarithm of the longest chain.  Rounds are written to the
    shared checkpoint folder.
    """
    now = stored(links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                             F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return now.toDF("node", "component").union(now.select("b", "b").distinct())
        before = state
        now = stored(_small_star(_large_star(now)), "links")
