"""Connected components of a list of links, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links of a node to
    itself don't matter.  Returns ``node`` and ``component`` for all nodes but the least
    of each component.  No component is gathered in one place, and each round is written
    to shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.withColumnsRenamed({"a": "node", "b": "component"})
        before = now
