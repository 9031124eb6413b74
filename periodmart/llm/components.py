"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodmart.llm.tables import settled


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches.

    ``links`` has two columns of one type, ``a`` and ``b``.  Returns ``node``
    and ``root`` for every node that is not its own root.  Each round points a
    node's larger and then its smaller neighbours at the smallest of them,
    until all components are stars.  No neighbour list is ever collected, so
    a node may have any number of links.
    """
    edges = settled(_ordered(links))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger = _ordered(larger)
        least = larger.groupBy("b").agg(F.min("a").alias("least"))
        smaller = larger.join(least, "b")
        edges = settled(_ordered(
            smaller.select("a", F.col("least").alias("b")).unionByName(smaller.select("b", F.col("least").alias("a")))
        ))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link between two different nodes once, the smaller node first."""
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
