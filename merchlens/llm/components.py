"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchlens.session import checkpointed


def _hubs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))


def _settled(links: DataFrame) -> bool:
    """Whether every node either has a single link, to a smaller node, or is only linked to."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    roles = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("links"))
    return roles.where("ups > 0 and links > 1").agg(F.count(F.lit(1))).first()[0] == 0


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Each round points every node's larger neighbours, then its smaller ones, at
    the smallest node known nearby, so chains shorten quickly and the link table
    never grows.  Rounds end when all links lead straight to smallest nodes.  Links of a node to itself
    and null ends are ignored.
    """
    links = checkpointed(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))).distinct()
    )
    while not _settled(links):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_hubs(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lows = _hubs(large)
        small = (
            large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lows.select("a", F.col("low").alias("b")))
            .where("a != b").distinct()
        )
        links = checkpointed(small)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
