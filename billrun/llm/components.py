"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billrun.llm.common import settle


def _closer(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then every node itself, move to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("n"), F.least("a", "low").alias("low"))
    star = (
        both.join(least, both.a == least.n).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )
    below = star.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "n")
    moved = star.join(below, star.a == below.n)
    return (
        moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        .union(below.select("n", "low"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node id it can reach.

    ``links`` holds two long columns, in either direction and with repeats.
    Returns ``node`` and ``root``, one row per node with a link to another.
    Each round contracts the graph (alternating large and small stars), so the
    number of rounds grows with the logarithm of the longest chain; each round's
    links are written to the shared folder.  No node's neighbours are ever
    gathered in one place: they are only compared with their minimum.
    """
    a, b = links.columns
    links = settle(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        mark = now
        links = settle(_closer(links), "links")
