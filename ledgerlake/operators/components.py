"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored


def star_step(links: DataFrame, large: bool) -> DataFrame:
    """Point the larger (or the smaller) neighbours of every node at its smallest neighbour."""
    if large:
        links = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    met = links.join(least, "high")
    if large:
        met = met.where("low > high").select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
    else:
        met = met.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
    return met.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two columns of ids, in any order; self-links and repeats do not matter.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "links")
    mark = None
    while True:
        links = stored(star_step(star_step(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == mark or not now[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        mark = now
