"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in ``links`` (two
    long columns, ``a`` and ``b``) except those smallest ones.

    Alternates the large-star and small-star steps of Kiveris et al. until nothing changes: each
    hangs the neighbours of a node on the smallest of them. Links only ever move to smaller nodes,
    and the rounds grow with the logarithm of a component's size, not with its diameter.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    before = None
    while (now := fingerprint(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = saved(large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                                    .otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                      .distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())
