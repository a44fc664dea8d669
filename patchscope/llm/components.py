"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.storage import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Every ``a`` with its neighbours ``b`` and the smallest of them all, itself included, as ``least``.

    The minimum combines before the shuffle and the join meets one row for each
    ``a``, so that a node with very many links needs no large group.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each linked number: ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``, without nulls; direction,
    repeats and links of a node with itself don't matter. Alternates large-star
    and small-star steps until nothing changes; each round is a written table.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_smallest(large)
        links = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                      .union(small.select("a", "least")).where("a <> b").distinct(), "links")
