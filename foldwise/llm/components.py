"""Connected components of a graph of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it reaches) for each node of ``links`` (``a``, ``b``).

    Each round first ties the larger neighbours of every node to its smallest
    one, then does the same for the smaller neighbours, until nothing changes.
    Links are written to the shared folder after each round; the driver sees their
    number and a check-sum only. A node with very many links is spread over tasks.
    """
    def tied(pairs: DataFrame, of_larger: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        joined = pairs.join(least, "a")
        moved = joined.where("b > a") if of_larger else joined
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return moved.unionAll(own).where("a != b").distinct()

    turned = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, seen = stored(turned, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tied(both, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = stored(tied(larger, False), "links")
