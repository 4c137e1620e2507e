"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundkit.llm.tables import stored


def _to_smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point to the smallest node next to or at it."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def component_roots(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for each node that isn't the smallest of its component.

    ``links`` has two columns of node numbers; order, repeats and links of a
    node with itself don't matter. Alternates the two star operations, which
    halve paths, until the links no longer change. Every step is a join on
    nodes with the minimum taken before the shuffle, so a node with very many
    links stays spread out, and each step's links are written to shared storage.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now[0] == 0 or now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        links = stored(_to_smallest_below(_to_smallest_neighbour(links).distinct()).distinct(), "links")
