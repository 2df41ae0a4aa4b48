"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.common import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node that it knows (itself included)."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("low").alias("a"), "b").distinct()


def _through_smallest(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = links.groupBy("b").agg(F.min("a").alias("low"))
    others = links.join(low, "b").where("a > low").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return others.union(low.select(F.col("low").alias("a"), "b")).distinct()


def connected_components(links: DataFrame, label: str) -> DataFrame:
    """Rows of node and component (its smallest node) for all nodes in ``links`` (columns a and b).

    The two steps turn any component into a star around its smallest node within about a logarithmic number of rounds.
    Each round is written to the shared folder. Links from a node to itself don't count.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), label)
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 32))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        links = stored(_through_smallest(_towards_smallest(links)), label)
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct()).toDF("node", "component")
