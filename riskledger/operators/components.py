"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import saved


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    both = links.union(links.select("b", "a")).distinct()
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and the node itself, to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """links (a, b), in any direction -> one row (node, component) for each node but the least of its component.

    component is the least node that can be reached. Long chains halve with
    every pass, and a pass only moves links, so no task gathers a component.
    """
    links, before = saved(_among_smaller(links.toDF("a", "b")), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        links, before = saved(_among_smaller(_towards_least(links)), "links"), state
