"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadro.llm.tables import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Each node's links are moved to the smallest node that it knows.

    The large step moves links to larger neighbours, with links taken both ways; the small step
    moves links to smaller ones.  Both keep the components as they are.
    """
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.where("b > a") if large else links
    out = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); root is the smallest node that it reaches.

    The links shrink to one star for each component in a number of steps that grows with the
    logarithm of the longest path.  Nodes may be of any ordered type and are not null.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        edges = saved(_star(_star(edges, large=True), large=False).distinct(), "components")
        # Each component is a star once no node has a link up and a link down, or two down.
        ends = edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct())
        if ends.groupBy("a").agg(F.count("*").alias("links")).where("links > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
