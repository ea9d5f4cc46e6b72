"""Connected components of a link table by alternating star contractions.

Each pass joins every node to the smallest node it can see, first among all its
neighbours, then among the smaller ones, until nothing changes. Passes are ordinary
joins and aggregations whose result is written and reread, so no component, however
large, is ever held by one task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import stored


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only
    smaller neighbours are looked at and moved, with the node itself.
    """
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    seen = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else down
    low = seen.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = seen.join(low, "u").where(F.col("v") > F.col("u") if both_ways else F.col("v") != F.col("m"))
    out = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return out.union(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; component is the smallest node reachable.

    Links have no direction; repeats and links of a node to itself are allowed, and a
    node that links only to itself has no row. Null ends are dropped.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    state = None
    while True:
        links = stored(_star(_star(links, both_ways=True), both_ways=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
