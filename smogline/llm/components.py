"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One star step: every neighbour of a node is linked to the node's smallest neighbour.

    ``towards_larger`` moves only the neighbours above the node (which keeps the
    components while shortening paths); otherwise only those below it, and the
    node itself, move.
    """
    around = _both_ways(links)
    if not towards_larger:
        around = around.where("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a")
    if towards_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node named in ``links(a, b)``.

    ``component`` is the smallest node reachable over the links. Works in
    rounds until no link changes; a round moves every link at once and stores
    the links in the shared folder. Links to oneself or with a null end are
    ignored, repeated ones count once, and no links give no rows.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = stored(_hang(_hang(links, True), False), "links")
