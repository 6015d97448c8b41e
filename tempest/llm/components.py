"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.storage import stored


#: A node with more than this share of all links is a hub, so there can't be more than 20,000 of them.
HUB_SHARE = 1e-4


def _to_smallest(edges: DataFrame, keep_all: bool, links: int) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour: all of them, or just the larger ones.

    The links of hubs stay where they are and get the neighbour by broadcast. Only those of other nodes are shuffled.
    Both the smallest neighbours and the new links are stored, so that each step has a short plan of its own: nested
    steps would be planned, compiled and broadcast over and over, all of which the driver has to hold.
    """
    ends = edges.select("a", "b")
    if keep_all:
        ends = ends.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(ends.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).select(
        "a", F.least("a", "m").alias("m"), "n"), "smallest-neighbours")
    hubs = F.broadcast(least.where(F.col("n") > HUB_SHARE * links).select("a", F.col("m").alias("hub_m")))
    others = least.where(F.col("n") <= HUB_SHARE * links).select("a", "m").hint("merge")
    ends = ends.join(hubs, "a", "left")
    moved = ends.where("hub_m IS NOT NULL").select("a", "b", F.col("hub_m").alias("m")).union(
        ends.where("hub_m IS NULL").select("a", "b").join(others, "a").select("a", "b", "m"))
    moved = moved.where(F.col("b") > F.col("a") if keep_all else F.col("b") != F.col("m"))
    moved = moved.select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a != b")
    if not keep_all:
        moved = moved.union(least.select("a", F.col("m").alias("b")).where("a != b")).distinct()
    return stored(moved, "links")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, without nulls).

    The component is the smallest node that can be reached. Each round turns
    the links into flatter stars (first larger, then smaller neighbours go to
    the smallest one); the rounds needed grow with the logarithm of the longest
    path. Links never gather in one task.
    """
    edges = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(mark).first()
    while True:
        links = before[0][0]
        edges = _to_smallest(_to_smallest(edges, True, links), False, links)
        now = edges.agg(mark).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
