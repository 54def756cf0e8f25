"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the least node around it. The least is
    found by a pre-aggregated minimum and joined back, so the neighbours of a
    node never gather in one task."""
    if larger_only:
        around = links.union(links.select("b", "a").toDF("a", "b"))  # a: the node, b: any neighbour
    else:
        around = links  # a > b: each node with its smaller neighbours
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger_only else joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links of longs -> (node, root): root is the least node reachable.

    Alternates the large-star and small-star steps of Kiveris et al. (2014),
    writing the links to shared storage after each pair, until they no longer
    change: every node then links straight to its root. Nodes without a link
    to another node do not appear. Null ends are ignored."""
    a, b = links.columns
    links = stored(links.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.toDF("node", "root")
        seen = state
        links = stored(_towards_least(_towards_least(links, True), False), "links")
