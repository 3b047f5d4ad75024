"""Connected components of an undirected graph, as repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.scratch import write_scratch


def link_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``src`` and ``dst``).

    The component is the least node reachable. Each round every node points to its
    neighbour with the least hash (or to itself, if its own is less), and the links are
    redrawn between the nodes pointed to. Links within a component shrink by a constant
    factor each round, so a long chain takes a logarithmic number of rounds; the loop
    ends only when no link is left. Null ends and self-links are ignored.
    """
    rest = write_scratch(links.where("src <> dst").select("src", "dst").distinct(), "links")
    levels = []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min(F.struct(F.xxhash64("dst").alias("h"), "dst")).alias("m"))
        own = F.struct(F.xxhash64("src").alias("h"), F.col("src").alias("dst"))
        level = write_scratch(nearest.select(F.col("src").alias("node"), F.least("m", own)["dst"].alias("root")), "level")
        levels.append(level)
        a = level.select(F.col("node").alias("src"), F.col("root").alias("a"))
        b = level.select(F.col("node").alias("dst"), F.col("root").alias("b"))
        drawn = rest.join(a, "src").join(b, "dst").where("a <> b")
        # One direction for each pair, so that repeated links meet in distinct().
        rest = write_scratch(drawn.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "links")
    if not levels:
        return rest.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = levels.pop()
    while levels:
        upper = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = levels.pop().join(upper, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    found = write_scratch(found, "roots")
    least = write_scratch(found.groupBy("root").agg(F.min("node").alias("component")), "least")
    return found.join(least, "root").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every ``id`` of ``nodes`` with the least node id reachable from it over ``edges``."""
    found = link_components(edges).withColumnRenamed("node", "id")
    return nodes.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
