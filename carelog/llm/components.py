"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelog.llm.storage import stored


def roots(parents: DataFrame) -> DataFrame:
    """Follows ``parent`` to its end for each ``node``, doubling the distance in each round."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        parents = stored(
            parents.join(above, "parent", "left")
            .select("node", F.coalesce("next", "parent").alias("parent"),
                    F.col("next").isNotNull().alias("moved")), "roots")
        if parents.where("moved").isEmpty():
            return parents.drop("moved")
        parents = parents.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``root``, its smallest
    node. ``links`` has the columns ``a`` and ``b``.

    Each round hangs every node below its smallest neighbour, if that is smaller, and draws the
    nodes of a tree together, so at most half of the nodes are left for the next round. The number
    of rounds grows with the logarithm of the largest component. Links stay in Spark throughout.
    """
    of = None
    while True:
        parents = roots(stored(
            links.where("a <> b").groupBy(F.greatest("a", "b").alias("node"))
            .agg(F.min(F.least("a", "b")).alias("parent")), "parents"))
        if of is None:
            of = parents.withColumnRenamed("parent", "root")
        else:
            # trees drawn together since: their roots move on, and roots that were never below
            # another node come in
            moved = parents.withColumnsRenamed({"node": "root", "parent": "next"})
            of = stored(of.join(moved, "root", "left")
                        .select("node", F.coalesce("next", "root").alias("root"))
                        .unionByName(parents.withColumnRenamed("parent", "root")), "components")
        up = parents.withColumnsRenamed({"node": "a", "parent": "a_root"})
        half = links.join(up, "a", "left").select(F.coalesce("a_root", "a").alias("a"), "b")
        up = parents.withColumnsRenamed({"node": "b", "parent": "b_root"})
        links = stored(half.join(up, "b", "left")
                       .select("a", F.coalesce("b_root", "b").alias("b"))
                       .where("a <> b").distinct(), "links")
        if links.isEmpty():
            return of


def smallest_in_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per ``fingerprint`` of ``nodes``, the smallest ``member`` of its component as ``first``."""
    of = components(links).withColumnRenamed("node", "fingerprint")
    placed = stored(nodes.join(of, "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "placed")
    first = stored(placed.groupBy("root").agg(F.min("member").alias("first")), "first")
    return stored(placed.join(first, "root").select("fingerprint", "first"), "groups")
