"""Connected components of an edge table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``; any type with an order), where the component is
    the smallest node that links reach.

    Each step points every node at its smallest neighbour, follows the pointers twice and
    contracts the graph to what they point at, so the number of links falls quickly and a node
    with very many links costs one partial aggregate.
    """
    links = edges.select("a", "b").where("a <> b")
    labels = None
    while True:
        links = stored(links, "links")
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")), "pointers")
        hop = least.select(F.col("a").alias("b"), F.col("b").alias("c"))
        twice = least.join(hop, "b").select("a", F.col("c").alias("b"))
        pointers = stored(twice.join(hop, "b").select("a", F.col("c").alias("b")), "pointers")
        if labels is None:
            labels = pointers.select(F.col("a").alias("node"), F.col("b").alias("component"))
        else:
            to = pointers.select(F.col("a").alias("component"), F.col("b").alias("_next"))
            labels = labels.join(to, "component", "left").select("node", F.coalesce("_next", "component").alias("component"))
        labels = stored(labels, "labels")
        at = pointers.select("a", F.col("b").alias("c"))
        ends = links.join(at, "a").select("b", F.col("c").alias("x")).join(at.withColumnRenamed("a", "b"), "b")
        links = ends.select(F.least("x", "c").alias("a"), F.greatest("x", "c").alias("b")).where("a <> b").distinct()
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
