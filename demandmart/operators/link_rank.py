"""Rank pages by the links between them."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.operators.links import clean_url, page_links

#: Share of a page's weight that follows its links, and the largest relative error of a score.
FOLLOWED, ERROR = 0.85, 1e-7
#: Steps between two stored tables.
STEPS = 4


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All addresses (``url, is_stored``) that are stored or linked to, and the distinct links
    between different ones (``source, target``)."""
    links = page_links(pages).select(clean_url(F.col("page")).alias("source"), F.col("link").alias("target")).where("source <> target").distinct()
    named = pages.select(clean_url(F.col("url")).alias("url"), F.lit(True).alias("is_stored")).unionByName(
        page_links(pages).select(F.col("link").alias("url"), F.lit(False).alias("is_stored")))
    return named.groupBy("url").agg(F.max("is_stored").alias("is_stored")), links


def rank_links(nodes: DataFrame, links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``url, is_stored, linking_pages, score``: the share of time that a reader spends on each page who
    follows a random link of the page at hand, or starts anew anywhere one time in seven or so and
    where a page has no links.

    Pages without links give their weight to all alike, which scales every score by the same
    factor; so weights are added up along links alone and scaled at the end.  ``store`` writes a
    table and returns it; each round starts from a stored one, so a lost executor costs one round.
    """
    nodes = store(nodes.withColumn("id", F.monotonically_increasing_id()), "link_nodes")
    ids = nodes.select("url", "id")
    numbered = links.join(ids.select(F.col("url").alias("source"), F.col("id").alias("from")), "source").join(
        ids.select(F.col("url").alias("target"), F.col("id").alias("to")), "target").select("from", "to")
    degrees = numbered.groupBy("from").agg((FOLLOWED / F.count(F.lit(1))).alias("part"))
    edges = store(numbered.join(degrees, "from"), "links")

    start = nodes.select("id", F.lit(1.0).alias("weight"))
    weights, total = start, nodes.count()
    # what is still to come shrinks by FOLLOWED with every step
    longest = math.ceil(math.log(ERROR * (1 - FOLLOWED) / max(total, 1)) / math.log(FOLLOWED))
    for _ in range(0, longest, STEPS):
        before = total
        for _ in range(STEPS):
            passed = edges.join(weights.withColumnRenamed("id", "from"), "from").select(F.col("to").alias("id"), (F.col("weight") * F.col("part")).alias("weight"))
            weights = passed.unionByName(start).groupBy("id").agg(F.sum("weight").alias("weight"))
        weights = store(weights, "link_weights")
        total = weights.agg(F.sum("weight")).first()[0] or 0.0
        if (total - before) * FOLLOWED**STEPS / (1 - FOLLOWED**STEPS) < ERROR:
            break
    linking = edges.groupBy(F.col("to").alias("id")).agg(F.count(F.lit(1)).alias("linking_pages"))
    return nodes.join(weights, "id").join(linking, "id", "left").select(
        "url", "is_stored", F.coalesce("linking_pages", F.lit(0)).alias("linking_pages"), (F.col("weight") / total).alias("score"))
