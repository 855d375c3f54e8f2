"""Mix document sources to target weights.

Each source's documents are dealt into blocks by a hash.  A source draws its blocks in a
random order, again from the start when its target exceeds its size, until its target is met.
The block draws of all sources are dealt to output shards by a splitting tree: every node
gives a uniformly random half of its draws to its left child, so the sources' counts in the
halves follow the multivariate hypergeometric distribution and always add up exactly.  Each
shard then takes the next blocks of every source's order, and shuffles its rows locally.

Everything is a DataFrame operation; the same input and seed always give the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.llm.common import WORD_PATTERN, stored

WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MAX_REPEATS = 3
#: Blocks hold this many words or, in a large corpus, a 65,536th of all words, so the tables
#: of blocks and of block draws stay small at any size.
BLOCK_WORDS, MAX_BLOCKS = 20_000, 65_536
#: Block draws an output shard gets on average, at least half of it.
SHARD_DRAWS = 64


def _measured(docs: DataFrame) -> DataFrame:
    """Word count of every document, and a hash of id and text that orders and deals it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("ticket"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``source, source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the words of
    all sources.  A target stops at ``max_repeats`` times its source's size; the excess goes to
    the others by weight, until none is above.  With sources ordered by limit per weight, those
    before some point stop at their limits and the rest share one level.
    """
    ranked = sizes.withColumn("no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int")).cast("double")
    limit = (F.col("source_size") * max_repeats).cast("double")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "no")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levelled = (ranked.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
                .withColumn("turn", F.row_number().over(by_limit)))
    # the first source in turn that its own level doesn't stop sets the level of all
    free = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct("turn", "level"))
    return levelled.withColumn("level", F.min(free).over(everything).getField("level")).select(
        "source", "no", "source_size",
        F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def _block_order(blocks: DataFrame, seed: int) -> DataFrame:
    """Random order of each source's blocks with the words before each block, and the source's
    whole passes and remaining words."""
    order = Window.partitionBy("no").orderBy(F.xxhash64(F.lit(seed), "no", "block"), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    return (blocks.withColumn("position", F.row_number().over(order) - 1)
            .withColumn("before", F.sum("words").over(order) - F.col("words"))
            .withColumn("passes", passes.cast("long"))
            .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")))


def _deal_to_shards(draws: DataFrame, n_draws: int, seed: int) -> DataFrame:
    """Give every draw (``no``, ``pass``, ``position``) a shard by the splitting tree."""
    tickets = draws.select("no", F.row_number().over(Window.partitionBy("no").orderBy("pass", "position")).alias("ticket"))
    tickets = tickets.withColumn("shard", F.lit(0))
    for level in range(max(0, math.ceil(math.log2(max(1, n_draws) / SHARD_DRAWS)))):
        node = Window.partitionBy("shard")
        half = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "no", "ticket"), "no", "ticket"))
        left = half * 2 <= F.count(F.lit(1)).over(node)
        tickets = tickets.withColumn("left", left).select("no", "ticket", (F.col("shard") * 2 + F.when(F.col("left"), 0).otherwise(1)).alias("shard"))
    # each shard's quota of a source takes the next blocks of that source's order
    quota = tickets.select("no", "shard", F.row_number().over(Window.partitionBy("no").orderBy("shard", "ticket")).alias("ticket"))
    numbered = draws.withColumn("ticket", F.row_number().over(Window.partitionBy("no").orderBy("pass", "position")))
    return numbered.join(quota, ["no", "ticket"]).drop("ticket")


def _in_source_blocks(rows: DataFrame, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Add to rows with ``source`` and ``ticket`` their source's figures and their block."""
    named = sources.withColumnRenamed("source", "_source")
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    return (rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "ticket"), n_blocks)))


def _draw(docs: DataFrame, weights: tuple[int, ...], seed: int) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Documents in their blocks, sources, what is drawn of every block, and the words of a block."""
    sized = stored(_measured(docs), "mix-sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    sources = stored(sources, "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    block_words = max(BLOCK_WORDS, math.ceil(total / MAX_BLOCKS))
    dealt = _in_source_blocks(sized, sources, block_words, seed)
    blocks = dealt.groupBy("no", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    order = stored(_block_order(blocks, seed), "mix-blocks")
    times = F.col("passes") + F.when(F.col("before") < F.col("rest"), 1).otherwise(0)
    draws = (order.withColumn("times", times).where("times > 0 and words > 0")
             .select("no", "block", "position", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("pass")))
    draws = stored(draws, "mix-draws")
    shards = (_deal_to_shards(draws, draws.count(), seed).groupBy("no", "block")
              .agg(F.array_sort(F.collect_list(F.struct("pass", "shard"))).alias("drawn")))
    state = order.select("no", "block", "before", "words", "passes", "rest").join(shards, ["no", "block"], "left")
    return dealt, sources, stored(state, "mix-state"), block_words


def _ends():
    """Whether a source's last pass ends inside the block."""
    return (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """What the mix takes of every document.

    Returns one row per row of ``docs``: ``doc_id, source, ticket, size, source_size, target,
    taken, shards``.  ``taken`` counts words, repeats included; it is a multiple of ``size``
    but for one document per source, of which only the words missing to the target are taken.
    ``shards`` names the output shard of each time the document is taken.  Null and empty
    texts have no words and are never taken; a null source is a source of its own.
    """
    dealt, _, state, _ = _draw(docs, weights, seed)
    return _taken(dealt, state)


def _taken(dealt: DataFrame, state: DataFrame) -> DataFrame:
    rows = dealt.join(state, ["no", "block"])
    # only the block in which a source's last pass ends needs the order of its documents
    ends = _ends()
    inside = Window.partitionBy("no", "block").orderBy("ticket").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.where(ends).withColumn("extra", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0)))))
    whole = rows.where(~ends).withColumn("extra", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    taken = F.col("passes") * F.col("size") + F.col("extra")
    shards = F.when(F.col("taken") > 0, F.slice("drawn.shard", F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    return whole.unionByName(last).withColumn("taken", taken.cast("long")).select(
        "doc_id", "source", "ticket", "size", "source_size", "target", "taken",
        F.coalesce(shards, F.array().cast("array<int>")).alias("shards"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, shuffled within output shards.

    Texts stay whole: the document of which only a part is needed is taken if that part is at
    least half of it.  Texts move once, to their shards; the tables that say how often a
    document is taken are small.
    """
    dealt, sources, state, block_words = _draw(docs, weights, seed)
    last = _taken(dealt.join(state.where(_ends()).select("no", "block"), ["no", "block"], "left_semi"), state)
    last = stored(last.groupBy("ticket").agg(F.max(F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")).alias("copies")), "mix-ends")
    whole = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("source"), F.xxhash64("doc_id", "text").alias("ticket"))
    placed = _in_source_blocks(whole, sources, block_words, seed).join(state, ["no", "block"]).join(last, "ticket", "left")
    words = F.col("doc.text").rlike(WORD_PATTERN)
    copies = F.when(words, F.coalesce("copies", F.size("drawn"))).otherwise(0)
    drawn = placed.where("drawn is not null").select(
        "doc", "ticket", F.posexplode(F.slice("drawn.shard", F.lit(1), copies.cast("int"))).alias("copy", "shard"))
    return (drawn.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "ticket", "copy"))
            .select("doc.*"))
