"""Exact Jaccard join of documents as a join in a metric space.

The distance of two shingle sets, 1 less their similarity, keeps the triangle inequality: documents
within ``REACH`` of each other are about as far from any third one, a pivot.

1. Regions.  Documents with equal sets form one class.  Linked sets share a tenth of their smallest
   hashes at least; classes that share fewer with all others leave.  Those left meet in their rarest
   shingles: one of these is shared by any linked set, as the few others can't make up four fifths.
   Classes that no such shingle connects lie in different regions and never meet.
2. Pivots.  In a region, a pivot's distances to all others give its links at once.  A document
   whose window of distances, ``REACH`` to both sides, holds only documents that it is connected
   to already has no more to find and leaves.  Pivots come from the largest and the smallest group
   in turn, so very many near copies take few of them.
3. Regions too large for one task are first split among pivots: each document joins its nearest
   pivot, and its copy every other pivot whose region can hold a partner.  Each round takes more
   pivots, until every region fits or is settled.

No step misses a link or compares by estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.llm.common import stored, text_slices, whole_groups
from demandmart.llm.components import connected_components
from demandmart.llm.near_dedup import shingle_sets
from demandmart.llm.rolling import scramble

#: Two documents are linked if 100 * |intersection| >= 80 * |union|.
SIMILAR_PERCENT = 80
REACH = 1 - SIMILAR_PERCENT / 100
#: So many ids, some tens of MB, are sent to all tasks; for more, the texts move to them.
SENT_IDS = 1_000_000
#: Shingles of the largest region that one task joins.
REGION_SHINGLES = 4_000_000
#: Holders of a pivot's shingles that are counted at once.
COUNTED = 1 << 18
#: Bytes of text whose sets a task makes at once.
SLICE_BYTES = 2 << 20
#: Pivots of a large region in the first round, and how many times more in each later one.
PIVOTS, MORE_PIVOTS = 16, 4
#: Distances are compared in steps of this width where regions are split.
STEP = 0.02

_LINK = "a long, b long"
_SLACK = 1e-9


def _least_shared(n: int) -> int:
    """What a set of ``n`` shares with any linked set, at least; also the least size of that set."""
    return (SIMILAR_PERCENT * n + 99) // 100


def key_count(n: int) -> int:
    """How many of a set's smallest hashes are its keys.

    With ``n - _least_shared(n) + 1`` keys each, linked sets share one; a tenth of the set more
    makes them share about a tenth.
    """
    return n - _least_shared(n) + max(1, n // 10)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint (equal for equal sets; none for an empty one) and keys of every document's set."""
    for batch in batches:
        for part in text_slices(batch, max_bytes=SLICE_BYTES):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(map(_fingerprint, sets), pa.binary()),
                 pa.array([s[:key_count(len(s))].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "print", "keys"])


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return np.array([shingles.sum(dtype=np.uint64), scramble(shingles).sum(dtype=np.uint64)]).tobytes() if len(shingles) else None


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its set; of an id with several texts only the class's own stays."""
    for batch in batches:
        for part in text_slices(batch, max_bytes=SLICE_BYTES):
            sets = shingle_sets(part.column("text"))
            own = pa.array([_fingerprint(s) == p.as_py() for s, p in zip(sets, part.column("print"))], pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                             ["node", "shingles"]).filter(own)


def region_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of one region that links connect at all, found pivot by pivot."""
    sizes = np.array([len(s) for s in sets])
    # places and owners fit 32 bits; a region is large, so what is done with goes at once
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    heads = np.ones(len(order), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    del values
    first = np.flatnonzero(heads).astype(np.int32)
    length = np.diff(first, append=np.int32(len(order)))
    run = np.empty(len(order), np.int32)
    run[order] = np.cumsum(heads, dtype=np.int32) - 1
    holders, begin = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order], np.cumsum(sizes) - sizes
    del order, heads

    group, active, links, turn = np.arange(len(sets)), np.ones(len(sets), bool), [], False
    while True:
        left = np.flatnonzero(active)
        if not len(left) or (group[left] == group[left[0]]).all():
            return links
        # in turn from the largest group, which gathers its members, and from the smallest: once those
        # outside a group are settled, so is the group
        members, turn = np.bincount(group[left])[group[left]], not turn
        pivot = left[np.argmax(members) if turn else np.argmin(members)]
        active[pivot] = False
        runs = run[begin[pivot]:begin[pivot] + sizes[pivot]]
        runs = runs[length[runs] > 1]
        if not len(runs):
            continue
        shared = np.zeros(len(sets), np.int64)
        for part in np.array_split(runs, length[runs].sum() // COUNTED + 1):
            many = length[part]
            at = np.arange(many.sum()) + np.repeat(first[part] - (np.cumsum(many) - many), many)
            shared += np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero((shared > 0) & active)
        union = sizes[near] + sizes[pivot] - shared[near]
        linked = near[100 * shared[near] >= SIMILAR_PERCENT * union]
        new = linked[group[linked] != group[pivot]]
        if len(new):
            joined, some = np.unique(group[new], return_index=True)
            links += [(int(pivot), int(i)) for i in new[some]]
            group[np.isin(group, joined)] = group[pivot]
        if len(linked) > 1:
            active[near[_settled(1 - shared[near] / union, group[near])]] = False


def _settled(distance: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which documents have only their own group within ``REACH`` of their distance to a pivot, given
    all documents nearer than 1 to it."""
    order = np.argsort(distance)
    d, changes = distance[order], np.concatenate([[0], np.cumsum(np.diff(group[order]) != 0)])
    low, high = np.searchsorted(d, d - REACH - _SLACK), np.searchsorted(d, d + REACH + _SLACK, side="right") - 1
    return order[(changes[low] == changes[high]) & (d + REACH + _SLACK < 1)]


def _join_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["region"]):
        regions, nodes = table.column("region").to_numpy(), table.column("node").to_numpy()
        sets = [s.values.to_numpy() for s in table.column("shingles")]
        links = []
        cuts = np.flatnonzero(np.diff(regions) != 0) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sets)]):
            links += [(a + i, a + j) for i, j in region_links(sets[a:b])]
        ends = np.array(links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, 0]]), pa.array(nodes[ends[:, 1]])], ["a", "b"])


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of every document to its region's pivots, which come before it, and the pivots linked to it."""
    at, pivots, fresh = None, [], False
    for batch in batches:
        found = {name: [] for name in ("region", "node", "far", "linked")}
        keys = zip(*(batch.column(c).to_pylist() for c in ("region", "part", "is_pivot", "node")))
        for (region, part, is_pivot, node), own in zip(keys, batch.column("shingles")):
            if (region, part) != at:
                at, pivots = (region, part), []
            shingles = own.values.to_numpy()
            if is_pivot:
                pivots.append((node, shingles))
                fresh = True
                continue
            if fresh:
                nodes, sizes = np.array([p[0] for p in pivots]), np.array([len(p[1]) for p in pivots])
                values, owner = np.concatenate([p[1] for p in pivots]), np.repeat(np.arange(len(pivots)), sizes)
                order = np.argsort(values)
                values, owner, fresh = values[order], owner[order], False
            low, high = np.searchsorted(values, shingles), np.searchsorted(values, shingles, side="right")
            many = high - low
            shared = np.bincount(owner[np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)], minlength=len(nodes))
            union = sizes + len(shingles) - shared
            found["region"].append(region)
            found["node"].append(node)
            found["far"].append(1 - shared / union)
            found["linked"].append(nodes[100 * shared >= SIMILAR_PERCENT * union])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found["region"], pa.int64()), pa.array(found["node"], pa.int64()), pa.array(found["far"], pa.list_(pa.float64())),
             pa.array(found["linked"], pa.list_(pa.int64()))], list(found))


def _split(regions: DataFrame, pivots: int) -> tuple[DataFrame, DataFrame]:
    """Links to ``pivots`` documents of every region, and what is left of the regions after that.

    ``regions`` has ``region, node, group, shingles, total``, where a group is connected already.
    Its pivots are sent to every part of a region, so that no task reads a region whole.
    """
    parts = F.ceil(F.col("total") / REGION_SHINGLES)
    members = regions.groupBy("region", "group").agg(F.count(F.lit(1)).alias("members"))
    counted = regions.select("region", "node", "group", "total").join(members, ["region", "group"])

    def first(order: Column) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("region").orderBy(order, F.xxhash64("node", F.lit(pivots))))
        return counted.withColumn("place", place).where(F.col("place") <= pivots // 2 + 1).select("region", "node", "total")

    chosen = first(F.asc("members")).union(first(F.desc("members"))).distinct().join(regions.select("region", "node", "shingles"), ["region", "node"])
    rows = chosen.select("region", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(True).alias("is_pivot"), "node", "shingles").unionByName(
        regions.select("region", F.pmod(F.xxhash64("node"), parts).alias("part"), F.lit(False).alias("is_pivot"), "node", "shingles"))
    measured = stored(rows.repartition("region", "part").sortWithinPartitions("region", "part", F.desc("is_pivot"), "node").mapInArrow(
        _distances, "region long, node long, far array<double>, linked array<long>"), "pivot-distances")
    links = stored(measured.select(F.col("node").alias("a"), F.explode("linked").alias("b")).where("a <> b"), "pivot-links")

    known = regions.select(F.col("node").alias("a"), F.col("group").alias("b")).where("a <> b").distinct()
    grouped = stored(measured.drop("linked").join(connected_components(links.unionByName(known)), "node", "left").withColumn("group", F.coalesce("component", "node")), "groups")
    steps = grouped.select("region", "node", "group", F.posexplode("far").alias("pivot", "d")).withColumn("step", F.floor(F.col("d") / STEP))
    window = Window.partitionBy("region", "pivot").orderBy("step").rangeBetween(-round(REACH / STEP) - 1, round(REACH / STEP) + 1)
    alike = steps.groupBy("region", "pivot", "step").agg(F.min("group").alias("low"), F.max("group").alias("high")).select(
        "region", "pivot", "step", (F.min("low").over(window) == F.max("high").over(window)).alias("alone"))
    settled = steps.join(alike.where("alone"), ["region", "pivot", "step"]).select("region", "node").unionByName(
        grouped.where(F.array_min("far") == 0).select("region", "node")).distinct()
    open_regions = grouped.groupBy("region").agg((F.min("group") < F.max("group")).alias("open")).where("open").select("region")

    # a document goes to every pivot whose region may hold a partner; far from all pivots, partners meet in a region of their own
    nearest = F.array_min("far")
    numbers = F.transform("far", lambda d, i: F.when((d < 1) & (d <= nearest + 2 * REACH + _SLACK), i))
    cells = F.concat(F.array_compact(numbers), F.when(nearest >= 1 - REACH - _SLACK, F.array(F.lit(-1))).otherwise(F.array().cast("array<int>")))
    left = grouped.join(open_regions, "region").join(settled, ["region", "node"], "left_anti").select("region", "node", "group", cells.alias("cells"))
    # where most documents would go to several pivots, the region stays whole for a round with more pivots
    crowded = left.groupBy("region").agg((F.sum(F.size("cells")) > 2 * F.count(F.lit(1))).alias("crowded"))
    moved = left.join(crowded, "region").select("region", "node", "group", F.explode(F.when(F.col("crowded"), F.array(F.lit(-2))).otherwise(F.col("cells"))).alias("cell"))
    return links, moved.join(regions.select("region", "node", "shingles"), ["region", "node"]).select(F.xxhash64("region", "cell").alias("region"), "node", "group", "shingles")


def _sized(regions: DataFrame) -> DataFrame:
    totals = regions.groupBy("region").agg(F.sum(F.size("shingles")).alias("total"))
    return regions.join(totals, "region")


def _meeting(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (``node, key``) whose key several nodes hold, with their number and the first of
    them.  These are stored first, which frees the disk that counting them took."""
    holders = keys.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("node").alias("first")).where("holders > 1")
    return keys.join(stored(holders, "shared-keys"), "key")


def _regions(sets: DataFrame) -> DataFrame:
    """``node, component``: sets that may be connected.  Of any set, ``n - _least_shared(n) + 1``
    shingles in one common order hold one of every linked set; the rarest come first."""
    n = F.size("shingles")
    shared = _meeting(sets.select("node", n.alias("n"), F.explode("shingles").alias("key")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("holders", "key"))
    alone = F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("node"))      # these are rarer still, and meet nobody
    least = F.expr(f"({SIMILAR_PERCENT} * n + 99) div 100")
    rarest = shared.select("node", "key", (place + alone <= F.col("n") - least + 1).alias("first")).where("first").select("node", "key")
    links = _meeting(stored(rarest, "rarest-shingles")).select(F.col("node").alias("a"), F.col("first").alias("b")).where("a <> b")
    return connected_components(links.distinct())


def jaccard_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``: the size of its set of five-word
    shingles and the smallest ``doc_id`` that links of similarity 0.8 or more reach, itself included.

    Texts of fewer than five words are one shingle; null texts and texts without words have none and
    are linked with nothing.  Rows with a null id take part in no link; their ``component_id`` is null.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(named.mapInArrow(_sketch, "doc_id long, n_shingles long, print binary, keys array<long>"), "shingle-keys")
    classes = stored(sketches.where("doc_id is not null and print is not null").groupBy("print").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")

    # even the smallest partner shares so many keys
    spare = F.greatest(F.lit(1), F.expr(f"({SIMILAR_PERCENT} * n_shingles + 99) div 100 div 10"))
    met = _meeting(classes.select("node", F.explode("keys").alias("key"))).groupBy("node").agg(F.count(F.lit(1)).alias("met"))
    some = stored(classes.drop("keys").join(met, "node").where(F.col("met") >= spare), "classes-with-partners")
    wanted = some.select("doc_id", "node", "print")
    if wanted.count() <= SENT_IDS:
        wanted = F.broadcast(wanted)
    sets = stored(named.join(wanted, "doc_id").select("node", "print", "text").mapInArrow(_with_sets, "node long, shingles array<long>"), "shingle-sets")
    regions = _sized(sets.join(_regions(sets), "node").withColumnRenamed("component", "region"))

    def joined(some: DataFrame) -> DataFrame:
        # by two columns, though one tells regions apart: Spark would drop a repartition that repeats the
        # keys of the join before it, and then may turn that join into one that leaves rows where they are
        dealt = some.select("region", "total", "node", "shingles").repartition("region", "total")
        return dealt.sortWithinPartitions("region", "node").mapInArrow(_join_regions, _LINK)

    links = stored(joined(regions.where(F.col("total") <= REGION_SHINGLES)), "region-links")
    large, pivots = stored(regions.where(F.col("total") > REGION_SHINGLES).withColumn("group", F.col("node")), "large-regions"), PIVOTS
    while not large.isEmpty():
        found, rest = _split(large, pivots)
        rest = stored(_sized(rest), "split-regions")
        links = links.unionByName(found).unionByName(joined(rest.where(F.col("total") <= REGION_SHINGLES)))
        large, pivots = rest.where(F.col("total") > REGION_SHINGLES), pivots * MORE_PIVOTS

    placed = classes.select("print", "node", "doc_id").join(connected_components(links.distinct()), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answers = stored(placed.join(smallest, "component").select("print", "component_id"), "linked-classes")
    own = F.when(F.col("print").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sketches.join(answers, "print", "left").select("doc_id", "n_shingles", own.alias("component_id"))
