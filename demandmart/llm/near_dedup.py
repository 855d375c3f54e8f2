"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Every document becomes its set of five-word shingles, a set fingerprint, MinHash bands and
   a signature that keeps only the low four bits of each minimum.  Documents with equal sets
   form one class from here on, so exact copies never multiply.
2. Classes that share a band are compared by counting equal signature cells; the estimate is
   corrected for cells that agree by chance.  Only links that join two so far separate groups
   leave a task, so a group of n near copies gives at most n - 1 links.
3. The groups found this way hold every true link.  Inside each, full shingle sets are compared
   and the exact rule decides.

Large buckets and groups are cut into blocks, and pairs of blocks are compared in separate
tasks: a popular shingle or a huge group never has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored, text_slices, whole_groups
from demandmart.llm.components import connected_components
from demandmart.llm.rolling import scramble, window_hashes, window_starts, word_hashes

SHINGLE = 5
#: Two documents are linked if 100 * |intersection| >= 85 * |union|.
SIMILAR_PERCENT = 85
#: 24 bands of 6 minima miss a pair of similarity 0.85 once in 80,000.
BANDS, ROWS = 24, 6
#: Low bits kept of each minimum.
BITS = 4
#: Estimates scatter by 0.03 around a true 0.85; pairs estimated below this are not compared further.
LEAST_ESTIMATE = 0.72
#: Classes of one bucket, and shingles of one group, that are compared in one block at most.
BLOCK_CLASSES, BLOCK_SHINGLES = 4_000, 2_000_000

_LINK = "a binary, b binary"
_SEEDS = np.random.default_rng(11).integers(1, 2**31, (BANDS * ROWS, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased.  Fewer than five words make
    one shingle; no words make none."""
    words, counts = word_hashes(texts, lower=True)
    begin = np.cumsum(counts) - counts
    text, start = window_starts(counts, SHINGLE)
    hashes = window_hashes(words, SHINGLE)[begin[text] + start] if len(text) else np.empty(0, np.uint64)
    cuts = np.cumsum(np.maximum(counts - SHINGLE + 1, 0))
    sets = [np.unique(part) for part in np.split(hashes, cuts[:-1])] if len(counts) else []
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        n = int(counts[i])
        sets[i] = scramble(window_hashes(words[begin[i]:begin[i] + n], n) + np.uint64(n))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set, in pieces that stay in cache."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SEEDS), 2**32 - 1, np.uint32)
    for a in range(0, len(low), 2048):
        part = low[a:a + 2048]
        values = part[None, :] * _SEEDS[:, :1]
        values ^= values >> np.uint32(15)
        values *= _SEEDS[:, 1:]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    """128 bits that equal sets share; none for an empty set."""
    return np.array([shingles.sum(dtype=np.uint64), scramble(shingles).sum(dtype=np.uint64)]).tobytes() if len(shingles) else None


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_no = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for part in text_slices(batch, max_bytes=8 << 20):
            sizes, prints, bands, signatures = [], [], [], []
            for shingles in shingle_sets(part.column("text")):
                sizes.append(len(shingles))
                prints.append(_fingerprint(shingles))
                if not len(shingles):
                    bands.append(None)
                    signatures.append(None)
                    continue
                least = minima(shingles)
                keys = window_hashes(least.astype(np.uint64), ROWS)[::ROWS] + band_no
                bands.append(scramble(keys).view(np.int64))
                cells = (least & np.uint32(2**BITS - 1)).astype(np.uint8)
                signatures.append((cells[::2] << 4 | cells[1::2]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("mark"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                ["doc_id", "mark", "n_shingles", "node", "bands", "signature"])


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures (rows of 64-bit integers): the share of equal cells, less
    the share of unequal minima whose low bits agree by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1)
    chance = 2.0 ** -BITS
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


class _Groups:
    """Disjoint groups of the rows of one table."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return self.parent
            self.parent = up

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            i = self.parent[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j


def _links(keys: list[str], comparison: Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]):
    """Within each group of equal ``keys``, compare rows at distance 1, 2, ... at once for all
    groups, leave out pairs that are connected already, and emit the links that connect more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            table = table.combine_chunks()
            new = np.zeros(table.num_rows, bool)
            for k in keys:
                values = table.column(k).to_numpy()
                new[1:] |= values[1:] != values[:-1]
            group, nodes = np.cumsum(new), table.column("node").to_numpy()
            # in a pair of different blocks, only rows of different blocks are compared
            block = table.column("block").to_numpy()
            own = table.column("x").to_numpy() == table.column("y").to_numpy()
            similar, groups, a, b = comparison(table), _Groups(table.num_rows), [], []
            members = np.arange(table.num_rows)
            for step in range(1, table.num_rows):
                members = members[members + step < table.num_rows]
                members = members[group[members] == group[members + step]]
                if not len(members):
                    break
                roots = groups.roots()
                i = members[(roots[members] != roots[members + step]) & (own[members] | (block[members] != block[members + step]))]
                for c in range(0, len(i), 65_536):
                    part = i[c:c + 65_536]
                    for k in part[similar(part, part + step)].tolist():
                        if groups.join(k, k + step):
                            a.append(nodes[k])
                            b.append(nodes[k + step])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return run


def _signatures_agree(table: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells for rows i and j whether their signatures allow a link."""
    cells = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, -1)
    return lambda i, j: estimated_similarity(cells[i], cells[j]) >= LEAST_ESTIMATE


def _sets_agree(table: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Tells for rows i and j whether their full sets are similar enough."""
    possible = _signatures_agree(table)
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]

    def linked(i: int, j: int) -> bool:
        small, large = sorted((len(sets[i]), len(sets[j])))
        if 100 * small < SIMILAR_PERCENT * large:
            return False
        both = np.concatenate([sets[i], sets[j]])
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= SIMILAR_PERCENT * (small + large - shared)

    def agree(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        result = possible(i, j)
        for k in np.flatnonzero(result):
            result[k] = linked(i[k], j[k])
        return result

    return agree


def _in_blocks(members: DataFrame, key: str, blocks: str) -> DataFrame:
    """Repeat each row for the pairs of blocks (``x`` <= ``y``) that its block takes part in."""
    n = F.greatest(F.lit(1), F.ceil(F.expr(blocks)))
    return (members.withColumn("_n", n).withColumn("block", F.pmod(F.xxhash64("node"), F.col("_n")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)))
            .withColumn("x", F.least("block", "_other")).withColumn("y", F.greatest("block", "_other"))
            .drop("_n", "_other")
            .repartition(key, "x", "y").sortWithinPartitions(key, "x", "y", "node"))


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its shingle set; of an id with several texts only the class's own stays."""
    kept = ["node", "component", "n_shingles", "signature"]
    for batch in batches:
        for part in text_slices(batch, max_bytes=8 << 20):
            sets = shingle_sets(part.column("text"))
            own = pa.array([_fingerprint(s) == node.as_py() for s, node in zip(sets, part.column("node"))], pa.bool_())
            yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             [*kept, "shingles"]).filter(own)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, itself included; the row with
    that id is kept.  Null and empty texts and texts without words are linked with nothing.
    Rows with a null id take part in no group and are kept; their ``component_id`` is null.
    """
    return _grouped(docs).drop("mark")


def _mark(text: Column) -> Column:
    """Tells texts under one id apart."""
    return F.xxhash64(text.cast("string"))


def _grouped(docs: DataFrame) -> DataFrame:
    """The same, with each row's text ``mark``."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = named.withColumn("mark", _mark(F.col("text")))
    sketches = stored(marked.mapInArrow(_sketch, "doc_id long, mark long, n_shingles long, node binary, bands array<long>, signature binary"), "sketches")
    classes = stored(sketches.where("doc_id is not null and node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "signature"))), "shingle-classes")

    keys = classes.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = keys.join(shared, "band").join(classes.select("node", "signature"), "node")
    near = _in_blocks(members, "band", f"members / {BLOCK_CLASSES}").mapInArrow(_links(["band", "x", "y"], _signatures_agree), _LINK)
    grouped = connected_components(near.distinct())

    chosen = stored(classes.drop("bands").join(grouped, "node"), "near-classes")
    sets = named.join(chosen, "doc_id").select("node", "component", "n_shingles", "signature", "text").mapInArrow(
        _with_sets, "node binary, component binary, n_shingles long, signature binary, shingles binary")
    sizes = chosen.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    exact = _in_blocks(sets.join(sizes, "component"), "component", f"total / {BLOCK_SHINGLES}")
    found = connected_components(exact.mapInArrow(_links(["component", "x", "y"], _sets_agree), _LINK).distinct())

    placed = classes.select("node", "doc_id").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answers = stored(placed.join(smallest, "component").select("node", "component_id"), "near-groups")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id"))
    return sketches.join(answers, "node", "left").withColumn("component_id", own).select(
        "doc_id", "mark", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    The join needs only ids and text marks of rows that go; Spark broadcasts them if their measured
    size allows it.  Of different texts under one id, each goes or stays by itself.
    """
    groups = stored(_grouped(docs), "near-copies")
    gone = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    whole = docs.select(F.struct("*").alias("doc"))
    same = (F.col("doc.doc_id").cast("long") == F.col("_id")) & (_mark(F.col("doc.text")) == F.col("_mark"))
    return whole.join(gone, same, "left_anti").select("doc.*")
