"""Ranked lexical search: the best documents for every item of a query set.

All items meet all documents, in blocks, as dense matrix products: the vocabulary of a block of
items against the impacts that its terms have in a block of documents.  Weights are cut into
limbs of 20 bits, so that no sum inside a product reaches 2**53 and float64 stays exact; the
products are added as 64-bit integers.  Of each block only documents that can still enter an
item's result stay, ties included.

The query set is taken in groups of bounded text size, each with its own pass over the documents,
so that no task holds more than one group's vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from demandmart.llm.common import stored, text_slices

#: Bytes of item text whose vocabulary a task holds at once; a longer item makes its own group.
ITEM_BYTES = 4 << 20
#: Items, terms and documents of one product.
ITEM_BLOCK, TERM_BLOCK, DOC_BLOCK = 256, 4096, 1024
#: With 20 bits a weight, 20 bits an impact and 2**12 terms, sums stay below 2**52.
LIMB_BITS = 20
#: How strongly a document's length counts, in percent.
LENGTH_PERCENT = 75

_PIECE = 1 << 20
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_runs(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a piece of about a megabyte at a time."""
    text, a = text.translate(_FOLD), 0
    while a < len(text):
        b = text.find(b" ", a + _PIECE)
        b = len(text) if b < 0 else b
        yield text[a:b].split()
        a = b


class ItemGroup(NamedTuple):
    """Items as sparse rows: ``count[i]`` times term ``term[i]`` in item ``item[i]``, by item."""

    ids: np.ndarray
    terms: dict[bytes, int]
    item: np.ndarray
    term: np.ndarray
    count: np.ndarray


def item_group(rows: list[Row]) -> ItemGroup:
    """Number the terms of ``rows`` (``item_id, text``)."""
    terms: dict[bytes, int] = {}
    entries = []
    for number, row in enumerate(rows):
        counts = Counter(term for run in term_runs((row["text"] or "").encode()) for term in run)
        entries += [(number, terms.setdefault(term, len(terms)), n) for term, n in counts.items()]
    item, term, count = np.array(entries, np.int64).reshape(-1, 3).T
    return ItemGroup(np.array([row["item_id"] for row in rows], np.int64), terms, item, term, count)


def _count_terms(terms: dict[bytes, int]):
    """Length of every document in terms, and how often it holds each of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                lengths, held, counts = [], [], []
                for text in part.column("text").cast(pa.binary()):
                    length, found = 0, Counter()
                    for words in term_runs(text.as_py() or b""):
                        length += len(words)
                        found.update(map(terms.get, words))
                    found.pop(None, None)
                    lengths.append(length)
                    held.append(list(found))
                    counts.append(list(found.values()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                    ["doc_id", "length", "terms", "counts"])

    return run


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What an occurrence count adds in a document of so many terms; below a million."""
    # the product of three counts can pass 64 bits, so it is formed with Python's integers
    norm = np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * documents // total for n in lengths.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * norm)


def exact_products(impact: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``impact @ weights`` of whole numbers as 64-bit integers, by float64 products of limbs."""
    total = np.zeros((len(impact), weights.shape[1]), np.int64)
    for shift in range(0, max(1, int(weights.max(initial=0)).bit_length()), LIMB_BITS):
        limb = (weights >> shift) & (2**LIMB_BITS - 1)
        total += (impact @ limb.astype(np.float64)).astype(np.int64) << shift
    return total


class _Best:
    """The k best documents of every item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in scores (documents by items, items from number ``first``)."""
        row, item = np.nonzero(scores >= self.least[first:first + scores.shape[1]])
        item_no = np.append(self.item, item + first)
        doc, score = np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item_no))
        item_no, doc, score = item_no[order], doc[order], score[order]
        place = np.arange(len(item_no)) - np.searchsorted(item_no, item_no)
        self.least[item_no[place == self.k - 1]] = score[place == self.k - 1]
        self.item, self.doc, self.score = (x[place < self.k] for x in (item_no, doc, score))


def _rank(group: ItemGroup, weights: np.ndarray, documents: int, total: int, k: int):
    """The k best documents of every item among those of one task."""
    blocks = []
    for first in range(0, len(group.ids), ITEM_BLOCK):
        own = slice(*np.searchsorted(group.item, [first, first + ITEM_BLOCK]))
        terms, column = np.unique(group.term[own], return_inverse=True)
        blocks.append((first, min(ITEM_BLOCK, len(group.ids) - first), terms, column, group.item[own] - first, group.count[own] * weights[group.term[own]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(group.ids), k)
        for batch in batches:
            for a in range(0, batch.num_rows, DOC_BLOCK):
                part = batch.slice(a, DOC_BLOCK)
                docs, held = part.column("doc_id").to_numpy(), part.column("terms")
                row = np.repeat(np.arange(len(docs)), np.diff(held.offsets.to_numpy()))
                term = held.flatten().to_numpy()
                value = impacts(part.column("counts").flatten().to_numpy().astype(np.int64), part.column("length").to_numpy()[row], documents, total)
                for first, items, terms, column, item, weight in blocks:
                    scores = np.zeros((len(docs), items), np.int64)
                    for b in range(0, len(terms), TERM_BLOCK):
                        tile = terms[b:b + TERM_BLOCK]
                        at = np.minimum(np.searchsorted(tile, term), len(tile) - 1)
                        hit = tile[at] == term
                        impact = np.zeros((len(docs), len(tile)))
                        impact[row[hit], at[hit]] = value[hit]
                        inside = (column >= b) & (column < b + TERM_BLOCK)
                        dense = np.zeros((len(tile), items), np.int64)
                        dense[column[inside] - b, item[inside]] = weight[inside]
                        scores += exact_products(impact, dense)
                    best.add(first, docs, scores)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (group.ids[best.item], best.doc, best.score)], ["item_id", "doc_id", "score"])

    return run


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents with the highest scores above 0 for every item.

    A document's score adds, over the item's terms with repeats, the term's rarity among all
    documents times its impact in this one.  Equal scores rank by ``doc_id``.  Rows with a null id
    take no part; of items that repeat an id, the greatest text counts; documents that repeat an
    id count one by one.  Null texts and texts without terms match nothing.
    """
    spark = docs.sparkSession
    named = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.max(F.col("text").cast("string")).alias("text"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(size / ITEM_BYTES))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(groups):
        group = item_group(named.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == number).orderBy("item_id").collect())
        if not group.terms:
            continue
        counted = stored(texts.mapInArrow(_count_terms(group.terms), "doc_id long, length long, terms array<int>, counts array<int>"), "term-counts")
        documents, total = counted.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        weights = np.zeros(len(group.terms), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("holders")).collect():
            weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row["holders"] + 1)))
        matches = counted.where(F.size("terms") > 0).mapInArrow(_rank(group, weights, documents, total, k), found.schema)
        found = found.unionByName(matches)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
