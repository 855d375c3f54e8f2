"""Exact top-k search by inner product with a table of pivot distances.

Distances from every vector to a few dozen pivots are computed once and stored with it.  For a query they bound
each candidate's distance from below (the largest difference over all pivots), and with the
lengths of both vectors its inner product from above.  Candidates are evaluated in the order of
their bounds until none left can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.llm.common import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
PIVOTS = 32
#: Queries and candidates of one block: a task holds one block of each.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8192
#: Candidates evaluated between two looks at the bounds.
STEP = 256
_LIMIT = 2**63 - 1


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (array of double with whole numbers) and its length ``size``.  Vectors that
    are null, empty or hold null or non-finite components are left out, and so are null ids."""
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("v")
    return (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)) & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole)
            .select("vec_id", F.col("v").alias("vector"), F.size("v").alias("size")))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows; beyond 64 bits they stop at the ends of the range."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -_LIMIT - 1, _LIMIT).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def pivot_distances(vector: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of a vector to each pivot."""
    return np.sqrt(((pivots - vector)**2).sum(1))


class Block(NamedTuple):
    """Vectors of one length with their ids and distances to the pivots."""

    vectors: np.ndarray
    ids: np.ndarray
    to_pivots: np.ndarray


def search_block(queries: Block, candidates: Block, k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's k best candidates, its own id excluded."""
    table, ids, to_pivots = candidates
    squares, found = (table**2).sum(1), []
    for query, own, distances in zip(*queries):
        nearest = np.zeros(len(table))
        for p in range(to_pivots.shape[1]):
            np.maximum(nearest, np.abs(to_pivots[:, p] - distances[p]), out=nearest)
        length = (query**2).sum()
        # rounding is far below this slack
        bound = (length + squares - nearest**2) / 2 + 1e-9 * (length + squares) + 1
        order = np.argsort(-bound)
        order = order[ids[order] != own]
        best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best_ids) == k and bound[order[at]] < best_scores[-1]:
                break
            part = order[at:at + STEP]
            scores = np.append(best_scores, inner_products(query[None, :], table[part])[0])
            names = np.append(best_ids, ids[part])
            keep = _best(scores, names, k)
            best_scores, best_ids = scores[keep], names[keep]
        found += zip([int(own)] * len(best_ids), best_ids.tolist(), best_scores.tolist())
    return found


def _packed(vectors: DataFrame, block_rows: int, name: str) -> DataFrame:
    """Rows gathered into blocks of about ``block_rows`` vectors of one length."""
    counts = vectors.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    return (vectors.join(counts, "size").withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")))
            .groupBy("size", "block").agg(F.collect_list(F.struct("vec_id", "vector", "to_pivots")).alias(name)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of every query vector with all
    other vectors of its length, ties to the smaller ``vec_id``; fewer where there are fewer.

    ``is_query`` chooses the queries by ``vec_id``.  Rows with a query's own id are never its
    candidates; of rows that repeat an id, the greatest vector counts.
    """
    rows = stored(scaled_vectors(vectors).groupBy("vec_id").agg(F.max(F.struct("size", "vector")).alias("v")).select("vec_id", "v.*"), "scaled-vectors")
    chosen = rows.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots = {}
    for row in chosen:
        pivots.setdefault(row["size"], []).append(row["vector"])
    points = {size: np.array(own, float) for size, own in pivots.items()}

    @F.arrow_udf("array<double>")
    def to_pivots(vectors: pa.Array) -> pa.Array:
        return pa.array([pivot_distances(v.values.to_numpy(), points[len(v)]) if len(v) in points else [] for v in vectors], pa.list_(pa.float64()))

    rows = stored(rows.withColumn("to_pivots", to_pivots("vector")), "pivot-table")
    tables = _packed(rows, CANDIDATE_BLOCK, "candidates")
    queries = _packed(rows.where(is_query), QUERY_BLOCK, "queries").withColumnRenamed("block", "query_block")
    pairs = tables.join(queries, "size").repartition("size", "block", "query_block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: pa.ListScalar) -> Block:
            ids = rows.values.field("vec_id").to_numpy()
            vectors, distances = (rows.values.field(name).flatten().to_numpy().reshape(len(ids), -1) for name in ("vector", "to_pivots"))
            return Block(vectors, ids, distances)

        for batch in batches:
            for candidates, own in zip(batch.column("candidates"), batch.column("queries")):
                found = search_block(block(own), block(candidates), k)
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    found = pairs.select("candidates", "queries").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
