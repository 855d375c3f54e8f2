"""Embedding whitening from a weighted covariance over distinct vectors.

Identical vectors are grouped first and counted.  The covariance is a sum of centred matrix
products over the distinct ones, each weighing one or as much as its copies; every distinct vector
is whitened once and joined back to its rows.  What reaches Spark's driver is one matrix for each
vector length, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored

#: Entries are multiplied by this, rounded down and held within +-LARGEST.
SCALE, LARGEST = 256, 2**31
#: Directions whose variance is below this share of the largest one count as constant.
CONSTANT = 1e-12
#: Partial matrices are added in so many groups first, so that no task gathers those of all tasks.
GROUPS = 256
_LIMIT = 2**63 - 1


class Whitening(NamedTuple):
    """How vectors of one length are whitened: ``(x - sums / n) @ directions``."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]


def _vectors(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each vector length of a batch: the length, the row numbers and the vectors."""
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, batch.column(column).take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight and weighted sum of a task's vectors."""
    total: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for size, rows, x in _vectors(batch, "x"):
            weight = batch.column("weight").to_numpy()[rows]
            n, sums = total.get(size, (0, 0))
            total[size] = n + int(weight.sum()), sums + (x * weight[:, None]).sum(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(total, pa.int32()), pa.array([n for n, _ in total.values()], pa.int64()), pa.array([s for _, s in total.values()], pa.list_(pa.int64()))],
        ["size", "n", "sums"])


def _add(table: pa.Table) -> pa.Table:
    """The sum of equally long ``products``, under the first row's other columns."""
    values = table.column("products").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(0)
    return table.slice(0, 1).set_column(table.schema.get_field_index("products"), "products", pa.array([values], pa.list_(pa.float64())))


def covariances(vectors: DataFrame, column: str, means: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance matrix of the arrays in ``column`` by their ``size``, weighted by ``weight``;
    ``means`` has each size's total weight and mean."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, rows, x in _vectors(batch, column):
                centred = x - means[size][1]
                total[size] = total.get(size, 0) + (centred * batch.column("weight").to_numpy()[rows, None]).T @ centred
        for size, matrix in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * size, pa.int32()), pa.array(range(size), pa.int32()), pa.array(list(matrix), pa.list_(pa.float64()))], ["size", "line", "products"])

    schema = "size int, line int, part int, products array<double>"
    parts = vectors.select("size", "weight", column).mapInArrow(products, "size int, line int, products array<double>").select(
        "size", "line", (F.spark_partition_id() % GROUPS).alias("part"), "products")
    lines = parts.groupBy("size", "line", "part").applyInArrow(_add, schema).groupBy("size", "line").applyInArrow(_add, schema)
    found = {size: np.zeros((size, size)) for size in means}
    for row in lines.collect():
        found[row["size"]][row["line"]] = np.array(row["products"]) / means[row["size"]][0]
    return found


def _fit(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """Whitening of each vector length."""
    parts = distinct.select("size", "weight", "x").mapInArrow(_sums, "size int, n long, sums array<long>")
    counts = {r["size"]: int(r["n"]) for r in parts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    sums: dict[int, list[int]] = {size: [0] * size for size in counts}
    for row in parts.select("size", F.posexplode("sums").alias("at", "x")).groupBy("size", "at").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect():
        sums[row["size"]][row["at"]] = int(row["x"])
    fitted = {}
    for size, matrix in covariances(distinct, "x", {size: (n, np.array(sums[size], float) / n) for size, n in counts.items()}).items():
        values, vectors = np.linalg.eigh(matrix)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        varies = values > CONSTANT * max(values[0], 0)
        scale = np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
        trace = np.trace(matrix)
        fitted[size] = Whitening(counts[size], sums[size], vectors * scale, (np.where(varies, values, 0) / (trace or 1)).tolist())
    return fitted


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Sum over entries of ``(n * x - sums)**2``, exact; beyond 64 bits it stops at the largest value."""
    widest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    if widest**2 * len(sums) < _LIMIT:
        return ((n * x - np.array(sums, np.int64))**2).sum(1)
    return np.array([min(_LIMIT, sum((n * int(v) - s)**2 for v, s in zip(row, sums))) for row in x], np.int64)


def _whiten(fitted: dict[int, Whitening]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows, x in _vectors(batch, "x"):
                model, own = fitted[size], batch.take(pa.array(rows))
                white = (x - np.array(model.sums, float) / model.n) @ model.directions
                yield pa.RecordBatch.from_arrays(
                    [own.column("key"), own.column("size"), own.column("weight"), pa.array([model.n] * len(rows), pa.int64()),
                     pa.array(deviations(x, model.n, model.sums)), pa.array(list(white), pa.list_(pa.float64()))],
                    ["key", "size", "weight", "n", "deviation", "white"])

    return run


def whiten_vectors(vectors: DataFrame, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for every vector and
    its first ``components`` principal components (fewer, if it is shorter).

    ``n`` is the number of distinct vectors that the fit weighs, or of all rows with
    ``weigh_copies``; ``deviation`` the exact squared distance from their mean, times ``n`` squared;
    ``explained`` a component's share of the variance; ``identity_error`` how far the whitened
    vectors' covariance is from the identity at most.  Rows whose vector is null, empty or holds
    null or non-finite entries are left out; other rows stay, repeated and null ids included.
    Vectors of each length are whitened by themselves.  Components without variance are 0.
    """
    spark = vectors.sparkSession
    good = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * SCALE))))
    rows = vectors.where(F.coalesce(good, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", whole.alias("x"))
    # a digest stands for its vector wherever rows move
    keyed = rows.select("vec_id", "x", F.unhex(F.sha2(F.array_join(F.col("x").cast("array<string>"), ",").cast("binary"), 256)).alias("key"))
    weight = F.count(F.lit(1)) if weigh_copies else F.lit(1).cast("long")
    distinct = stored(keyed.groupBy("key").agg(F.first("x").alias("x"), weight.alias("weight")).withColumn("size", F.size("x")), "distinct-vectors")

    fitted = _fit(distinct, components)
    white = stored(distinct.mapInArrow(_whiten(fitted), "key binary, size int, weight long, n long, deviation long, white array<double>"), "whitened-vectors")
    facts = []
    for size, model in fitted.items():
        width, varies = model.directions.shape[1], np.array(model.explained) > 0
        own = white.where(F.col("size") == size).withColumn("size", F.lit(width))
        spread = covariances(own, "white", {width: (model.n, np.zeros(width))})[width]
        error = float(np.abs(spread - np.eye(width))[np.ix_(varies, varies)].max(initial=0))
        facts += [(size, at, explained, error) for at, explained in enumerate(model.explained)]
    shares = spark.createDataFrame(facts, "size int, at int, explained double, identity_error double")
    return (keyed.select("vec_id", "key").join(white, "key").select("vec_id", "size", "n", "deviation", F.posexplode("white").alias("at", "whitened"))
            .join(shares, ["size", "at"])
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", "explained", "identity_error"))
