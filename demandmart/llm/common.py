"""Helpers shared by the corpus operators: stored intermediates and Arrow batch handling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from demandmart.session import new_work_folder

#: A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared folder and return the stored table.

    Later steps read the files, so a lost executor never forces the work before them to run
    again.  The shuffle files behind the written table are released when the write ends.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together (one row at
    least), so that memory follows bytes, not row counts."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """From batches sorted by ``keys``, none of them null, yield tables that never cut a group of equal keys.

    One table may hold many small groups; the rows of a group that crosses batches are kept
    until it ends.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last = [batch.column(k)[-1].as_py() for k in keys]
        same = np.ones(batch.num_rows, dtype=bool)
        for k in keys:
            # compared by Arrow: numpy drops zero bytes at the end of a binary value
            same &= pc.equal(batch.column(k), batch.column(k)[-1]).to_numpy(zero_copy_only=False)
        first = int(np.argmax(same))
        if first or (held and [held[-1].column(k)[-1].as_py() for k in keys] != last):
            head = [*held, batch.slice(0, first)] if first else held
            yield pa.Table.from_batches(head)
            held = []
        held.append(batch.slice(first))
    if held:
        yield pa.Table.from_batches(held)


def pack(values: np.ndarray) -> bytes:
    """Compress integers by byte planes: small numbers cost about a byte each."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpack(data: bytes, count: int, dtype: str) -> np.ndarray:
    """Undo ``pack``."""
    width = np.dtype(dtype).itemsize
    if not count:
        return np.empty(0, dtype)
    raw = pa.decompress(data, decompressed_size=count * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, count).T).view(dtype).ravel()
