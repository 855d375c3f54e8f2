"""Streams give the batch result whatever the batching, order and restarts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from demandmart.operators.pages import STATUS_LOADED, classify_attempts
from demandmart.operators.staging import current_records
from demandmart.streaming.load_quality import load_quality_counts, read_load_quality, start_load_quality
from demandmart.streaming.page_history import read_page_history, start_page_history
from demandmart.streaming.series_current import read_series_current, start_series_current
from tests.frames import assert_same_rows


class _Rel:
    """Adapter so a Spark DataFrame can stand where the comparer expects a DuckDB result."""

    def __init__(self, df):
        self._df = df

    def df(self):
        return self._df.toPandas()


def _split_files(df, folder, parts):
    """Write ``df`` in random order as ``parts`` files, returned oldest first."""
    shuffled = df.withColumn("_p", (F.rand(7) * parts).cast("int"))
    paths = []
    for p in range(parts):
        out = os.path.join(folder, f"part{p}")
        shuffled.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _move_in(paths, source):
    os.makedirs(source, exist_ok=True)
    for i, part in enumerate(paths):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(os.path.join(part, name), os.path.join(source, f"{i:03d}-{name}"))


def test_series_current_with_restart(spark, data_dirs):
    raw = spark.read.parquet(f"{data_dirs['odd']}/raw_series.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split_files(raw, os.path.join(work, "parts"), 5)
    source, table, ckpt = (os.path.join(work, n) for n in ("source", "table", "ckpt"))
    _move_in(parts[:2], source)
    start_series_current(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    _move_in(parts[2:], source)
    start_series_current(spark, source, table, ckpt, max_files_per_trigger=2).awaitTermination()
    result = read_series_current(spark, table)
    assert_same_rows(result, _Rel(current_records(raw).select(*result.columns)))


def test_page_history_exactly_once(spark, data_dirs):
    results = spark.read.parquet(f"{data_dirs['odd']}/scrape_results.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split_files(results, os.path.join(work, "parts"), 3)
    source, history, ckpt = (os.path.join(work, n) for n in ("source", "history", "ckpt"))
    _move_in(parts[:1], source)
    start_page_history(spark, source, history, ckpt).awaitTermination()
    _move_in(parts[1:], source)
    start_page_history(spark, source, history, ckpt, max_files_per_trigger=1).awaitTermination()
    start_page_history(spark, source, history, ckpt).awaitTermination()
    got = read_page_history(spark, history)
    expected = classify_attempts(results).where(F.col("status") == STATUS_LOADED).select(*got.columns)
    assert got.count() == got.select("fetch_id").distinct().count()
    assert_same_rows(got, _Rel(expected))


def test_load_quality_updates_earlier_days(spark, data_dirs):
    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/raw_series.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split_files(raw, os.path.join(work, "parts"), 4)
    source, table, ckpt = (os.path.join(work, n) for n in ("source", "table", "ckpt"))
    _move_in(parts[:2], source)
    start_load_quality(spark, source, table, ckpt).awaitTermination()
    _move_in(parts[2:], source)
    start_load_quality(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = read_load_quality(spark, table)
    assert_same_rows(got, _Rel(load_quality_counts(raw).select(*got.columns)))
