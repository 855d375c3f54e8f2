"""Removal of superseded table versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demandmart.operators.staging import current_records
from demandmart.plans import load_jobs
from demandmart.plans.common import raw_series
from demandmart.schemas import RAW_SERIES
from demandmart.sources.retention import VersionedTable
from demandmart.sources.storage import committed_versions, overwrite_snapshot, read_current


def test_yearly_loads_keep_the_newest_two_versions(spark, data_dirs, tmp_path):
    raw = raw_series(spark, data_dirs["odd"])
    found = load_jobs.expire_old_versions_job(spark, data_dirs["odd"], str(tmp_path)).orderBy("version").collect()
    years = sorted(r[0] for r in raw.select(F.year("_loaded_at")).distinct().collect())
    assert [r.version for r in found] == list(range(1, len(years) + 1)) and [r.is_kept for r in found] == [False] * (len(years) - 2) + [True] * 2
    for row, year in zip(found, years):
        loaded = raw.where(F.year("_loaded_at") <= year)
        assert (row.loaded_through, row.row_count) == (loaded.agg(F.max("_loaded_at")).first()[0], current_records(loaded).count())
    newest, expected = read_current(spark, f"{tmp_path}/raw_series", schema=RAW_SERIES), current_records(raw)
    assert newest.exceptAll(expected).isEmpty() and expected.exceptAll(newest).isEmpty()
    removed = spark.read.parquet(f"{tmp_path}/removals").first()
    assert removed.files > 0 and removed.bytes > 0
    assert len([name for name in os.listdir(tmp_path / "raw_series") if name.startswith("v")]) == 2


def test_only_own_superseded_versions_go(spark, tmp_path):
    root, data = str(tmp_path), spark.range(3)
    other, _ = overwrite_snapshot(data, root)
    table = VersionedTable(spark, root, keep=1)
    first, second = table.add(data), table.add(data)
    (tmp_path / os.path.basename(first) / "notes.txt").write_text("someone else's file")
    assert table.expire().files > 0 and table.expire() == (0, 0)
    assert committed_versions(spark, root) == [other, os.path.basename(second)]
    assert [name for name in os.listdir(first) if not name.startswith(".")] == ["notes.txt"]
    assert spark.read.parquet(second).count() == spark.read.parquet(f"{root}/{other}").count() == 3
