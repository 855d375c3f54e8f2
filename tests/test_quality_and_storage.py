"""Data checks catch planted defects; publishing never exposes a failed or empty build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from demandmart.plans.mart_jobs import build_mart_version
from demandmart.sources.storage import (
    committed_versions,
    export_markdown,
    manifest_expected,
    overwrite_snapshot,
    read_current,
)
from demandmart.sources.tables import scan_table


def _tables(spark):
    staged = spark.createDataFrame([("2023-01", "448", 1.0), ("2023-02", "448", None)],
                                   "period string, category_code string, sales_millions double")
    dim_date = spark.createDataFrame([("2023-01",), ("2023-01",)], "period string")
    dim_category = spark.createDataFrame([("4481",)], "category_code string")
    dim_region = spark.createDataFrame([("US",)], "region_code string")
    fact = staged
    return {"stg_series": staged, "dim_date": dim_date, "dim_category": dim_category, "dim_region": dim_region,
            "fact_sales": fact}


def test_empty_snapshot_is_refused(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    first = spark.createDataFrame([(1,)], "x int")
    overwrite_snapshot(first, root)
    with pytest.raises(ValueError):
        overwrite_snapshot(first.where("x > 1"), root)
    assert [r["x"] for r in read_current(spark, root).collect()] == [1]
    assert len(committed_versions(spark, root)) == 1


def test_failed_build_keeps_previous_mart(spark, data_dirs):
    root = tempfile.mkdtemp(prefix="mart-")
    raw = scan_table(spark, data_dirs["sf0.001"], "raw_series")
    build_mart_version(spark, raw, root)
    before = read_current(spark, root, "fact_sales").count()
    broken = raw.withColumn("cell_value", F.when(F.col("cell_value").isNotNull(), F.col("cell_value"))
                            .otherwise(F.raise_error(F.lit("broken load"))))
    with pytest.raises(Exception):
        build_mart_version(spark, broken, root)
    assert len(committed_versions(spark, root)) == 1
    assert read_current(spark, root, "fact_sales").count() == before
    checks = read_current(spark, root, "checks")
    assert checks.count() == 14


def test_export_is_idempotent_and_one_file_per_slug(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    # Invented page texts for the test.
    pages = spark.createDataFrame([
        ("http://example.com/a-b?x=1#top", "src", "older", t),
        ("https://example.com/a_b?x=1#top", "src", "newer é", t + dt.timedelta(seconds=5)),
        ("https://example.com/c", None, "  ", t),
    ], "url string, source_name string, content string, scraped_at timestamp_ntz")
    first = {r["file_name"]: r for r in export_markdown(pages, folder).collect()}
    snapshot = {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)}
    second = {r["file_name"]: r for r in export_markdown(pages, folder).collect()}
    assert first == second
    assert {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder)} == snapshot
    assert snapshot["example_com_a_b_x_1_top.md"] == "newer é".encode("utf-8")
    assert first["example_com_a_b_x_1_top.md"]["n_bytes"] == len("newer é".encode("utf-8"))
    expected = {r["file_name"]: r["n_bytes"] for r in manifest_expected(pages).collect()}
    assert expected == {n: r["n_bytes"] for n, r in first.items()}


def test_mart_with_observed_regions(spark, data_dirs):
    root = tempfile.mkdtemp(prefix="mart-regions-")
    raw = scan_table(spark, data_dirs["odd"], "raw_series")
    build_mart_version(spark, raw, root, regions_from_data=True)
    regions = read_current(spark, root, "dim_region")
    assert regions.count() == raw.select("geo_level").distinct().count() > 1
    checks = {(r["table_name"], r["check_name"]): r["failures"] for r in read_current(spark, root, "checks").collect()
              if r["table_name"] == "dim_region"}
    assert checks == {("dim_region", "not_null"): 0, ("dim_region", "unique"): 0}
