"""Fetching pages and reading the statistics API with injected network access, and
creating landing tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from demandmart.schemas import RAW_PAGES
from demandmart.sources.api import decode_payloads
from demandmart.sources.fetch import fetch_pages, fetched_markdown, read_series_api
from demandmart.sources.tables import ensure_table

T = dt.datetime(2025, 1, 1)


def _fake_fetcher(row):
    # Invented behaviour for the test: one failure, one empty page, one HTML page.
    if row["url"].endswith("/boom"):
        raise ConnectionError("refused")
    if row["url"].endswith("/empty"):
        return {"markdown": ""}
    if row["url"].endswith("/html"):
        return {"html": "<h1>Title</h1><p>Body &amp; more"}
    return "# page " + row["url"]


def test_fetch_pages_records_failures_and_converts_html(spark):
    targets = spark.createDataFrame([("https://a.io/boom", "a"), ("https://a.io/empty", "a"), ("https://a.io/html", "b"),
                                     ("https://a.io/ok", None)], "url string, source_name string")
    fetched = fetched_markdown(fetch_pages(targets, _fake_fetcher, partitions=2, clock=lambda row: T))
    got = {r["url"]: (r["markdown"], r["error"], r["scraped_at"]) for r in fetched.collect()}
    assert got["https://a.io/boom"][1] == "ConnectionError: refused"
    assert got["https://a.io/empty"][:2] == ("", None)
    assert got["https://a.io/html"][0] == "# Title\n\nBody & more"
    assert got["https://a.io/ok"] == ("# page https://a.io/ok", None, T)


def test_series_api_source_reads_one_partition_per_month_and_geo(spark, monkeypatch):
    header = ["cell_value", "error_data", "time_slot_id", "seasonally_adj", "category_code", "data_type_code", "time", "us"]
    recorded = {
        "2023-01|us:*": json.dumps([header, ["100", "no", "0", "no", "448", "SM", "2023-01", "1"]]),
        "2023-02|us:*": json.dumps([header, ["Z", "no", "0", "no", "448", "SM", "2023-02", "1"],
                                    ["5", "no", "0", "no", "4481", "SM", "", "1"]]),
    }
    path = os.path.join(tempfile.mkdtemp(prefix="api-"), "recorded.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(recorded, fh)
    monkeypatch.setenv("RECORDED_API_FILE", path)
    spark.sparkContext.environment["RECORDED_API_FILE"] = path
    payloads = read_series_api(spark, "2023-01", "2023-03", ["us:*"], transport="tests.recorded_api:recorded_transport")
    assert payloads.rdd.getNumPartitions() == 3
    rows = {(r["request_month"], r["http_status"]) for r in payloads.collect()}
    assert rows == {("2023-01", 200), ("2023-02", 200), ("2023-03", 204)}
    decoded = sorted((r["time_slot_id"], r["cell_value"]) for r in decode_payloads(payloads).collect())
    assert decoded == [("0", "5"), ("2023-01", "100"), ("2023-02", "Z")]


def test_ensure_table_keeps_existing_rows(spark):
    location = tempfile.mkdtemp(prefix="landing-")
    ensure_table(spark, "landing.raw_pages_test", RAW_PAGES, os.path.join(location, "raw_pages"))
    spark.createDataFrame([("https://a.io", "a", "x", T, T)], RAW_PAGES).write.insertInto("landing.raw_pages_test")
    again = ensure_table(spark, "landing.raw_pages_test", RAW_PAGES, os.path.join(location, "raw_pages"))
    assert again.count() == 1
    assert again.where(F.col("url") == "https://a.io").count() == 1
