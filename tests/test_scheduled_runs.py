"""Scheduled runs against a lasting folder."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from demandmart.plans import load_jobs, scheduled_jobs
from demandmart.plans.common import raw_series
from demandmart.plans.mart_jobs import build_mart_version
from demandmart.schemas import API_PAYLOADS, PAGE_RESPONSES, RAW_SERIES, SCRAPE_TARGETS
from demandmart.sources.fetch import fetch_pages, read_series_api
from demandmart.sources.storage import committed_versions, read_current
from demandmart.sources.tables import scan_table

DAY = dt.datetime(2024, 1, 1)


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_series_run_equals_merge_and_rebuild_and_repeats_safely(spark, data_dirs, tmp_path):
    data_dir, root = data_dirs["sf0.001"], str(tmp_path / "series")
    first = scheduled_jobs.scheduled_series_run_job(spark, data_dir, root)
    answers = scan_table(spark, data_dir, "api_payloads")
    merged = load_jobs.merge_records_with_report(raw_series(spark, data_dir).transform(load_jobs.current_records),
                                                 load_jobs.decode_payloads(answers.where("http_status < 400"))).drop("outcome")
    plain = str(tmp_path / "plain")
    build_mart_version(spark, merged, plain)
    assert _same(first, read_current(spark, plain, "fact_sales"))
    assert _same(first, scheduled_jobs.scheduled_series_run_job(spark, data_dir, root))
    assert spark.read.parquet(f"{root}/api_answers").count() == answers.count()
    assert read_current(spark, f"{root}/mart", "checks").count() == 14
    reports = spark.read.parquet(f"{root}/load_reports").orderBy("version").collect()
    assert [r.requests_failed for r in reports] == [answers.where("http_status >= 400").count()] * 2
    assert reports[0].records_fetched > 0 and (reports[1].rows_inserted, reports[1].rows_updated) == (0, 0)


def test_series_run_without_records_keeps_the_previous_version(spark, data_dirs, tmp_path):
    root = str(tmp_path)
    scheduled_jobs.scheduled_series_run_job(spark, data_dirs["sf0.001"], root)
    before = committed_versions(spark, f"{root}/mart")
    # made-up answers: a refused request that carries records, and an error page
    body = '[["cell_value","time","category_code"],["5","2024-01","448"]]'
    answers = spark.createDataFrame([(-1, "2024-01", "US", body, 500, DAY), (-2, "2024-01", "US", "<html>", 200, DAY)], API_PAYLOADS)
    with pytest.raises(ValueError):
        scheduled_jobs.run_series_load(spark, answers, raw_series(spark, data_dirs["sf0.001"]), root)
    assert committed_versions(spark, f"{root}/mart") == before
    assert spark.read.parquet(f"{root}/api_answers").where("payload_id < 0").count() == 2


def test_series_run_takes_live_answers_and_asks_once(spark, tmp_path, monkeypatch):
    # made-up answers of the statistics API
    recorded = {f"2023-0{m}|us:*": json.dumps([["cell_value", "time", "category_code", "data_type_code", "seasonally_adj"], [f"{m}.50", f"2023-0{m}", "448", "SM", "no"]])
                for m in (1, 2)}
    path = str(tmp_path / "recorded.json")
    with open(path, "w", encoding="utf-8") as file:
        json.dump(recorded, file)
    monkeypatch.setenv("RECORDED_API_FILE", path)
    spark.sparkContext.environment["RECORDED_API_FILE"] = path
    answers = read_series_api(spark, "2023-01", "2023-02", ["us:*"], transport="tests.recorded_api:recorded_transport")
    scheduled_jobs.run_series_load(spark, answers, spark.createDataFrame([], RAW_SERIES), str(tmp_path))
    with open(f"{path}.calls", encoding="utf-8") as calls:
        assert sorted(calls.read().split()) == sorted(recorded)
    fact = read_current(spark, f"{tmp_path}/mart", "fact_sales").collect()
    assert sorted((r.period, r.region_code, r.sales_millions) for r in fact) == [("2023-01", "us:*", 1.5), ("2023-02", "us:*", 2.5)]
    assert spark.read.parquet(f"{tmp_path}/api_answers").count() == 2


def test_order_of_series_runs_of_one_moment_does_not_matter(spark, tmp_path):
    # made-up answers and a made-up stored value of the same moment
    def answer(number, value):
        body = json.dumps([["cell_value", "time", "category_code", "data_type_code", "seasonally_adj"], [value, "2024-01", "448", "SM", "no"]])
        return spark.createDataFrame([(number, "2024-01", "US", body, 200, DAY)], API_PAYLOADS)

    first = spark.createDataFrame([("9", None, "2024-01", "no", "448", "SM", "US", DAY)], RAW_SERIES)
    for root, order in (("a", (1, 2)), ("b", (2, 1))):
        for number in order:
            scheduled_jobs.run_series_load(spark, answer(number, str(4 + number)), first, str(tmp_path / root))
        assert [r.cell_value for r in read_current(spark, str(tmp_path / root / "mart"), "series").collect()] == ["6"]


def test_page_outcomes(spark):
    # made-up answers of the page fetcher
    answers = [(1, "object", "text", None, None, DAY), (2, "object", "", "plain", None, DAY), (3, "mapping", None, "plain", None, DAY),
               (4, "mapping", "", "", None, DAY), (5, "list", "text", None, None, DAY), (6, None, "text", None, None, DAY),
               (7, "object", "text", None, "timed out", DAY), (8, "mapping", " ", "plain", None, DAY), (99, "object", "text", None, None, DAY)]
    targets = spark.createDataFrame([(i, f"http://a.example/{i}", None, DAY) for i in range(1, 10)], SCRAPE_TARGETS)
    got = {r.target_id: (r.status, r.content, r.error) for r in
           scheduled_jobs.recorded_outcomes(targets, spark.createDataFrame(answers, PAGE_RESPONSES)).collect()}
    assert got == {1: ("loaded", "text", None), 2: ("failed", None, "object without markdown"), 3: ("loaded", "plain", None),
                   4: ("empty", None, None), 5: ("failed", None, "unexpected answer: list"), 6: ("failed", None, "unexpected answer: none"),
                   7: ("failed", None, "timed out"), 8: ("loaded", " ", None), 9: ("failed", None, "no answer")}


def test_page_runs_extend_history_and_keep_winning_files(spark, tmp_path):
    root = str(tmp_path)
    targets = spark.createDataFrame([("http://a.example/x", "a"), ("http://a.example/y", "a")], "url string, source_name string")

    def run(text, scraped_at, loaded_at):
        def fetch(row):
            if row["url"].endswith("y"):
                raise OSError("unreachable")
            return text

        fetched = fetch_pages(targets, fetch, clock=lambda row: scraped_at)
        scheduled_jobs.run_page_load(spark, scheduled_jobs.fetched_outcomes(fetched), root, loaded_at)
        with open(os.path.join(root, "corpus", "a_example_x.md"), encoding="utf-8") as page:
            return page.read()

    assert run("new", DAY, DAY) == "new"
    assert run("older scrape, landed late", DAY - dt.timedelta(days=9), DAY + dt.timedelta(days=1)) == "new"
    assert run("newest é", DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=2)) == "newest é"
    assert run("newest a", DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=3)) == "newest é"
    assert spark.read.parquet(f"{root}/raw_pages").count() == 4
    assert [(r.loaded, r.targets) for r in spark.read.parquet(f"{root}/load_reports").collect()] == [(1, 2)] * 4
