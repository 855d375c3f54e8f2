"""Reports over small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from demandmart.operators import pages as P
from demandmart.operators import profiling
from demandmart.schemas import FACT_SALES, RAW_SERIES, SCRAPE_TARGETS, STAGED_SERIES

DAY = dt.datetime(2024, 1, 5)


def _loaded(month: int) -> dt.datetime:
    return dt.datetime(2024, month, 5)


def _fact(spark, rows):
    """Unadjusted sales of one region: period and value, then growth in a year and a month, and category."""
    def row(period, value, yearly=None, monthly=None, category="448"):
        return period, "US", category, "SM", "no", value, monthly, yearly

    return spark.createDataFrame([row(*r) for r in rows], FACT_SALES)


def test_revision_report(spark):
    def rows(code, *values):
        return [("2023-12", "US", code, "SM", "no", "no", value, _loaded(month)) for month, value in values]

    staged = spark.createDataFrame(
        rows("restated", (2, 100.0), (3, 90.0), (4, 120.0)) + rows("same", (2, 5.0), (3, 5.0)) + rows("once", (2, 1.0), (2, 2.0))
        + rows("to null", (2, 5.0), (3, None)) + rows("from zero", (2, 0.0), (3, 4.0)) + rows("twice in a load", (2, 1.0), (2, 2.0), (3, 3.0)),
        STAGED_SERIES)
    got = {r.category_code: (r.loads, r.first_value, r.latest_value, r.revision_pct) for r in profiling.revision_report(staged).collect()}
    assert got == {"restated": (3, 100.0, 120.0, pytest.approx(0.2)), "to null": (2, 5.0, None, None), "from zero": (2, 0.0, 4.0, None),
                   "twice in a load": (2, 2.0, 3.0, 0.5)}


def test_revision_report_shuffles_rows_once(spark):
    staged = spark.createDataFrame([], "period string, geo_level string, category_code string, data_type_code string, seasonally_adj string, sales_millions double, _loaded_at timestamp_ntz")
    plan = profiling.revision_report(staged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_late_load_report(spark):
    periods = ["2024-01", "2023-12", "2023-02", "0", None, "2023-13"]
    raw = spark.createDataFrame([("1", "no", p, "no", "448", "SM", "US", _loaded(2)) for p in periods]
                                + [("1", "no", "0", "no", "448", "SM", "US", _loaded(3))], RAW_SERIES)
    got = {tuple(r) for r in profiling.late_load_report(raw).collect()}
    assert got == {("2024-02", 6, 3, 2, 12), ("2024-03", 1, 1, 0, None)}


def test_rolling_mean_needs_twelve_whole_months(spark):
    fact = _fact(spark, [(f"2023-{m:02d}", float(m)) for m in range(1, 13)] + [("2024-01", 13.0), ("2024-02", None), ("2024-03", 15.0)])
    got = {r.period: (r.months_present, r.rolling_mean) for r in profiling.rolling_mean(fact).collect()}
    assert got["2023-11"] == (11, None)
    assert got["2023-12"] == (12, 6.5) and got["2024-01"] == (12, 7.5)
    assert got["2024-02"] == (12, None) and got["2024-03"] == (12, None)


def test_negative_growth_twice_in_a_row(spark):
    fact = _fact(spark, [("2024-01", 1.0, -0.1), ("2024-02", 1.0, -0.2), ("2024-04", 1.0, -0.3), ("2024-05", 1.0), ("2024-06", 1.0, -0.4)])
    got = sorted((r.period, r.yoy, r.prev_yoy) for r in profiling.negative_yoy_alerts(fact).collect())
    assert got == [("2024-02", -0.2, -0.1), ("2024-04", -0.3, -0.2)]


def test_season_against_a_year_earlier(spark):
    fact = _fact(spark, [("2022-12", 10.0), ("2023-01", 20.0), ("2023-12", 40.0), ("2022-04", 5.0), ("2024-04", 6.0), ("2024-13", 99.0)])
    got = {(r.year, r.season): (r.avg_sales, r.prev_avg, r.change) for r in profiling.season_over_season(fact).collect()}
    assert got == {(2022, "Winter"): (10.0, None, None), (2023, "Winter"): (30.0, 10.0, 2.0), (2022, "Spring"): (5.0, None, None),
                   (2024, "Spring"): (6.0, None, None)}


def test_volatility(spark):
    fact = _fact(spark, [("2024-01", 10.0, None, None), ("2024-02", 20.0, None, 1.0), ("2024-03", 30.0, None, 0.5), ("2024-01", 5.0, None, 0.1, "1")])
    got = {r.category_code: tuple(r)[2:] for r in profiling.demand_volatility(fact).collect()}
    assert got == {"448": (2, pytest.approx(0.125 ** 0.5), 20.0, pytest.approx(0.5)), "1": (1, None, 5.0, None)}


def test_peak_and_trough_prefer_the_earlier_month(spark):
    fact = _fact(spark, [("2024-03", 9.0), ("2024-05", 9.0), ("2024-07", 1.0), ("2024-08", 1.0), ("2023-01", None)])
    assert [tuple(r) for r in profiling.peak_month_by_year(fact).collect()] == [("448", 2024, 3, 9.0, 7, 1.0)]


def test_target_coverage(spark):
    targets = spark.createDataFrame([(i, f"http://a.example/{i}", None, DAY) for i in (1, 2)], SCRAPE_TARGETS)
    attempts = spark.createDataFrame(
        [(1, 1, "loaded", _loaded(1)), (2, 1, "loaded", _loaded(2)), (3, 1, "empty", _loaded(3)), (4, 1, "failed", _loaded(3)), (5, 9, "loaded", DAY)],
        "fetch_id long, target_id long, status string, scraped_at timestamp_ntz")
    got = {r.target_id: (r.attempts, r.loaded, r.last_status, r.last_loaded) for r in P.target_coverage(targets, attempts).collect()}
    assert got == {1: (4, 2, "failed", _loaded(2)), 2: (0, 0, None, None)}
