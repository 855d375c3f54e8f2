"""Staging, current records and growth: the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from demandmart.operators.mart import REFERENCE_SERIES_KEYS, dim_category, dim_date, fact_sales
from demandmart.operators.staging import current_records, series_as_of, stage_series
from demandmart.plans.load_jobs import merge_records_with_report
from demandmart.schemas import RAW_SERIES

T0 = dt.datetime(2024, 1, 5, 6, 0)


def raw(spark, rows):
    """Made-up raw series rows for the tests: (cell, period, flag, loaded_at[, code, type, geo])."""
    full = []
    for r in rows:
        cell, period, flag, loaded = r[:4]
        code = r[4] if len(r) > 4 else "448"
        dtype = r[5] if len(r) > 5 else "SM"
        geo = r[6] if len(r) > 6 else "US"
        full.append((cell, "no", period, flag, code, dtype, geo, loaded))
    return spark.createDataFrame(full, RAW_SERIES)


def _growth(df, col):
    return {(r["period"], r["seasonally_adj"]): (None if r[col] is None else round(r[col], 6))
            for r in df.collect()}


def test_staging_drops_and_keeps(spark):
    rows = [("120.5", "2023-01", "no", T0), ("Z", "2023-03", "no", T0), ("(NA)", "2023-04", "no", T0),
            ("(S)", "2023-04", "yes", T0), (None, "2023-06", "no", T0), ("z", "2023-05", "no", T0),
            ("1,234", "2023-07", "no", T0), ("10", "0", "no", T0), ("10", None, "no", T0), ("(na)", "2023-08", "no", T0)]
    got = sorted((r["period"], r["sales_millions"]) for r in stage_series(raw(spark, rows)).collect())
    assert got == [("2023-01", 120.5), ("2023-03", 0.0), ("2023-05", None), ("2023-07", None), ("2023-08", None)]


def test_current_records_latest_load_wins(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=30)
    rows = [("100", "2023-01", "no", t2), ("90", "2023-01", "no", t1),   # a revision
            ("5", "2023-02", "no", t1), ("7", "2023-02", "no", t1),      # tie on load time: greatest cell wins
            ("8", "2023-03", "no", t1), ("8", "2023-03", "no", t1),      # exact repeat counts once
            (None, "2023-04", "no", t1), ("(S)", "2023-04", "no", t1)]   # NULL is lowest
    got = sorted((r["time_slot_id"], r["cell_value"], r["_loaded_at"]) for r in current_records(raw(spark, rows)).collect())
    assert got == [("2023-01", "100", t2), ("2023-02", "7", t1), ("2023-03", "8", t1), ("2023-04", "(S)", t1)]


def test_late_rows_and_as_of(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=60)
    rows = [("100", "2023-01", "no", t2), ("90", "2023-01", "no", t1)]
    df = raw(spark, rows).orderBy(F.col("_loaded_at").desc())
    assert [r["cell_value"] for r in current_records(df).collect()] == ["100"]
    assert [r["cell_value"] for r in series_as_of(df, T0 + dt.timedelta(days=1)).collect()] == ["90"]


def test_merge_prefers_source_at_equal_time(spark):
    target = raw(spark, [("1", "2023-01", "no", T0), ("2", "2023-02", "no", T0)])
    source = raw(spark, [("0", "2023-01", "no", T0), ("3", "2023-03", "no", T0)])
    got = sorted((r["time_slot_id"], r["cell_value"]) for r in merge_records_with_report(target, source).collect())
    assert got == [("2023-01", "0"), ("2023-02", "2"), ("2023-03", "3")]


def test_merge_compares_with_the_latest_load_of_the_target(spark):
    schema = "cell_value string, error_data string, time_slot_id string, seasonally_adj string, category_code string, data_type_code string, geo_level string, _loaded_at timestamp_ntz"
    first, last = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    row = lambda cell, loaded: (cell, "no", "2023-12", "no", "448", "SM", "US", loaded)
    target = spark.createDataFrame([row("9", first), row("5", last)], schema)
    found = [merge_records_with_report(target, spark.createDataFrame([row(cell, last)], schema)).collect() for cell in ("5", "6")]
    assert [[(r.cell_value, r.outcome) for r in rows] for rows in found] == [[("5", "unchanged")], [("6", "updated")]]


def test_growth_default_and_reference_keys(spark):
    rows = [("100", "2023-01", "no", T0), ("110", "2023-01", "yes", T0), ("200", "2023-02", "no", T0),
            ("210", "2023-02", "yes", T0), ("300", "2023-03", "no", T0), ("310", "2023-03", "yes", T0)]
    staged = stage_series(raw(spark, rows))
    default = _growth(fact_sales(staged), "month_over_month_pct")
    assert default == {("2023-01", "no"): None, ("2023-01", "yes"): None, ("2023-02", "no"): 1.0,
                       ("2023-02", "yes"): 0.909091, ("2023-03", "no"): 0.5, ("2023-03", "yes"): 0.47619}
    reference = _growth(fact_sales(staged, REFERENCE_SERIES_KEYS), "month_over_month_pct")
    assert reference == {("2023-01", "no"): None, ("2023-01", "yes"): 0.1, ("2023-02", "no"): 0.818182,
                         ("2023-02", "yes"): 0.05, ("2023-03", "no"): 0.428571, ("2023-03", "yes"): 0.033333}


def test_gap_rows_versus_calendar(spark):
    rows = [("100", "2023-01", "no", T0), ("(S)", "2023-02", "no", T0), ("150", "2023-03", "no", T0)]
    staged = stage_series(raw(spark, rows))
    assert _growth(fact_sales(staged), "month_over_month_pct")[("2023-03", "no")] == 0.5
    assert _growth(fact_sales(staged, lag_mode="calendar"), "month_over_month_pct")[("2023-03", "no")] is None


def test_growth_bases(spark):
    rows = [(v, f"2023-{i + 1:02d}", "no", T0) for i, v in enumerate(["10", "0", "5", "-5", "10"])]
    got = _growth(fact_sales(stage_series(raw(spark, rows))), "month_over_month_pct")
    assert [got[(f"2023-{i:02d}", "no")] for i in range(1, 6)] == [None, -1.0, None, -2.0, None]


def test_year_over_year_and_calendar_agree_without_gaps(spark):
    rows = [(str(100 + i), f"{2022 + (i // 12)}-{i % 12 + 1:02d}", "no", T0) for i in range(13)]
    staged = stage_series(raw(spark, rows))
    by_rows = _growth(fact_sales(staged), "year_over_year_pct")
    by_calendar = _growth(fact_sales(staged, lag_mode="calendar"), "year_over_year_pct")
    assert by_rows == by_calendar
    assert sorted(v for v in by_rows.values() if v is not None) == [0.12]
    assert sum(v is None for v in by_rows.values()) == 12


def test_dimensions(spark):
    rows = [("1", "2023-12", "no", T0, "448"), ("1", "2020-7", "no", T0, "921"), ("1", "2023-04-15", "no", T0, None)]
    staged = stage_series(raw(spark, rows))
    dates = {r["period"]: tuple(r)[1:] for r in dim_date(staged).collect()}
    assert dates == {"2023-12": (2023, 12, 4, "Winter"), "2020-7": (2020, -7, -2, "Fall"),
                     "2023-04-15": (2023, 15, 5, "Fall")}
    cats = {r["category_code"]: r["category_name"] for r in dim_category(staged).collect()}
    assert cats == {"448": "Clothing and Clothing Accessories Stores", "921": "921", None: None}


def test_fact_keeps_every_staged_row(spark, data_dirs):
    from demandmart.plans.common import staged_current

    staged = staged_current(spark, data_dirs["odd"])
    assert fact_sales(staged).count() == staged.count()


def test_observed_regions(spark):
    from demandmart.operators.mart import observed_regions

    rows = [("1", "2023-01", "no", T0, "448", "SM", "US"), ("1", "2023-01", "no", T0, "448", "SM", "R07-0031"),
            ("2", "2023-02", "no", T0, "448", "SM", "R07-0031")]
    got = sorted(tuple(r) for r in observed_regions(stage_series(raw(spark, rows))).collect())
    assert got == [("R07-0031", "R07-0031", "Regional"), ("US", "United States", "National")]
