"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from demandmart.operators.forecasting import seasonal_forecast
from demandmart.operators.intervals import forecast_intervals
from demandmart.operators.mart import fact_sales
from demandmart.operators.staging import RECORD_KEY, current_records, stage_series
from demandmart.plans import mart_jobs, seasonality_jobs
from demandmart.sources.storage import write_buckets
from demandmart.sources.tables import scan_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_both_growth_lags_share_one_exchange(spark, data_dirs):
    folder = tempfile.mkdtemp(prefix="plan-")
    stage_series(current_records(scan_table(spark, data_dirs["sf0.001"], "raw_series"))).write.parquet(
        os.path.join(folder, "staged"))
    p = plan(fact_sales(spark.read.parquet(os.path.join(folder, "staged"))))
    tree = p.split("\n\n")[0]
    assert tree.count("+- Exchange") == 1
    assert tree.count("+- Window") == 1
    assert ", -1, null)" in p and ", -12, null)" in p


def test_forecast_shuffles_the_sales_of_a_series_once(spark):
    fact = spark.createDataFrame([("US", "448", "2024-01", 1.0)], "region_code string, category_code string, period string, sales_millions double")
    tree = plan(seasonal_forecast(fact)).split("\n\n")[0]
    assert tree.count("+- Exchange") == 1 and "Join" not in tree


def test_ranges_of_stored_series_need_no_shuffle(spark, tmp_path):
    fact = spark.createDataFrame([("US", "448", "2024-01", 1.0)], "region_code string, category_code string, period string, sales_millions double")
    stored = write_buckets(fact, str(tmp_path / "stored"), 4, ["region_code", "category_code"])
    assert "Exchange" not in plan(forecast_intervals(stored)).split("\n\n")[0]


def test_current_records_keep_one_row_per_key_before_the_shuffle(spark, data_dirs):
    p = plan(current_records(scan_table(spark, data_dirs["sf0.001"], "raw_series")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_slice_filters_reach_the_scan(spark, data_dirs):
    p = plan(seasonality_jobs.demand_action_calendar_job(spark, data_dirs["sf0.001"]))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(data_type_code,SM)" in pushed[0] and "EqualTo(seasonally_adj,no)" in pushed[0]
    assert "In(category_code" in pushed[0]


def test_requests_for_the_same_slice_are_matched_once(spark, data_dirs):
    tree = plan(seasonality_jobs.slices_per_request_job(spark, data_dirs["sf0.001"])).split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Join")


def test_no_python_evaluation_in_mart_and_dashboard_jobs(spark, data_dirs):
    for job in (mart_jobs.growth_by_calendar_month_job, mart_jobs.fact_sales_reference_keys_job,
                seasonality_jobs.dashboard_kpis_per_request_job, seasonality_jobs.sales_slice_job):
        p = plan(job(spark, data_dirs["sf0.001"]))
        assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_only_new_rows_are_shuffled_to_stored_buckets(spark, data_dirs, tmp_path):
    raw = scan_table(spark, data_dirs["sf0.001"], "raw_series")
    stored = write_buckets(current_records(raw), str(tmp_path / "stored"), 4, RECORD_KEY)
    merged = current_records(stored.unionByName(raw.repartition(4, *RECORD_KEY)))
    assert plan(merged).split("\n\n")[0].count("Exchange") == 1
    assert merged.exceptAll(stored).isEmpty() and merged.count() == stored.count() > 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
