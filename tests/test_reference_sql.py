"""Every job with a reference statement returns the same rows as DuckDB running it over
the same tables: on the small data set and on the table copy with nulls, repeats and
repeated keys."""

from __future__ import annotations

import pytest

from demandmart.plans import load_jobs, mart_jobs, model_jobs, page_jobs, seasonality_jobs, series_jobs, stream_jobs
from demandmart.plans import reference_sql as R
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    ("stage_series", series_jobs.stage_series_job, R.STAGE_SERIES),
    ("current_series_snapshot", series_jobs.current_series_snapshot_job, R.CURRENT_SERIES_SNAPSHOT),
    ("series_as_of", series_jobs.series_as_of_job, R.SERIES_AS_OF),
    ("raw_profile", series_jobs.raw_profile_job, R.RAW_PROFILE),
    ("measure_type_counts", series_jobs.measure_type_counts_job, R.MEASURE_TYPE_COUNTS),
    ("table_row_counts", series_jobs.table_row_counts_job, R.TABLE_ROW_COUNTS),
    ("null_measure_rows", series_jobs.null_measure_rows_job, R.NULL_MEASURE_ROWS),
    ("duplicate_series_records", series_jobs.duplicate_series_records_job, R.DUPLICATE_SERIES_RECORDS),
    ("revision_report", series_jobs.revision_report_job, R.REVISION_REPORT),
    ("late_load_report", series_jobs.late_load_report_job, R.LATE_LOAD_REPORT),
    ("adjustment_flag_overlap", series_jobs.adjustment_flag_overlap_job, R.ADJUSTMENT_FLAG_OVERLAP),
    ("series_value_history", series_jobs.series_value_history_job, R.SERIES_VALUE_HISTORY),
    ("category_share_of_retail", seasonality_jobs.category_share_of_retail_job, R.CATEGORY_SHARE_OF_RETAIL),
    ("refresh_mart", mart_jobs.refresh_mart_job, R.REFRESH_MART),
    ("incremental_mart_refresh", mart_jobs.incremental_mart_refresh_job, R.REFRESH_MART),
    ("dim_date", mart_jobs.dim_date_job, R.DIM_DATE),
    ("dim_category", mart_jobs.dim_category_job, R.DIM_CATEGORY),
    ("dimension_profile", mart_jobs.dimension_profile_job, R.DIMENSION_PROFILE),
    ("quality_report", mart_jobs.quality_report_job, R.QUALITY_REPORT),
    ("growth_coverage", mart_jobs.growth_coverage_job, R.GROWTH_COVERAGE),
    ("fact_sales_reference_keys", mart_jobs.fact_sales_reference_keys_job, R.FACT_SALES_REFERENCE_KEYS),
    ("growth_by_calendar_month", mart_jobs.growth_by_calendar_month_job, R.GROWTH_BY_CALENDAR_MONTH),
    ("recent_periods", mart_jobs.recent_periods_job, R.RECENT_PERIODS),
    ("series_gap_report", mart_jobs.series_gap_report_job, R.SERIES_GAP_REPORT),
    ("rolling_12m_trend", mart_jobs.rolling_12m_trend_job, R.ROLLING_12M_TREND),
    ("negative_yoy_alerts", mart_jobs.negative_yoy_alerts_job, R.NEGATIVE_YOY_ALERTS),
    ("season_over_season", mart_jobs.season_over_season_job, R.SEASON_OVER_SEASON),
    ("demand_volatility", mart_jobs.demand_volatility_job, R.DEMAND_VOLATILITY),
    ("peak_month_by_year", mart_jobs.peak_month_by_year_job, R.PEAK_MONTH_BY_YEAR),
    ("sales_slice", seasonality_jobs.sales_slice_job, R.SALES_SLICE),
    ("demand_action_calendar", seasonality_jobs.demand_action_calendar_job, R.DEMAND_ACTION_CALENDAR),
    ("monthly_trend", seasonality_jobs.monthly_trend_job, R.MONTHLY_TREND),
    ("seasonal_index", seasonality_jobs.seasonal_index_job, R.SEASONAL_INDEX),
    ("steepest_drop", seasonality_jobs.steepest_drop_job, R.STEEPEST_DROP),
    ("order_window", seasonality_jobs.order_window_job, R.ORDER_WINDOW),
    ("dec_jan_drop", seasonality_jobs.dec_jan_drop_job, R.DEC_JAN_DROP),
    ("format_kpis", seasonality_jobs.format_kpis_job, R.FORMAT_KPIS),
    ("kpis_by_region_category", seasonality_jobs.kpis_by_region_category_job, R.KPIS_BY_REGION_CATEGORY),
    ("latest_kpis", seasonality_jobs.latest_kpis_job, R.LATEST_KPIS),
    ("category_trend", seasonality_jobs.category_trend_job, R.CATEGORY_TREND),
    ("seasonal_profile_by_category", seasonality_jobs.seasonal_profile_by_category_job, R.SEASONAL_PROFILE_BY_CATEGORY),
    ("select_categories", seasonality_jobs.select_categories_job, R.SELECT_CATEGORIES),
    ("slices_per_request", seasonality_jobs.slices_per_request_job, R.SLICES_PER_REQUEST),
    ("dashboard_kpis_per_request", seasonality_jobs.dashboard_kpis_per_request_job, R.DASHBOARD_KPIS_PER_REQUEST),
    ("inventory_to_sales_check", model_jobs.inventory_to_sales_check_job, R.INVENTORY_TO_SALES_CHECK),
    ("payload_decode_errors", load_jobs.payload_decode_errors_job, R.PAYLOAD_DECODE_ERRORS),
    ("load_series_snapshot", load_jobs.load_series_snapshot_job, R.LOAD_SERIES_SNAPSHOT),
    ("merge_payloads_into_series", load_jobs.merge_payloads_into_series_job, R.MERGE_PAYLOADS_INTO_SERIES),
    ("url_slug", page_jobs.url_slug_job, R.URL_SLUG),
    ("ingest_pages", page_jobs.ingest_pages_job, R.INGEST_PAGES),
    ("load_summary", page_jobs.load_summary_job, R.LOAD_SUMMARY),
    ("run_target_outcome", page_jobs.run_target_outcome_job, R.RUN_TARGET_OUTCOME),
    ("target_coverage", page_jobs.target_coverage_job, R.TARGET_COVERAGE),
    ("source_health", page_jobs.source_health_job, R.SOURCE_HEALTH),
    ("orphan_fetch_results", page_jobs.orphan_fetch_results_job, R.ORPHAN_FETCH_RESULTS),
    ("page_history_dedup", page_jobs.page_history_dedup_job, R.PAGE_HISTORY_DEDUP),
    ("pages_by_source", page_jobs.pages_by_source_job, R.PAGES_BY_SOURCE),
    ("content_change_history", page_jobs.content_change_history_job, R.CONTENT_CHANGE_HISTORY),
    ("corpus_index", page_jobs.corpus_index_job, R.CORPUS_INDEX),
    ("export_markdown_manifest", page_jobs.export_markdown_manifest_job, R.EXPORT_MARKDOWN_MANIFEST),
    ("stream_series_current", stream_jobs.stream_series_current_job, R.STREAM_SERIES_CURRENT),
    ("stream_page_history", stream_jobs.stream_page_history_job, R.STREAM_PAGE_HISTORY),
    ("stream_load_quality", stream_jobs.stream_load_quality_job, R.STREAM_LOAD_QUALITY),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dirs, dataset, name, job, sql):
    data_dir = data_dirs[dataset]
    result = job(spark, data_dir)
    assert_same_rows(result, duck_for(data_dir).sql(sql))
