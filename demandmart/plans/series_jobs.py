"""Jobs over the landed series: staging, current records, profiles and load reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandmart.operators import profiling
from demandmart.operators.staging import current_records, series_as_of, stage_series
from demandmart.operators.values import series_value_history
from demandmart.plans.common import raw_series
from demandmart.session import new_work_folder
from demandmart.sources.storage import overwrite_snapshot, read_current
from demandmart.sources.tables import scan_table

LANDED_TABLES = ("raw_series", "api_payloads", "scrape_targets", "scrape_results", "raw_pages",
                 "filter_requests", "page_labels")
AS_OF_CUTOFF = "2024-01-31 23:59:59"


def stage_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable monthly records of every landed row, repeats kept."""
    return stage_series(raw_series(spark, data_dir)).select(
        "period", "geo_level", "category_code", "data_type_code", "seasonally_adj", "error_data",
        "sales_millions", "_loaded_at")


def series_value_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value a series record ever had, with the time span in which it was current."""
    return series_value_history(raw_series(spark, data_dir))


def current_series_snapshot_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current row per record key, the latest load winning, published as a new version
    of the current-series table and read back from it."""
    root = root or new_work_folder(spark, "current_series")
    overwrite_snapshot(current_records(raw_series(spark, data_dir)), root, "current series")
    return read_current(spark, root)


def series_as_of_job(spark: SparkSession, data_dir: str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """The current series as it stood at ``cutoff``."""
    return series_as_of(raw_series(spark, data_dir), cutoff)


def raw_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_profile(raw_series(spark, data_dir))


def measure_type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.measure_type_counts(raw_series(spark, data_dir))


def table_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_row_counts({t: scan_table(spark, data_dir, t) for t in LANDED_TABLES})


def null_measure_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_measure_rows(raw_series(spark, data_dir))


def duplicate_series_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_series_records(stage_series(raw_series(spark, data_dir)))


def revision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.revision_report(stage_series(raw_series(spark, data_dir)))


def late_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_load_report(raw_series(spark, data_dir))


def adjustment_flag_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.adjustment_flag_overlap(stage_series(raw_series(spark, data_dir)))


def approx_distinct_series_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_series(raw_series(spark, data_dir))


def approx_sales_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(stage_series(raw_series(spark, data_dir)))
