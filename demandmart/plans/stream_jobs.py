"""Streaming jobs run to completion over the landed tables (``availableNow`` triggers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandmart.session import new_work_folder
from demandmart.sources.tables import table_path
from demandmart.streaming.load_quality import read_load_quality, start_load_quality
from demandmart.streaming.page_history import read_page_history, start_page_history
from demandmart.streaming.series_current import read_series_current, start_series_current


def stream_series_current_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current series up to date from the raw series stream; returns the table
    after every available load has been applied."""
    root = root or new_work_folder(spark, "stream_series_current")
    q = start_series_current(spark, table_path(data_dir, "raw_series"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return read_series_current(spark, f"{root}/table")


def stream_page_history_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_folder(spark, "stream_page_history")
    q = start_page_history(spark, table_path(data_dir, "scrape_results"), f"{root}/history", f"{root}/checkpoint")
    q.awaitTermination()
    return read_page_history(spark, f"{root}/history")


def stream_load_quality_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_work_folder(spark, "stream_load_quality")
    q = start_load_quality(spark, table_path(data_dir, "raw_series"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return read_load_quality(spark, f"{root}/table")
