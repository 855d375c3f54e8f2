"""Shared building blocks of the jobs: reading the landed tables and the lazily built mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators.mart import fact_sales
from demandmart.operators.seasonality import DEFAULT_CODES, DEFAULT_YEARS, sales_slice, with_calendar
from demandmart.operators.staging import current_records, stage_series
from demandmart.session import new_work_folder
from demandmart.sources.tables import scan_table


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder under the shared folder and read
    it back, so several consumers scan a stored table instead of each recomputing (and
    reshuffling) its lineage; lost executors never lose it."""
    path = new_work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def raw_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "raw_series")


def staged_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged series of the mart: current records first, then staging."""
    return stage_series(current_records(raw_series(spark, data_dir)))


def mart_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact over current records, growth by rows within each full series."""
    return fact_sales(staged_current(spark, data_dir))


def default_slice(spark: SparkSession, data_dir: str, keep_code: bool = False) -> DataFrame:
    """The dashboard's default slice: clothing categories, 2019-2024, unadjusted sales."""
    return sales_slice(mart_fact(spark, data_dir), codes=DEFAULT_CODES, year_min=DEFAULT_YEARS[0],
                       year_max=DEFAULT_YEARS[1], keep_code=keep_code)


def unadjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of unadjusted sales with calendar attributes, every category and year."""
    fact = mart_fact(spark, data_dir)
    return with_calendar(fact.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no")))
