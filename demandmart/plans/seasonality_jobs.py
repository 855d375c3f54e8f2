"""Dashboard jobs: the analysis slice and the seasonality figures computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.functions.formatting import money_millions_text, signed_percent_text, whole_percent_text
from demandmart.functions.labels import month_action
from demandmart.operators import seasonality as S
from demandmart.operators.mart import dim_category
from demandmart.operators.requests import kpis_per_request, slices_per_request
from demandmart.operators.retail_share import category_share_of_retail
from demandmart.operators.staging import current_records, stage_series
from demandmart.plans.common import default_slice, materialize, staged_current, unadjusted_sales
from demandmart.sources.tables import scan_table


def sales_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return default_slice(spark, data_dir)


def category_share_of_retail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all retail trade per region and month, and its seasonal swing."""
    return category_share_of_retail(stage_series(current_records(scan_table(spark, data_dir, "survey_series"))))


def demand_action_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which calendar months carry the most demand, and what a planner does in each."""
    cal = S.action_calendar(default_slice(spark, data_dir))
    return cal.select(F.col("month").cast("int").alias("month"), "month_name", "avg_sales", "action")


def monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = S.monthly_trend(default_slice(spark, data_dir))
    return t.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                    "month_name", "avg_sales")


def seasonal_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.seasonal_index(default_slice(spark, data_dir))


def steepest_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.steepest_drop(default_slice(spark, data_dir))


def order_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ow = S.order_window(default_slice(spark, data_dir))
    return ow.where(F.col("plan_year").isNotNull()).select(
        F.col("peak_month").cast("int").alias("peak_month"), "plan_year", "order_open", "order_close")


def dec_jan_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = S.month_pair_change(default_slice(spark, data_dir), 12, 1)
    return pair.select(F.col("from_mean").alias("dec_mean"), F.col("to_mean").alias("jan_mean"), "change")


def format_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the default slice as display text."""
    k = S.seasonality_kpis(default_slice(spark, data_dir))
    ok = F.coalesce(F.col("n_rows"), F.lit(0)) > 0
    return k.select(
        money_millions_text(F.when(ok, F.col("from_mean"))).alias("dec_avg_text"),
        whole_percent_text(F.when(ok, F.col("dec_to_jan"))).alias("dec_to_jan_text"),
        signed_percent_text(F.when(ok, F.col("q4_uplift"))).alias("q4_uplift_text"),
    )


def kpis_by_region_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = S.filter_slice(unadjusted_sales(spark, data_dir), codes=None)
    k = S.seasonality_kpis(sales, ["region_code", "category_code"])
    return k.select("region_code", "category_code", F.col("n_rows").cast("bigint").alias("n_rows"), "overall_mean",
                    "q4_uplift", "peak_month", "trough_month", "dec_to_jan")


def latest_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.latest_kpis(default_slice(spark, data_dir))


def category_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.category_trend(default_slice(spark, data_dir))


def seasonal_profile_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = S.filter_slice(unadjusted_sales(spark, data_dir), codes=None)
    prof = S.seasonal_profile(sales, ["category_code"])
    return prof.select("category_code", F.col("month").cast("int").alias("month"), "n_rows", "avg_sales",
                       month_action(F.col("month")).alias("action"))


def select_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = materialize(spark, dim_category(staged_current(spark, data_dir)), "categories")
    return S.select_categories(categories)


def slices_per_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = scan_table(spark, data_dir, "filter_requests")
    sales = unadjusted_sales(spark, data_dir).where(F.col("year").isNotNull())
    return slices_per_request(requests, sales)


def dashboard_kpis_per_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = scan_table(spark, data_dir, "filter_requests")
    sales = unadjusted_sales(spark, data_dir).where(F.col("year").isNotNull())
    return kpis_per_request(requests, sales)
