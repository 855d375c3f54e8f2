"""Jobs that learn from or model the data: page classification, forecasts, seasonal
adjustment and inventory signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators.classifier import score_pages, train_not_found_model
from demandmart.operators.forecasting import backtest, seasonal_adjustment, seasonal_adjustment_accuracy, seasonal_forecast
from demandmart.operators.inventory import inventory_to_sales_check, stock_risk_signals
from demandmart.operators.pages import STATUS_LOADED, classify_attempts
from demandmart.operators.reconciliation import regional_forecast
from demandmart.operators.staging import RECORD_KEY, latest_per_key, stage_series
from demandmart.plans.common import mart_fact, materialize
from demandmart.sources.tables import scan_table


def loaded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = classify_attempts(scan_table(spark, data_dir, "scrape_results"))
    return attempts.where(F.col("status") == STATUS_LOADED).select("fetch_id", "url", "source_name", "content")


def labelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = scan_table(spark, data_dir, "page_labels").select("fetch_id", "is_not_found")
    return loaded_pages(spark, data_dir).join(labels, "fetch_id")


def not_found_page_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed pages and flag 'not found' pages among all loaded fetches."""
    model = train_not_found_model(labelled_pages(spark, data_dir))
    return score_pages(model, loaded_pages(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = mart_fact(spark, data_dir).where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no"))
    return seasonal_forecast(fact)


def regional_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales forecasts of regions that add up to their nation's, per category and month."""
    survey = latest_per_key(scan_table(spark, data_dir, "survey_series"), (*RECORD_KEY, "parent_geo"), ("_loaded_at", "cell_value"))
    return regional_forecast(materialize(spark, stage_series(survey, keep=["parent_geo"]), "staged_survey"))


def seasonal_adjustment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_adjustment(mart_fact(spark, data_dir))


def inventory_to_sales_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_to_sales_check(mart_fact(spark, data_dir))


def stock_risk_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_risk_signals(mart_fact(spark, data_dir))


FORECAST_BACKTEST_END = "2025-03"


def forecast_backtest_job(spark: SparkSession, data_dir: str, history_end: str = FORECAST_BACKTEST_END) -> DataFrame:
    """Held-out accuracy of the demand forecast: refit on months up to ``history_end``,
    forecast the next twelve and compare with seasonal naive on the same points.  The medians
    decide: a few unreadable actual values outweigh all others in a mean."""
    fact = mart_fact(spark, data_dir).where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no"))
    return backtest(fact, history_end).select(F.lit(history_end).alias("history_end"), "points", "median_error", "naive_median_error",
                                              (F.col("median_error") <= F.col("naive_median_error")).alias("beats_naive"))


def seasonal_adjustment_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived against published seasonal adjustment, per measure type."""
    return seasonal_adjustment_accuracy(mart_fact(spark, data_dir))
