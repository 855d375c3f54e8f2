"""Regional forecasts that add up to the national one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period, month_index, period_month
from demandmart.operators.forecasting import monthly_values, seasonal_forecast


def regional_forecast(staged: DataFrame, history_end: str | None = None) -> DataFrame:
    """Forecast each nation's sales per category and split every month among its regions.

    ``staged`` holds ``geo_level`` and ``parent_geo`` (NULL for a nation's own rows).  A region's
    part of a month follows its own forecast for that calendar month, so regions keep their
    seasons; where all regions are forecast at zero they share equally.  Nations need 24 values,
    regions one.
    """
    sales = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no"))
    national = seasonal_forecast(sales.where("parent_geo is null"), ("geo_level", "category_code"), history_end=history_end)
    regional = seasonal_forecast(sales.where("parent_geo is not null"), ("parent_geo", "geo_level", "category_code"),
                                 min_values=1, history_end=history_end)
    # twelve months ahead hold every calendar month once, wherever a region's history ends
    months = national.select(F.struct(F.col("geo_level").alias("nation"), "category_code", period_month("period").alias("month")).alias("_month"),
                             "period", F.col("forecast").alias("national_forecast"))
    weights = regional.select(F.struct(F.col("parent_geo").alias("nation"), "category_code", period_month("period").alias("month")).alias("_month"),
                              F.col("geo_level").alias("region_code"), F.col("forecast").alias("weight"))
    together = Window.partitionBy("_month")
    total = F.sum("weight").over(together)
    part = F.when(total > 0, F.col("weight") / total).otherwise(1 / F.count(F.lit(1)).over(together))
    return months.join(weights, "_month").withColumn("forecast", F.col("national_forecast") * part).select(
        F.col("_month.nation").alias("nation"), "region_code", F.col("_month.category_code").alias("category_code"),
        "period", "national_forecast", "forecast")


def regional_backtest(staged: DataFrame, history_end: str) -> DataFrame:
    """Median absolute percentage error of the regional forecasts fitted up to ``history_end``, and
    of the value twelve months earlier, on regional points that have both and a positive actual."""
    sales = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no") & F.col("parent_geo").isNotNull())
    region = F.struct(F.col("parent_geo").alias("nation"), F.col("geo_level").alias("region_code"), "category_code").alias("_region")
    values = monthly_values(sales.withColumn("_region", region), ["_region"]).where("v is not null")
    after = values.where((F.col("v") > 0) & (F.col("idx") > month_index(F.lit(history_end))))
    before = values.select("_region", (F.col("idx") + 12).alias("idx"), F.col("v").alias("naive"))
    ours = regional_forecast(staged, history_end).select(F.struct("nation", "region_code", "category_code").alias("_region"), "period", "forecast")
    points = after.join(before, ["_region", "idx"]).withColumn("period", index_to_period("idx")).join(ours, ["_region", "period"])

    def error(forecast: str):
        return F.median(F.abs(F.col(forecast) - F.col("v")) / F.col("v"))

    return points.agg(F.count(F.lit(1)).alias("points"), error("forecast").alias("median_error"), error("naive").alias("naive_median_error"))
