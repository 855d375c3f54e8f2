"""How much stock to order for each coming month, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period, month_index
from demandmart.operators.monthly_series import PLAIN_PERIOD, SERIES

#: Orders open and close so many days before the month starts.
OPEN_DAYS, CLOSE_DAYS = 56, 42


def stock_on_hand(fact: DataFrame) -> DataFrame:
    """``_series, stock``: the latest known inventory of each region and category."""
    known = fact.where((F.col("data_type_code") == "IM") & (F.col("seasonally_adj") == "no") & F.col("sales_millions").isNotNull() & F.col("period").rlike(PLAIN_PERIOD))
    return known.groupBy(F.struct(*SERIES).alias("_series")).agg(F.max_by("sales_millions", "period").alias("stock"))


def order_plan(ranges: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per series and coming month: the stock at its start, what it needs and what to order.

    ``ranges`` are those of ``forecast_intervals``, whose upper end is the stock that a month needs;
    ``fact`` holds sales and inventories.  Months up to the latest known sales get no order.  Each
    month starts with what the month before leaves.  Ordered stock only ever fills up to a month's
    need, so the stock at a month's start plus all sales before it is the largest need so far, counted
    the same way; this is a running maximum and needs no loop over months.
    """
    sales = fact.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no") & F.col("sales_millions").isNotNull())
    latest = index_to_period(F.lit(sales.agg(F.max(month_index(F.col("period"), calendar_only=True))).first()[0] or 0))
    coming = ranges.where(F.col("period") > latest).withColumn("_series", F.struct(*SERIES)).join(stock_on_hand(fact), "_series", "left")
    order = Window.partitionBy("_series").orderBy("period")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    sold = coming.withColumn("sold", F.coalesce(F.sum("forecast").over(before), F.lit(0.0)))
    opening = F.greatest(F.coalesce("stock", F.lit(0.0)), F.max(F.col("upper") + F.col("sold")).over(before)) - F.col("sold")
    first_day = F.to_date(F.concat("period", F.lit("-01")))
    return sold.withColumn("opening_stock", opening).select(
        *SERIES, "period", "forecast", F.col("upper").alias("stock_needed"), "opening_stock",
        F.greatest(F.lit(0.0), F.col("upper") - F.col("opening_stock")).alias("order_quantity"),
        F.date_sub(first_day, OPEN_DAYS).alias("order_open"), F.date_sub(first_day, CLOSE_DAYS).alias("order_close"))
