"""What part of all retail trade a category has, and how that part moves with the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import month_index, period_month

#: Category of all retail trade, and categories that reach beyond it.
RETAIL_TOTAL, BEYOND_RETAIL = "44", ("44X72", "722")


def category_share_of_retail(staged: DataFrame) -> DataFrame:
    """Share of every category in its region's retail total of the same month (unadjusted sales).

    ``month_share`` is the mean share in that calendar month over all years; ``share_index``
    compares it with the category's mean over all months.  The total travels with the rows of its
    region and month, so no join is needed.
    """
    sales = staged.where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no")
                         & month_index("period", calendar_only=True).isNotNull()
                         & F.coalesce(~F.col("category_code").isin(*BEYOND_RETAIL), F.lit(True)))
    is_total = F.coalesce(F.col("category_code") == RETAIL_TOTAL, F.lit(False))
    total = F.max(F.when(is_total, F.col("sales_millions"))).over(Window.partitionBy("geo_level", "period"))
    shares = sales.select(
        F.col("geo_level").alias("region_code"), "category_code", "period", period_month("period").alias("month"),
        "sales_millions", total.alias("retail_total"), is_total.alias("_is_total")).where(~F.col("_is_total"))
    shares = shares.withColumn("share", F.when(F.col("retail_total") > 0, F.col("sales_millions") / F.col("retail_total")))
    usual = F.avg("share").over(Window.partitionBy("region_code", "category_code"))
    in_month = F.avg("share").over(Window.partitionBy("region_code", "category_code", "month"))
    return shares.withColumn("_usual", usual).withColumn("month_share", in_month).select(
        "region_code", "category_code", "period", "month", "sales_millions", "retail_total", "share", "month_share",
        F.when(F.col("_usual") > 0, F.col("month_share") / F.col("_usual")).alias("share_index"))
