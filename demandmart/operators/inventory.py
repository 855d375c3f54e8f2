"""Inventory against sales: the published inventory-to-sales ratio check and stock risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import month_index

KEYS = ("region_code", "category_code", "seasonally_adj", "period")


def measures_by_month(fact: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Inventories (IM), sales (SM) and the published ratio (IR) side by side per month: one
    conditional aggregate, a single shuffle on the series key."""
    dt, v = F.col("data_type_code"), F.col("sales_millions")
    return fact.where(dt.isin("IM", "SM", "IR")).groupBy(*keys).agg(
        F.max(F.when(dt == "IM", v)).alias("inventories"), F.max(F.when(dt == "SM", v)).alias("sales"),
        F.max(F.when(dt == "IR", v)).alias("published_ratio"))


def inventory_to_sales_check(fact: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Months with inventories, sales and a published ratio: the ratio recomputed from the two
    series, the difference, and whether they disagree by more than ``tolerance`` (the
    ratio is published with two decimals, so rounding alone stays within 0.005)."""
    m = measures_by_month(fact).where(F.col("inventories").isNotNull() & F.col("sales").isNotNull()
                                      & F.col("published_ratio").isNotNull())
    computed = F.when(F.col("sales") > 0, F.col("inventories") / F.col("sales"))
    out = m.withColumn("computed_ratio", computed).withColumn("difference", F.col("published_ratio") - F.col("computed_ratio"))
    return out.withColumn("disagrees", F.col("computed_ratio").isNull() | (F.abs(F.col("difference")) > tolerance))


def stock_risk_signals(fact: DataFrame, adjusted: str = "yes", window_months: int = 12, z_limit: float = 1.5) -> DataFrame:
    """Per region and category, the latest month with inventories and sales: its
    inventory-to-sales ratio against the mean and spread of the previous twelve months,
    sales growth over a year, and a signal: 'overstock' when the ratio sits ``z_limit``
    standard deviations above normal while sales are not growing, 'understock' when it
    sits that far below while sales are not falling, else 'normal'.  Unadjusted series serve
    where no adjusted ones are published."""
    keys = ["region_code", "category_code"]
    m = measures_by_month(fact, keys + ["seasonally_adj", "period"])
    m = m.where((F.col("inventories") > 0) & (F.col("sales") > 0)).withColumn(
        "idx", month_index(F.col("period"), calendar_only=True)).where(F.col("idx").isNotNull())
    preferred = F.coalesce(F.col("seasonally_adj") == adjusted, F.lit(False)).cast("int")
    m = m.withColumn("_flag", F.struct(preferred.alias("preferred"), "seasonally_adj"))
    m = m.withColumn("_best", F.max("_flag").over(Window.partitionBy(*keys))).where(F.col("_flag").eqNullSafe(F.col("_best")))
    m = m.withColumn("ratio", F.col("inventories") / F.col("sales"))
    w = Window.partitionBy(*keys).orderBy("idx")
    prior = w.rangeBetween(-window_months, -1)
    m = m.select("*", F.avg("ratio").over(prior).alias("baseline_ratio"), F.stddev_samp("ratio").over(prior).alias("_sd"),
                 F.max("sales").over(w.rangeBetween(-12, -12)).alias("_sales_12"))
    latest = m.groupBy(*keys).agg(F.max(F.struct("idx", "period", "inventories", "sales", "ratio", "baseline_ratio",
                                                  "_sd", "_sales_12")).alias("r")).select(*keys, "r.*")
    z = F.when(F.col("_sd") > 0, (F.col("ratio") - F.col("baseline_ratio")) / F.col("_sd"))
    yoy = F.when(F.col("_sales_12") > 0, F.col("sales") / F.col("_sales_12") - 1)
    out = latest.select(*keys, "period", "inventories", "sales", "ratio", "baseline_ratio", z.alias("ratio_z"),
                        yoy.alias("sales_yoy"))
    signal = (F.when((F.col("ratio_z") >= z_limit) & (F.coalesce(F.col("sales_yoy"), F.lit(0.0)) <= 0), F.lit("overstock"))
              .when((F.col("ratio_z") <= -z_limit) & (F.coalesce(F.col("sales_yoy"), F.lit(0.0)) >= 0), F.lit("understock"))
              .otherwise(F.lit("normal")))
    return out.withColumn("signal", signal)
