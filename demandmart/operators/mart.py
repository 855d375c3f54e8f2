"""The star schema: date, category and region dimensions and the sales fact with growth.

Growth compares each row of a series with the row one and twelve places earlier (the
published behaviour: rows, not months, so a missing month is skipped over) or, in calendar
mode, with the rows one and twelve calendar months earlier.  Both lags share one window
specification, so the fact costs one shuffle on the series key; a series holds one row per
period, so window partitions stay small however large the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandmart.functions.growth import growth_rate
from demandmart.functions.labels import category_label
from demandmart.functions.periods import index_to_period, month_index, period_month, period_quarter, period_year, season_of

SERIES_KEYS = ("region_code", "category_code", "data_type_code", "seasonally_adj")
# The published fact leaves the adjustment flag out of the series.
REFERENCE_SERIES_KEYS = ("region_code", "category_code", "data_type_code")
FACT_COLUMNS = ("period", "region_code", "category_code", "data_type_code", "seasonally_adj",
                "sales_millions", "month_over_month_pct", "year_over_year_pct")
DEFAULT_REGION = ("US", "United States", "National")


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per observed period, no gap filling, with year, month, quarter and season."""
    periods = staged.select("period").distinct()
    month = period_month(F.col("period"))
    return periods.select(
        "period", period_year(F.col("period")).alias("year"), month.alias("month"),
        period_quarter(month).alias("quarter"), season_of(month).alias("season"),
    )


def dim_category(staged: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One row per observed category code (NULL included), with its readable name."""
    codes = staged.select("category_code").distinct()
    return codes.select("category_code", category_label(F.col("category_code"), labels).alias("category_name"))


def dim_region(spark: SparkSession, rows: Sequence[tuple[str, str, str]] | None = None) -> DataFrame:
    """The region dimension; by default the single national row."""
    return spark.createDataFrame(list(rows or [DEFAULT_REGION]), "region_code string, region_name string, region_type string")


def observed_regions(staged: DataFrame, region_col: str = "geo_level", national: str = "US") -> DataFrame:
    """The region dimension built from the regions the series actually carries: the national
    code keeps its published name and type, every other code names itself as 'Regional'."""
    codes = staged.select(F.col(region_col).alias("region_code")).distinct()
    is_national = F.col("region_code") == national
    return codes.select(
        "region_code",
        F.when(is_national, F.lit(DEFAULT_REGION[1])).otherwise(F.col("region_code")).alias("region_name"),
        F.when(is_national, F.lit(DEFAULT_REGION[2])).otherwise(F.lit("Regional")).alias("region_type"),
    )


def _with_region(staged: DataFrame, region_col: str) -> DataFrame:
    if "region_code" in staged.columns:
        return staged
    return staged.withColumn("region_code", F.col(region_col))


def fact_sales(staged: DataFrame, series_keys: Sequence[str] = SERIES_KEYS, lag_mode: str = "rows",
               region_col: str = "geo_level") -> DataFrame:
    """The sales fact: one row per staged row with month-over-month and year-over-year growth.

    ``series_keys`` defines a series (NULL equal to NULL).  With ``lag_mode='rows'`` rows of a
    series are ordered by period text, then flag, load time and value (NULL first), and the
    bases are the rows one and twelve places earlier.  With ``lag_mode='calendar'`` the bases
    are the rows one and twelve calendar months earlier; rows whose period has no integer
    year or month get no growth and are never a base.
    """
    df = _with_region(staged, region_col)
    keys = list(series_keys)
    v = F.col("sales_millions")
    if lag_mode == "rows":
        order = [F.col("period").asc(), F.col("seasonally_adj").asc(), F.col("_loaded_at").asc(),
                 v.asc_nulls_first()] if "_loaded_at" in df.columns else [F.col("period").asc(),
                                                                          F.col("seasonally_adj").asc(), v.asc_nulls_first()]
        w = Window.partitionBy(*keys).orderBy(*order)
        mom = growth_rate(v, F.lag(v, 1).over(w))
        yoy = growth_rate(v, F.lag(v, 12).over(w))
        out = df.select(*[c for c in df.columns], mom.alias("month_over_month_pct"), yoy.alias("year_over_year_pct"))
    elif lag_mode == "calendar":
        idx = month_index(F.col("period"))
        # Where malformed periods share a month index with a well-formed one, the
        # well-formed 'YYYY-MM' row is the base.
        canonical = F.col("period") == index_to_period(idx)
        df = df.withColumn("_idx", idx).withColumn("_rank", F.struct(canonical.alias("c"), F.col("period").alias("p")))
        w = Window.partitionBy(*keys).orderBy("_idx")
        prev1 = F.max_by(v, F.col("_rank")).over(w.rangeBetween(-1, -1))
        prev12 = F.max_by(v, F.col("_rank")).over(w.rangeBetween(-12, -12))
        has_idx = F.col("_idx").isNotNull()
        out = df.select(
            *[c for c in df.columns if c not in ("_idx", "_rank")],
            F.when(has_idx, growth_rate(v, prev1)).alias("month_over_month_pct"),
            F.when(has_idx, growth_rate(v, prev12)).alias("year_over_year_pct"),
        )
    else:
        raise ValueError(f"unknown lag_mode {lag_mode!r}")
    return out.select(*FACT_COLUMNS)
