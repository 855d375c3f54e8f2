"""Ranges around the demand forecast, from how far held-out sales strayed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period
from demandmart.operators.forecasting import SERIES, forecast_months, monthly_values

#: A series' usual yearly change, in which errors are measured, is held between these.
STEADIEST, WILDEST = 0.01, 1.0
#: Share of actual sales on either side of a range.
TAIL = 0.1


def _with_spread(forecast: DataFrame) -> DataFrame:
    """Add ``spread``: the series' usual yearly change within its bounds."""
    return forecast.withColumn("spread", F.coalesce(F.least(F.lit(WILDEST), F.greatest(F.lit(STEADIEST), "yearly_change")), F.lit(WILDEST)))


def forecast_intervals(fact: DataFrame, history_end: str | None = None) -> DataFrame:
    """``region_code, category_code, period, forecast, lower, upper`` for the twelve months after each
    series' last period: sales fall below ``lower`` about one time in ten, above ``upper`` too.

    Every series is forecast once more without its last twelve months.  The errors of all series,
    each in units of the series' own yearly change, give two quantiles for all ranges, so a series
    that moves more gets a wider one.  Every step works within a series, so a fact that is stored in
    buckets of whole series is not shuffled.
    """
    values = monthly_values(fact, SERIES, history_end)
    split = values.withColumn("end", F.max("idx").over(Window.partitionBy(*SERIES)) - 12)
    earlier = split.where("idx <= end").drop("end")
    held_out = _with_spread(forecast_months(earlier)).withColumn("_series", F.struct(*SERIES))
    actual = split.where("idx > end and v is not null").select(F.struct(*SERIES).alias("_series"), index_to_period("idx").alias("period"), F.col("v").alias("actual"))
    error = (F.col("actual") / F.col("forecast") - 1) / F.col("spread")
    errors = held_out.where("forecast > 0").join(actual, ["_series", "period"]).select(error.alias("error"))
    low, high = errors.agg(F.percentile_approx("error", [TAIL, 1 - TAIL], 10_000)).first()[0] or (0.0, 0.0)
    future = _with_spread(forecast_months(values))
    return future.select(
        *SERIES, "period", "forecast", F.greatest(F.lit(0.0), F.least("forecast", F.col("forecast") * (1 + low * F.col("spread")))).alias("lower"),
        F.greatest("forecast", F.col("forecast") * (1 + high * F.col("spread"))).alias("upper"))


def interval_coverage(fact: DataFrame, history_end: str) -> DataFrame:
    """``points, below, above``: of the twelve months after ``history_end``, how many actual values
    there are and which shares lie below and above ranges fitted on what came before."""
    actual = monthly_values(fact.withColumn("_series", F.struct(*SERIES)), ["_series"]).where("v is not null").select("_series", index_to_period("idx").alias("period"), "v")
    ranges = forecast_intervals(fact.repartition(*SERIES), history_end).withColumn("_series", F.struct(*SERIES))
    return ranges.join(actual, ["_series", "period"]).where(F.col("period") > history_end).agg(
        F.count(F.lit(1)).alias("points"), F.avg((F.col("v") < F.col("lower")).cast("int")).alias("below"), F.avg((F.col("v") > F.col("upper")).cast("int")).alias("above"))
