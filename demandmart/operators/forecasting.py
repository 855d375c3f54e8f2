"""Monthly demand forecasting and seasonal adjustment, as Spark windows and
aggregates per series (a series holds one value per month, so every group is small and the work
spreads over series).

Forecast (robust seasonal naive with growth): the level ``L`` of a series is the median of
its positive values in the last twelve months, or of all its positive values if that year has
none.  A value is usable when it lies within a fifth to five times ``L``, or of the median of its
own calendar month over at least three years: a holiday peak that returns stays, while zero
markers and stray cells don't.  The forecast for a month is the
usable value of the same month one year earlier (else the median of usable values of that
calendar month in earlier years, else ``L``), times the series' year-over-year growth: the
median ratio of usable values to their usable value twelve months earlier over the last
year, damped to its square root.

Seasonal adjustment (classical ratio to moving average): the trend is the centred 2x12
moving average; the factor of a calendar month is the mean ratio of values to trend in
that month, normalised so the twelve factors average 1; the adjusted value is the value
over its month's factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.periods import index_to_period, month_index

SERIES = ("region_code", "category_code")


def _keyed(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gather the series keys in one struct: structs with NULL fields are equal, so joins on it
    keep series with a NULL key."""
    return fact.withColumn("_series", F.struct(*keys))


def monthly_values(fact: DataFrame, series: Sequence[str] = SERIES, history_end: str | None = None) -> DataFrame:
    """(series..., idx, v): the mean non-NULL value per series and calendar month index
    (months 1..12 only), optionally up to and including ``history_end`` ('YYYY-MM')."""
    rows = fact.select(*series, month_index(F.col("period"), calendar_only=True).alias("idx"), "sales_millions")
    rows = rows.where(F.col("idx").isNotNull())
    if history_end is not None:
        rows = rows.where(F.col("idx") <= month_index(F.lit(history_end), calendar_only=True))
    return rows.groupBy(*series, "idx").agg(
        F.avg("sales_millions").alias("v"), F.count("sales_millions").alias("n_values"))


def seasonal_forecast(fact: DataFrame, series: Sequence[str] = SERIES, horizon: int = 12, min_values: int = 24,
                      history_end: str | None = None, band: float = 5.0) -> DataFrame:
    """Forecast the ``horizon`` months after each series' last period; series with fewer than
    ``min_values`` non-NULL values are skipped.  Returns (series..., period, forecast)."""
    return forecast_months(monthly_values(fact.repartition(*series), series, history_end), series, horizon, min_values, band).drop("yearly_change")


def forecast_months(vals: DataFrame, series: Sequence[str] = SERIES, horizon: int = 12, min_values: int = 24, band: float = 5.0) -> DataFrame:
    """:func:`seasonal_forecast` from :func:`monthly_values`, with ``yearly_change``: the series' median
    relative difference between a month and the same month a year earlier.  Every step works within
    a series, so values that are dealt by series already are not shuffled again."""
    each, of_month = Window.partitionBy(*series), Window.partitionBy(*series, "moy")
    year_before = each.orderBy("idx").rangeBetween(-12, -12)
    idx, v, last_idx = F.col("idx"), F.col("v"), F.col("last_idx")
    known = (vals.withColumn("last_idx", F.max("idx").over(each)).withColumn("n", F.sum("n_values").over(each))
             .where((F.col("n") >= min_values) & v.isNotNull()).withColumn("moy", F.pmod(idx - 1, F.lit(12))))
    positive, in_last_year = F.when(v > 0, v), idx > last_idx - 12
    level = F.coalesce(F.median(F.when(in_last_year, positive)).over(each), F.median(positive).over(each), F.lit(0.0))
    usual = known.select("*", level.alias("level"), F.median(positive).over(of_month).alias("usual"), F.count(positive).over(of_month).alias("years"))

    def near(c: str):
        return (v >= F.col(c) / band) & (v <= F.col(c) * band)

    usable = (v > 0) & (near("level") | ((F.col("years") >= 3) & near("usual")))
    good = F.col("good")
    marked = usual.withColumn("good", F.when(usable, v)).select(
        "*", F.median(F.when(~in_last_year, good)).over(of_month).alias("seasonal_base"),
        F.max("good").over(year_before).alias("good_before"), F.max("v").over(year_before).alias("before"))
    fitted = marked.groupBy(*series).agg(
        F.max("last_idx").alias("last_idx"), F.max("level").alias("level"), F.median(F.when(in_last_year, good / F.col("good_before"))).alias("_g"),
        F.median(F.when(F.col("before") > 0, F.abs(v / F.col("before") - 1))).alias("yearly_change"),
        F.map_from_entries(F.collect_list(F.when(in_last_year & good.isNotNull(), F.struct("idx", "good")))).alias("last_year"),
        F.map_from_entries(F.collect_set(F.struct("moy", "seasonal_base"))).alias("seasonal"))
    targets = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    month = last_idx + F.col("h")
    base = F.coalesce(F.try_element_at("last_year", month - 12), F.try_element_at("seasonal", F.pmod(month - 1, F.lit(12))), F.col("level"))
    return targets.select(*series, index_to_period(month).alias("period"),
                          F.greatest(base * F.coalesce(F.sqrt("_g"), F.lit(1.0)), F.lit(0.0)).alias("forecast"), "yearly_change")


def seasonal_naive(fact: DataFrame, series: Sequence[str] = SERIES, horizon: int = 12, min_values: int = 24,
                   history_end: str | None = None) -> DataFrame:
    """The benchmark forecast: the value twelve months earlier."""
    keys = ["_series"]
    vals = monthly_values(_keyed(fact, series), keys, history_end)
    stats = vals.groupBy(*keys).agg(F.max("idx").alias("last_idx"), F.sum("n_values").alias("n")).where(
        F.col("n") >= min_values)
    targets = stats.select(*keys, "last_idx", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).select(
        *keys, (F.col("last_idx") + F.col("h")).alias("idx"))
    base = vals.select(*keys, (F.col("idx") + 12).alias("idx"), F.col("v").alias("forecast"))
    return targets.join(base, keys + ["idx"]).select("_series.*", index_to_period(F.col("idx")).alias("period"), "forecast")


def backtest(fact: DataFrame, history_end: str, series: Sequence[str] = SERIES, horizon: int = 12) -> DataFrame:
    """Mean and median absolute percentage error of :func:`seasonal_forecast` and of the seasonal naive
    forecast when refitted on values up to ``history_end``, over the following ``horizon``
    months, on points with a positive actual where both forecasts exist."""
    keys = list(series)
    actual = monthly_values(fact, keys).where(F.col("v") > 0).select(
        *keys, index_to_period(F.col("idx")).alias("period"), F.col("v").alias("actual"))
    ours = seasonal_forecast(fact, keys, horizon, history_end=history_end)
    naive = seasonal_naive(fact, keys, horizon, history_end=history_end).withColumnRenamed("forecast", "naive")
    pts = (_keyed(actual, keys).join(_keyed(ours, keys).drop(*keys), ["_series", "period"])
           .join(_keyed(naive, keys).drop(*keys), ["_series", "period"]))
    def ape(c: str):
        return F.abs(F.col(c) - F.col("actual")) / F.col("actual")

    return pts.agg(F.count(F.lit(1)).alias("points"), F.avg(ape("forecast")).alias("mape"),
                   F.avg(ape("naive")).alias("naive_mape"), F.median(ape("forecast")).alias("median_error"),
                   F.median(ape("naive")).alias("naive_median_error"))


#: Measures that are positive levels or ratios, and values a series needs to be adjusted.
LEVEL_MEASURES = ("SM", "IM", "IR")
LEAST_HISTORY = 24


def seasonal_adjustment(fact: DataFrame, series: Sequence[str] = ("region_code", "category_code", "data_type_code"),
                        flag: str = "seasonally_adj", only_unpublished: bool = True,
                        measures: Sequence[str] = LEVEL_MEASURES) -> DataFrame:
    """Seasonally adjusted values for unadjusted series of level measures (sales and
    inventories) and their ratio (percent changes are signed and are not adjusted
    multiplicatively); by default only series without a published adjusted sibling."""
    keys = list(series)
    unadjusted = fact.where((F.col(flag) == "no") & F.col("data_type_code").isin(*measures))
    if only_unpublished:
        adjusted_keys = fact.where(F.col(flag) == "yes").select(*keys).distinct()
        unadjusted = unadjusted.join(adjusted_keys, [unadjusted[k].eqNullSafe(adjusted_keys[k]) for k in keys], "left_anti")
    keys = ["_series"]
    vals = monthly_values(_keyed(unadjusted, series), keys).where(F.col("v").isNotNull())
    w = Window.partitionBy(*keys).orderBy("idx")
    span = w.rangeBetween(-6, 6)
    total = F.sum("v").over(span)
    count = F.count("v").over(span)
    ends = F.coalesce(F.max("v").over(w.rangeBetween(-6, -6)), F.lit(0.0)) + F.coalesce(
        F.max("v").over(w.rangeBetween(6, 6)), F.lit(0.0))
    # months at either end count half; a window with gaps averages the months it has, but it
    # must lie inside the series
    inside = (F.col("idx") - 6 >= F.min("idx").over(Window.partitionBy(*keys))) & (F.col("idx") + 6 <= F.max("idx").over(Window.partitionBy(*keys)))
    halves = F.count("v").over(w.rangeBetween(-6, -6)) + F.count("v").over(w.rangeBetween(6, 6))
    trend = F.when(inside & (count >= 7), (total - 0.5 * ends) / (count - 0.5 * halves))
    with_trend = vals.withColumn("trend", trend).withColumn("moy", F.pmod(F.col("idx") - 1, F.lit(12)))
    ratios = with_trend.where(F.col("trend") > 0).groupBy(*keys, "moy").agg(
        F.avg(F.col("v") / F.col("trend")).alias("raw_factor"))
    per_series = Window.partitionBy(*keys)
    factors = ratios.select(*keys, "moy", "raw_factor", F.avg("raw_factor").over(per_series).alias("_mean"))
    factors = factors.where(F.col("_mean") > 0).select(
        *keys, "moy", (F.col("raw_factor") / F.col("_mean")).alias("seasonal_factor"))
    long_enough = with_trend.withColumn("moy", F.when(F.count("v").over(per_series) >= LEAST_HISTORY, F.col("moy")))
    out = long_enough.join(factors, keys + ["moy"], "left")
    return out.select("_series.*", index_to_period(F.col("idx")).alias("period"), F.col("v").alias("sales_millions"),
                      "seasonal_factor",
                      F.when(F.col("seasonal_factor") > 0, F.col("v") / F.col("seasonal_factor")).alias("adjusted_value"))


def seasonal_adjustment_accuracy(fact: DataFrame, series: Sequence[str] = ("region_code", "category_code", "data_type_code"),
                                 flag: str = "seasonally_adj") -> DataFrame:
    """How close the derived adjustment comes to the published one: for series with both
    flags, the mean absolute percentage gap between derived and published adjusted values,
    next to the gap left by not adjusting at all, per measure type."""
    keys = list(series)
    derived = seasonal_adjustment(fact, keys, flag, only_unpublished=False).where(F.col("adjusted_value").isNotNull())
    # published adjusted values are compared only where they exist as positive levels
    published = monthly_values(fact.where(F.col(flag) == "yes"), keys).where(F.col("v") > 0).select(
        *keys, index_to_period(F.col("idx")).alias("period"), F.col("v").alias("published"))
    pts = derived.join(published, keys + ["period"])
    def gap(c: str):
        return F.abs(F.col(c) - F.col("published")) / F.col("published")

    return pts.groupBy("data_type_code").agg(
        F.count(F.lit(1)).alias("points"), F.avg(gap("adjusted_value")).alias("adjusted_mape"),
        F.avg(gap("sales_millions")).alias("unadjusted_mape"))
