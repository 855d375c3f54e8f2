"""Profiles and reports of the landed series and the mart.

Every report is an aggregate with a partial (map-side) step or a window over one series;
none gathers a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.growth import growth_rate
from demandmart.functions.periods import month_index, period_month, period_year, season_of, valid_month
from demandmart.operators.staging import is_suppressed, is_unusable_period, parse_measure

SERIES = ("region_code", "category_code", "data_type_code", "seasonally_adj")
STAGED_RECORD_KEY = ("period", "geo_level", "category_code", "data_type_code", "seasonally_adj")


def raw_profile(raw: DataFrame) -> DataFrame:
    """Row count, first and last period text and distinct non-NULL categories."""
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("time_slot_id").alias("first_period"),
        F.max("time_slot_id").alias("last_period"), F.count_distinct("category_code").alias("categories"),
    )


def measure_type_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("data_type_code").agg(F.count(F.lit(1)).alias("n"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dimension_profile(dims: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Size and smallest / largest non-NULL key of each dimension."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
        .select(F.lit(name).alias("dimension_name"), "row_count", "min_key", "max_key")
        for name, (df, key) in dims.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def growth_coverage(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """Fact rows, rows with each growth rate, staged rows and whether the counts agree."""
    none = F.lit(None).cast("bigint")
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count("month_over_month_pct").alias("mom_rows"),
        F.count("year_over_year_pct").alias("yoy_rows"),
    ).select("*", none.alias("staged_rows"))
    s = staged.agg(F.count(F.lit(1)).alias("staged_rows")).select(
        none.alias("fact_rows"), none.alias("mom_rows"), none.alias("yoy_rows"), "staged_rows")
    both = f.unionByName(s).agg(*[F.max(c).alias(c) for c in ("fact_rows", "mom_rows", "yoy_rows", "staged_rows")])
    return both.select("fact_rows", "mom_rows", "yoy_rows", "staged_rows",
                       (F.col("fact_rows") == F.col("staged_rows")).alias("counts_match"))


def recent_periods(fact: DataFrame, code: str = "448", measure: str = "SM", n: int = 5,
                   by: Sequence[str] = ("region_code",), series: Sequence[str] = SERIES) -> DataFrame:
    """The ``n`` latest rows of one category and measure per region (a top-n report).

    Every row of a region's top ``n`` is also in the top ``n`` of its own series, so the
    top ``n`` is taken per series first (where growth is computed anyway) and only those
    few rows are ranked per region; a large region never sorts all its rows in one task.
    """
    order = [F.col("period").desc(), F.col("seasonally_adj").asc_nulls_first()]
    rows = fact.where((F.col("category_code") == code) & (F.col("data_type_code") == measure))
    per_series = rows.withColumn("_rs", F.row_number().over(Window.partitionBy(*series).orderBy(*order)))
    survivors = per_series.where(F.col("_rs") <= n)
    ranked = survivors.withColumn("_rn", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col("_rn") <= n).select(*by, "period", "seasonally_adj", "sales_millions",
                                                  "month_over_month_pct", "year_over_year_pct")


def null_measure_rows(raw: DataFrame) -> DataFrame:
    """Staged rows whose measure is NULL, with the raw cell that produced it."""
    kept = raw.where(~is_suppressed(F.col("cell_value")) & ~is_unusable_period(F.col("time_slot_id")))
    return kept.where(parse_measure(F.col("cell_value")).isNull()).select(
        F.col("time_slot_id").alias("period"), "geo_level", "category_code", "data_type_code", "seasonally_adj",
        "cell_value", "_loaded_at",
    )


def duplicate_series_records(staged: DataFrame, key: Sequence[str] = STAGED_RECORD_KEY) -> DataFrame:
    """Record keys occurring more than once, with row count and distinct non-NULL values."""
    return staged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("sales_millions").alias("distinct_values")
    ).where(F.col("n") > 1)


def revision_report(staged: DataFrame, key: Sequence[str] = STAGED_RECORD_KEY) -> DataFrame:
    """Records restated by a later load: first and latest value and the relative revision.

    A record is revised when it was loaded at least twice and its rows carry at least two
    different values, NULL counting as a value.  Rows are first reduced per (record, load)
    (largest value, NULL lowest), so the per-record aggregate sees one row per load.  Dealt by
    record, the rows are shuffled once for both steps.
    """
    v = F.col("sales_millions")
    per_load = staged.select(*key, "_loaded_at", "sales_millions").repartition(*key).groupBy(*key, "_loaded_at").agg(
        F.max(v).alias("v"), F.min(v).alias("_lo"), F.max(v.isNull()).alias("_has_null"),
        F.max(v.isNotNull()).alias("_has_value"),
    )
    per_key = per_load.groupBy(*key).agg(
        F.count(F.lit(1)).alias("loads"),
        F.min_by("v", "_loaded_at").alias("first_value"),
        F.max_by("v", "_loaded_at").alias("latest_value"),
        F.max("v").alias("_hi"), F.min("_lo").alias("_lo"),
        F.max("_has_null").alias("_has_null"), F.max("_has_value").alias("_has_value"),
    )
    differs = (F.col("_hi") != F.col("_lo")) | (F.col("_has_null") & F.col("_has_value"))
    first, latest = F.col("first_value"), F.col("latest_value")
    return per_key.where((F.col("loads") >= 2) & differs).select(
        *key, "loads", "first_value", "latest_value",
        F.when((first > 0) & latest.isNotNull(), (latest - first) / first).alias("revision_pct"),
    )


def late_load_report(raw: DataFrame) -> DataFrame:
    """Per load month: rows, rows with no valid period, rows more than one month late and the
    largest delay in months."""
    idx = month_index(F.col("time_slot_id"), calendar_only=True)
    load_idx = F.year("_loaded_at") * 12 + F.month("_loaded_at")
    delay = load_idx - idx
    return raw.groupBy(F.date_format("_loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(idx.isNull()).alias("unparsed"),
        F.count_if(delay > 1).alias("late"), F.max(delay).cast("int").alias("max_delay"),
    )


def series_gap_report(fact: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Per series the first and last well-formed period, the calendar span and the months
    missing in between.  Where several texts name that month, the smallest is shown."""
    idx = month_index(F.col("period"), calendar_only=True)
    rows = fact.select(*series, "period", idx.alias("_i")).where(F.col("_i").isNotNull())
    agg = rows.groupBy(*series).agg(
        F.min(F.struct("_i", "period"))["period"].alias("first_period"),
        F.min(F.struct((-F.col("_i")).alias("_i"), "period"))["period"].alias("last_period"),
        F.min("_i").alias("_lo"), F.max("_i").alias("_hi"), F.count_distinct("_i").alias("_present"),
    )
    span = (F.col("_hi") - F.col("_lo") + 1).cast("int")
    return agg.select(*series, "first_period", "last_period", span.alias("span"),
                      F.col("_present").cast("int").alias("present"), (span - F.col("_present")).cast("int").alias("missing"))


def adjustment_flag_overlap(staged: DataFrame) -> DataFrame:
    """Per (region, category, measure) the periods that carry both adjusted and unadjusted
    values, the case where series that ignore the flag mix two series."""
    flag = F.col("seasonally_adj")
    per_period = staged.groupBy("geo_level", "category_code", "data_type_code", "period").agg(
        (F.max((flag == "yes").cast("int")) + F.max((flag == "no").cast("int"))).alias("_both")
    )
    agg = per_period.groupBy("geo_level", "category_code", "data_type_code").agg(
        F.count(F.lit(1)).alias("periods"), F.count_if(F.col("_both") == 2).alias("both_flags")
    )
    return agg.where(F.col("both_flags") > 0)


def approx_distinct_series(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (region, measure, flag) series per category
    (NULL equal to NULL); sketches merge across tasks, so a hot category costs nothing extra."""
    series = F.struct("geo_level", "data_type_code", "seasonally_adj")
    return raw.groupBy("category_code").agg(F.approx_count_distinct(series, rsd).cast("double").alias("approx_series"))


def approx_quantiles(staged: DataFrame, by: Sequence[str] = ("category_code", "data_type_code"),
                     value: str = "sales_millions", accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile per group (Greenwald-Khanna summaries
    merged across tasks), with the exact row count."""
    v = F.col(value)
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return staged.where(v.isNotNull()).groupBy(*by).agg(F.count(v).alias("n"), q.alias("_q")).select(
        *by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def demand_volatility(fact: DataFrame, by: Sequence[str] = ("region_code", "category_code")) -> DataFrame:
    """Spread of monthly growth and relative spread of sales per group."""
    v = F.col("sales_millions")
    agg = fact.groupBy(*by).agg(
        F.count("month_over_month_pct").alias("mom_count"), F.stddev_samp("month_over_month_pct").alias("_msd"),
        F.avg(v).alias("mean_sales"), F.stddev_samp(v).alias("_ssd"), F.count(v).alias("_n"),
    )
    mean = F.col("mean_sales")
    return agg.select(
        *by, "mom_count", F.when(F.col("mom_count") >= 2, F.col("_msd")).alias("mom_stddev"), "mean_sales",
        F.when((F.col("_n") >= 2) & (mean > 0), F.col("_ssd") / mean).alias("cv_sales"),
    )


def rolling_mean(fact: DataFrame, series: Sequence[str] = SERIES, months: int = 12) -> DataFrame:
    """Trailing ``months``-month mean per series row: defined only when all months of the
    window are present with values."""
    idx = month_index(F.col("period"), calendar_only=True)
    rows = fact.withColumn("_i", idx).where(F.col("_i").isNotNull())
    w = Window.partitionBy(*series).orderBy("_i").rangeBetween(-(months - 1), 0)
    present = F.count(F.lit(1)).over(w)
    valued = F.count("sales_millions").over(w)
    mean = F.avg("sales_millions").over(w)
    return rows.select(
        "period", *[c for c in series if c != "data_type_code"], present.cast("int").alias("months_present"),
        F.when((present == months) & (valued == months), mean).alias("rolling_mean"),
    )


def negative_yoy_alerts(fact: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Rows whose year-over-year growth is negative for the second row running."""
    w = Window.partitionBy(*series).orderBy("period")
    prev = F.lag("year_over_year_pct", 1).over(w)
    rows = fact.select("*", prev.alias("prev_yoy"))
    return rows.where((F.col("year_over_year_pct") < 0) & (F.col("prev_yoy") < 0)).select(
        "period", "region_code", "category_code", "seasonally_adj", F.col("year_over_year_pct").alias("yoy"), "prev_yoy"
    )


def season_over_season(fact: DataFrame, by: Sequence[str] = ("region_code", "category_code")) -> DataFrame:
    """Mean sales per retail season and year against the same season a year earlier."""
    month = period_month(F.col("period"))
    rows = fact.select(*by, period_year(F.col("period")).alias("year"), month.alias("_m"), "sales_millions").where(
        valid_month(F.col("_m")) & F.col("year").isNotNull())
    per = rows.groupBy(*by, "year", season_of(F.col("_m")).alias("season")).agg(
        F.avg("sales_millions").alias("avg_sales"))
    w = Window.partitionBy(*by, "season").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("avg_sales").over(w)
    out = per.select(*by, F.col("year").cast("int").alias("year"), "season", "avg_sales", prev.alias("prev_avg"))
    return out.withColumn("change", growth_rate(F.col("avg_sales"), F.col("prev_avg")))


def peak_month_by_year(fact: DataFrame, by: Sequence[str] = ("category_code",)) -> DataFrame:
    """Peak and trough calendar month of each year per group, with their means."""
    month = period_month(F.col("period"))
    rows = fact.select(*by, period_year(F.col("period")).alias("year"), month.alias("month"), "sales_millions").where(
        valid_month(F.col("month")) & F.col("sales_millions").isNotNull())
    means = rows.groupBy(*by, "year", "month").agg(F.avg("sales_millions").alias("mean"))
    m = F.col("month")
    agg = means.groupBy(*by, "year").agg(
        F.max(F.struct(F.col("mean"), (-m).alias("neg"), m.alias("month"))).alias("_p"),
        F.min(F.struct(F.col("mean"), m.alias("month"))).alias("_t"),
    )
    return agg.select(*by, F.col("year").cast("int").alias("year"), F.col("_p.month").cast("int").alias("peak_month"),
                      F.col("_p.mean").alias("peak_mean"), F.col("_t.month").cast("int").alias("trough_month"),
                      F.col("_t.mean").alias("trough_mean"))
