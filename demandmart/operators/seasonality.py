"""The analysis slice and the seasonality figures a planner reads.

All figures are unweighted means over slice rows (not means of monthly means).  They are
computed from one pre-aggregate per (group, month) of ``sum``, ``count`` of non-NULL
sales and row count: a hash aggregate with a partial step, so a category holding a large
share of the rows is reduced inside each task before anything is shuffled, and the
per-group work afterwards touches at most one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.labels import category_label, month_action, month_name
from demandmart.functions.periods import period_month, period_quarter, period_year, season_of, valid_month

DEFAULT_CODES = ("448", "4481")
DEFAULT_YEARS = (2019, 2024)
CLOTHING_NAMES = ("Clothing Stores", "Clothing and Clothing Accessories Stores")
Q4_MONTHS = (10, 11, 12)
SLICE_COLUMNS = ("period", "region_code", "year", "month", "quarter", "season", "category_name",
                 "sales_millions", "month_over_month_pct", "year_over_year_pct")


def _cols(by: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in by]


def with_calendar(fact: DataFrame) -> DataFrame:
    """Add the date-dimension attributes derived from ``period`` and the category name.

    The dimensions are conformed from the same staged rows as the fact, so every fact
    period and non-NULL code has exactly one dimension row; deriving the attributes in
    place equals the inner join and spares scanning the whole fact to build them.
    """
    month = period_month(F.col("period"))
    return fact.select(
        "*",
        period_year(F.col("period")).alias("year"), month.alias("month"),
        period_quarter(month).alias("quarter"), season_of(month).alias("season"),
        category_label(F.col("category_code")).alias("category_name"),
    )


def filter_slice(df: DataFrame, codes: Sequence[str] | None = DEFAULT_CODES, year_min: int | None = DEFAULT_YEARS[0],
                 year_max: int | None = DEFAULT_YEARS[1], adjusted: str = "no", measure: str = "SM") -> DataFrame:
    """Keep chosen codes (exact text), an inclusive year range and one measure and flag."""
    cond = (F.col("data_type_code") == measure) & (F.col("seasonally_adj") == adjusted)
    if codes is not None:
        codes = list(codes)
        if not codes:
            raise ValueError("select at least one category")
        cond = cond & F.col("category_code").isin(*codes)
    if year_min is None or year_max is None:
        return df.where(F.lit(False))
    return df.where(cond & F.col("year").between(year_min, year_max))


def sales_slice(fact: DataFrame, dim_date: DataFrame | None = None, dim_category: DataFrame | None = None,
                codes: Sequence[str] | None = DEFAULT_CODES, year_min: int | None = DEFAULT_YEARS[0],
                year_max: int | None = DEFAULT_YEARS[1], adjusted: str = "no", measure: str = "SM",
                keep_code: bool = False) -> DataFrame:
    """The analysis slice: the fact with date and category attributes, cut to chosen
    categories, inclusive years and unadjusted sales.

    With stored dimensions the fact is joined to them (inner; NULL keys match nothing); the
    code, measure and flag filters are applied to the fact first so they reach its scan.
    Spark broadcasts a dimension only when its measured size is below the broadcast
    threshold and falls back to a shuffle join above it.  Without dimensions the attributes
    are derived in place (see :func:`with_calendar`).  Growth is computed before the year
    cut, so the first year keeps its year-over-year values.
    """
    if dim_date is None or dim_category is None:
        enriched = with_calendar(fact)
    else:
        pre = fact.where((F.col("data_type_code") == measure) & (F.col("seasonally_adj") == adjusted))
        if codes is not None:
            pre = pre.where(F.col("category_code").isin(*codes))
        enriched = pre.join(dim_date, "period").join(dim_category, "category_code")
    out = filter_slice(enriched, codes, year_min, year_max, adjusted, measure)
    cols = list(SLICE_COLUMNS) + (["category_code"] if keep_code else [])
    return out.select(*cols)


def select_categories(dim_category: DataFrame, names: Sequence[str] = CLOTHING_NAMES) -> DataFrame:
    """The default selection: categories named in ``names``; if none exists, the two
    smallest names (ties by code).

    Candidates are the named rows (one per code carrying those names) plus a top-2; a window
    over those few rows keeps the named ones when any exist.
    """
    named = dim_category.where(F.col("category_name").isin(*names)).withColumn("_pri", F.lit(0))
    fallback = (
        dim_category.where(F.col("category_name").isNotNull())
        .orderBy("category_name", "category_code").limit(2).withColumn("_pri", F.lit(1))
    )
    both = named.unionByName(fallback)
    best = F.min("_pri").over(Window.partitionBy())
    return both.withColumn("_best", best).where(F.col("_pri") == F.col("_best")).select("category_code", "category_name")


def list_categories(dim_category: DataFrame) -> DataFrame:
    """Category codes and names for a category picker, ordered by name (then code)."""
    return dim_category.select("category_code", "category_name").orderBy(
        F.col("category_name").asc_nulls_last(), "category_code")


def monthly_stats(slice_df: DataFrame, by: Sequence[str] = (), value: str = "sales_millions",
                  month_col: str = "month") -> DataFrame:
    """Pre-aggregate per group and month: sum and count of non-NULL values, row count and
    the latest year."""
    v = F.col(value)
    return slice_df.groupBy(*by, month_col).agg(
        F.sum(v).alias("s"), F.count(v).alias("c"), F.count(F.lit(1)).alias("n"), F.max("year").alias("y")
    )


def _mean(s: Column, c: Column) -> Column:
    return F.when(c > 0, s / c)


def kpis_from_monthly(monthly: DataFrame, by: Sequence[str] = (), months_q4: Sequence[int] = Q4_MONTHS,
                      from_month: int = 12, to_month: int = 1) -> DataFrame:
    """Headline figures per group from :func:`monthly_stats` rows.

    n_rows, overall_mean, q4_uplift ((q - a) / a; 0 unless a > 0; NULL if a > 0 and there is
    no Q4 value), peak_month / trough_month (highest / lowest monthly mean, ties to the
    smallest month, NULL means skipped) and dec_to_jan ((j - d) / d of the two monthly
    means; NULL if either is NULL or d is 0).
    """
    m = F.col("month")
    mean = _mean(F.col("s"), F.col("c"))
    in_q4 = m.isin(*months_q4)
    agg = monthly.groupBy(*by).agg(
        F.sum("n").alias("n_rows"),
        _mean(F.sum("s"), F.sum("c")).alias("overall_mean"),
        _mean(F.sum(F.when(in_q4, F.col("s"))), F.sum(F.when(in_q4, F.col("c")))).alias("_q4"),
        F.max_by(m, F.when(mean.isNotNull(), F.struct(mean.alias("a"), (-m).alias("b")))).alias("peak_month"),
        F.min_by(m, F.when(mean.isNotNull(), F.struct(mean.alias("a"), m.alias("b")))).alias("_trough"),
        F.max(F.when(m == from_month, mean)).alias("_from"),
        F.max(F.when(m == to_month, mean)).alias("_to"),
        F.max("y").alias("last_year"),
    )
    a, q = F.col("overall_mean"), F.col("_q4")
    uplift = F.when(a.isNull() | (a <= 0), F.lit(0.0)).when(q.isNull(), F.lit(None)).otherwise((q - a) / a)
    d, j = F.col("_from"), F.col("_to")
    change = F.when(d.isNotNull() & j.isNotNull() & (d != 0), (j - d) / d)
    # min_by over a struct that is NULL for NULL means still returns a row's month when
    # every struct is NULL; guard it with the peak, which is NULL in exactly that case.
    trough = F.when(F.col("peak_month").isNotNull(), F.col("_trough"))
    return agg.select(*by, "n_rows", "overall_mean", uplift.alias("q4_uplift"),
                      F.col("peak_month").cast("int").alias("peak_month"), trough.cast("int").alias("trough_month"),
                      change.alias("dec_to_jan"), F.col("last_year").cast("int").alias("last_year"),
                      d.alias("from_mean"), j.alias("to_mean"))


def seasonality_kpis(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return kpis_from_monthly(monthly_stats(slice_df, by), by)


def monthly_trend(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean sales per year and month, with the month name."""
    return slice_df.groupBy(*by, "year", "month").agg(F.avg("sales_millions").alias("avg_sales")).select(
        *by, "year", "month", month_name(F.col("month")).alias("month_name"), "avg_sales"
    )


def seasonal_profile(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean sales and row count per calendar month across years (and everything not in ``by``)."""
    return slice_df.groupBy(*by, "month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("sales_millions").alias("avg_sales")
    )


def action_calendar(slice_df: DataFrame, by: Sequence[str] = (), actions: dict[int, str] | None = None) -> DataFrame:
    """The seasonal profile with each month's name and planning action."""
    prof = seasonal_profile(slice_df, by)
    return prof.select(*by, "month", month_name(F.col("month")).alias("month_name"), "n_rows", "avg_sales",
                       month_action(F.col("month"), actions).alias("action"))


def month_pair_change(slice_df: DataFrame, from_month: int = 12, to_month: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """Means of two calendar months across all years and ``(to - from) / from``; no row when
    either month has no slice row."""
    m, v = F.col("month"), F.col("sales_millions")
    agg = slice_df.groupBy(*by).agg(
        F.avg(F.when(m == from_month, v)).alias("from_mean"), F.avg(F.when(m == to_month, v)).alias("to_mean"),
        F.count_if(m == from_month).alias("_nf"), F.count_if(m == to_month).alias("_nt"),
    )
    d, j = F.col("from_mean"), F.col("to_mean")
    return agg.where((F.col("_nf") > 0) & (F.col("_nt") > 0)).select(
        *by, "from_mean", "to_mean", F.when(d.isNotNull() & (d != 0) & j.isNotNull(), (j - d) / d).alias("change")
    )


def season_uplift(slice_df: DataFrame, months: Sequence[int] = Q4_MONTHS, by: Sequence[str] = ()) -> DataFrame:
    """Relative lift of the mean over ``months`` against the overall mean (the holiday
    uplift for October to December)."""
    k = kpis_from_monthly(monthly_stats(slice_df, by), by, months_q4=months)
    return k.select(*by, "overall_mean", F.col("q4_uplift").alias("uplift"))


def peak_trough(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    k = seasonality_kpis(slice_df, by)
    return k.select(*by, "peak_month", month_name(F.col("peak_month")).alias("peak_name"), "trough_month",
                    month_name(F.col("trough_month")).alias("trough_name"))


def seasonal_index(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each month's mean over the slice's overall mean (over rows), minus 1."""
    monthly = monthly_stats(slice_df, by)
    group = Window.partitionBy(*by)
    om = _mean(F.sum("s").over(group), F.sum("c").over(group))
    mm = _mean(F.col("s"), F.col("c"))
    return monthly.select(
        *by, F.col("month").cast("int").alias("month"), mm.alias("month_mean"), om.alias("overall_mean"),
        F.when(mm.isNotNull() & (om > 0), mm / om - F.lit(1.0)).alias("seasonal_index"),
    )


def steepest_drop(slice_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The adjacent pair of calendar months (December to January included) with the
    smallest relative change of mean sales; ties to the smallest first month."""
    monthly = monthly_stats(slice_df.where(valid_month(F.col("month"))), by)
    means = monthly.select(*by, "month", _mean(F.col("s"), F.col("c")).alias("mean"))
    cur = means.where(F.col("mean") > 0).select(*by, F.col("month").alias("from_month"), F.col("mean").alias("a"),
                                                (F.col("month") % 12 + 1).alias("to_month"))
    nxt = means.where(F.col("mean").isNotNull()).select(*by, F.col("month").alias("to_month"), F.col("mean").alias("b"))
    pairs = cur.join(nxt, list(by) + ["to_month"]).select(
        *by, "from_month", "to_month", ((F.col("b") - F.col("a")) / F.col("a")).alias("change")
    )
    best = pairs.groupBy(*by).agg(F.min(F.struct("change", "from_month", "to_month")).alias("_b"))
    return best.select(*by, F.col("_b.from_month").cast("int").alias("from_month"),
                       F.col("_b.to_month").cast("int").alias("to_month"), F.col("_b.change").alias("change"))


def order_window(slice_df: DataFrame, lead_weeks: tuple[int, int] = (6, 8), by: Sequence[str] = ()) -> DataFrame:
    """Purchase-order window before the peak month of the latest slice year: from
    ``lead_weeks[1]`` weeks to ``lead_weeks[0]`` weeks before the peak month starts."""
    kpis = seasonality_kpis(slice_df, by)
    peak = F.col("peak_month")
    start = F.when(valid_month(peak), F.make_date(F.col("last_year"), peak, F.lit(1)))
    return kpis.select(
        *by, "peak_month", F.col("last_year").alias("plan_year"),
        F.date_sub(start, 7 * lead_weeks[1]).alias("order_open"),
        F.date_sub(start, 7 * lead_weeks[0]).alias("order_close"),
    )


def latest_kpis(slice_df: DataFrame, by: Sequence[str] = ("region_code", "category_name")) -> DataFrame:
    """Per group the whole slice row with the greatest period, its values taken together."""
    latest = F.max(F.struct("period", "sales_millions", "month_over_month_pct", "year_over_year_pct")).alias("_r")
    return slice_df.groupBy(*by).agg(latest).select(
        *by, "_r.period", "_r.sales_millions", "_r.month_over_month_pct", "_r.year_over_year_pct"
    )


def category_trend(slice_df: DataFrame, metric: str = "year_over_year_pct", alias: str = "yoy") -> DataFrame:
    """A metric over time per category and region, without empty points."""
    return slice_df.where(F.col(metric).isNotNull()).select("period", "region_code", "category_name",
                                                            F.col(metric).alias(alias))
