"""Jobs building and checking the star schema and the reports over its fact."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators import profiling
from demandmart.operators.mart import (
    REFERENCE_SERIES_KEYS,
    dim_category,
    dim_date,
    dim_region,
    fact_sales,
    observed_regions,
)
from demandmart.operators.quality import run_checks
from demandmart.operators.staging import current_records, stage_series
from demandmart.operators.values import suspect_values
from demandmart.plans.common import mart_fact, materialize, raw_series, staged_current
from demandmart.session import new_work_folder
from demandmart.sources.storage import commit_version, new_version_name, read_current, write_version

MART_TABLES = ("stg_series", "dim_date", "dim_category", "dim_region", "fact_sales")
FACT_SORT = ["region_code", "category_code", "data_type_code", "seasonally_adj", "period"]


def build_mart_version(spark: SparkSession, raw: DataFrame, root: str, parallel_writes: int = 4,
                       regions_from_data: bool = False, version: str | None = None, is_current: bool = False) -> str:
    """Write staging, three dimensions and the fact as one new version under ``root``, run the
    fourteen checks on what was written and store their results, then switch readers to the
    new version.  A failure before the switch leaves the previous version current.

    Staging is written first (three tables are built from it); the dimensions and the fact
    are independent, so their writes are submitted together as concurrent Spark jobs.  The
    region dimension is the national row, or with ``regions_from_data`` one row per region
    the series carries.  Name a ``version`` to switch to tables written under it before as well.
    With ``is_current``, ``raw`` holds one row per record already.
    """
    version = version or new_version_name()
    staged_path = write_version(stage_series(raw if is_current else current_records(raw)), root, version, "stg_series")
    staged = spark.read.parquet(staged_path)
    builds = [
        lambda: write_version(dim_date(staged), root, version, "dim_date"),
        lambda: write_version(dim_category(staged), root, version, "dim_category"),
        lambda: write_version(observed_regions(staged) if regions_from_data else dim_region(spark), root, version,
                              "dim_region"),
        lambda: write_version(fact_sales(staged), root, version, "fact_sales", sort_by=FACT_SORT),
    ]
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        for done in [pool.submit(b) for b in builds]:
            done.result()
    written = {t: spark.read.parquet(f"{root}/{version}/{t}") for t in MART_TABLES}
    write_version(run_checks(written).coalesce(1), root, version, "checks")
    commit_version(spark, root, version)
    return version


def refresh_mart_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the mart from the landed series and return the published fact."""
    root = root or new_work_folder(spark, "mart")
    build_mart_version(spark, raw_series(spark, data_dir), root)
    return read_current(spark, root, "fact_sales")


def dim_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_date(staged_current(spark, data_dir))


def dim_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_category(staged_current(spark, data_dir))


def dimension_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = materialize(spark, staged_current(spark, data_dir).select("period", "category_code"), "staged_keys")
    return profiling.dimension_profile({
        "dim_date": (dim_date(staged), "period"),
        "dim_category": (dim_category(staged), "category_code"),
        "dim_region": (dim_region(spark), "region_code"),
    })


def quality_report_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The fourteen declared checks over the tables built from the landed series.

    The mart is built once into a new version (staging written first, the dimensions and
    the fact read from it), and the checks run on the written tables, so the landed series
    is scanned and reduced to current records once, not once per check.
    """
    root = root or new_work_folder(spark, "quality")
    build_mart_version(spark, raw_series(spark, data_dir), root)
    return read_current(spark, root, "checks")


def growth_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = materialize(spark, staged_current(spark, data_dir), "staged")
    return profiling.growth_coverage(fact_sales(staged), staged)


def fact_sales_reference_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as originally published: every staged row (loads not reduced to current
    records) and series that ignore the adjustment flag."""
    return fact_sales(stage_series(raw_series(spark, data_dir)), series_keys=REFERENCE_SERIES_KEYS)


def growth_by_calendar_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_sales(staged_current(spark, data_dir), lag_mode="calendar")


def recent_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.recent_periods(mart_fact(spark, data_dir))


def series_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.series_gap_report(mart_fact(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str, unadjusted_only: bool) -> DataFrame:
    fact = mart_fact(spark, data_dir).where(F.col("data_type_code") == "SM")
    return fact.where(F.col("seasonally_adj") == "no") if unadjusted_only else fact


def rolling_12m_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rolling_mean(_sales(spark, data_dir, False))


def negative_yoy_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.negative_yoy_alerts(_sales(spark, data_dir, False))


def season_over_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.season_over_season(_sales(spark, data_dir, True))


def demand_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.demand_volatility(_sales(spark, data_dir, True))


def suspect_sales_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales values far out of line with the months around them."""
    return suspect_values(_sales(spark, data_dir, False))


def peak_month_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.peak_month_by_year(_sales(spark, data_dir, True))


INCREMENTAL_CUTOFF = "2026-01-01 00:00:00"


def incremental_mart_refresh_job(spark: SparkSession, data_dir: str, root: str | None = None,
                                 cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Build the mart from loads before ``cutoff``, then apply the later loads
    incrementally; returns the fact, equal to a full rebuild over every load."""
    from demandmart.plans.incremental import apply_loads, read_fact

    root = root or new_work_folder(spark, "incremental_mart")
    raw = raw_series(spark, data_dir)
    apply_loads(spark, raw.where(F.col("_loaded_at") < F.lit(cutoff).cast("timestamp_ntz")), root)
    apply_loads(spark, raw, root)
    return read_fact(spark, root)
