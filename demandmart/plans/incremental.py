"""Incremental refresh of the mart: apply new loads by rebuilding only the series they touch.

Each committed version stores the rows of the series that its load touched, and an index with
one row per series of the whole table: the version that holds the series, its number of rows
and its last load.  Readers take every series from the version that the index names.
Applying new loads:

1. reads only raw rows loaded after the last applied load time (the filter reaches the
   Parquet scan);
2. merges them with the previous current records of the same series, restages those and
   recomputes their growth;
3. writes these series and the new index, then commits the version.

A load is shuffled by series once: its current records are stored in buckets of whole series,
from which growth and index are computed where the rows lie.

Older versions keep rows of series that were written again since.  Once such rows outnumber
the live ones, or the live series are spread over ``MAX_VERSIONS`` versions, the next load
writes every series anew; readers see no difference.

Growth depends only on rows of the same series, so the result equals a full rebuild,
including rows whose base row was revised by the new load.  A run stopped before the
commit leaves the previous version current; running again gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandmart.operators.mart import FACT_COLUMNS, SERIES_KEYS, fact_sales
from demandmart.operators.staging import RAW_COLUMNS, current_records, stage_series
from demandmart.schemas import FACT_SALES, RAW_SERIES
from demandmart.sources.storage import bucket_count, commit_version, current_version, new_version_name, write_buckets

SERIES_OF_RAW = ("geo_level", "category_code", "data_type_code", "seasonally_adj")
SERIES_OF_FACT = ("region_code", "category_code", "data_type_code", "seasonally_adj")
MAX_VERSIONS = 50


def _in_series(rows: DataFrame, series: DataFrame, columns: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Rows whose ``columns`` equal a row of ``series`` by position, NULL equal to NULL."""
    keys = series.toDF(*[f"_key{i}" for i in range(len(columns))])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(columns)])
    return rows.join(keys, same, how)


def _index(spark: SparkSession, root: str) -> tuple[DataFrame | None, list[Row]]:
    """The series index of the latest version, and its totals per version that holds series."""
    version = current_version(spark, root)
    if version is None:
        return None, []
    index = spark.read.parquet(f"{root}/{version}/series")
    return index, index.groupBy("_version").agg(F.sum("n_rows").alias("n_rows"), F.max("last_loaded_at").alias("last_loaded_at")).collect()


def _stored(spark: SparkSession, root: str, table: str, schema: T.StructType, held: list[Row]) -> DataFrame:
    """Every row in the versions that hold series, superseded ones included."""
    with_version = T.StructType([*schema.fields, T.StructField("_version", T.StringType())])
    return spark.read.schema(with_version).parquet(*[f"{root}/{h['_version']}/{table}" for h in held])


def _live(spark: SparkSession, root: str, table: str, schema: T.StructType, series: Sequence[str],
          index: DataFrame | None, held: list[Row]) -> DataFrame:
    """The rows of every series from the version that the index names."""
    if index is None:
        return spark.createDataFrame([], schema)
    rows = _stored(spark, root, table, schema, held)
    if len(held) > 1:
        rows = _in_series(rows, index.select(*SERIES_OF_RAW, "_version"), (*series, "_version"))
    return rows.drop("_version")


def merge_rows(spark: SparkSession, new_rows: DataFrame, root: str, version: str, build_fact: bool = True) -> str | None:
    """Merge raw rows into the current records (and fact) under ``root`` as ``version``; only
    series with a new row are written.  Returns the version, or None when there were no rows.
    The merge keeps the latest load per record key, so it is idempotent and independent of
    the order rows arrive in."""
    rows = new_rows.select(*RAW_COLUMNS)
    n_new = rows.count()
    if not n_new:
        return None
    index, held = _index(spark, root)
    buckets = bucket_count(spark, n_new + sum(h["n_rows"] for h in held))
    touched_only = False
    if index is not None:
        old = _live(spark, root, "current", RAW_SERIES, SERIES_OF_RAW, index, held)
        stored = _stored(spark, root, "current", RAW_SERIES, held).count()
        touched_only = len(held) < MAX_VERSIONS and stored <= 2 * sum(h["n_rows"] for h in held)
        if touched_only:
            old = _in_series(old, rows.select(*SERIES_OF_RAW).distinct(), SERIES_OF_RAW)
        rows = old.select(*RAW_COLUMNS).unionByName(rows)
    base, mark = f"{root}/{version}", F.lit(version).alias("_version")
    merged = current_records(rows.repartition(buckets, *SERIES_OF_RAW)).select("*", mark)
    current = write_buckets(merged, f"{base}/current", buckets, SERIES_OF_RAW, "overwrite")
    if build_fact:
        fact_sales(stage_series(current), series_keys=SERIES_KEYS).select("*", mark).write.mode("overwrite").parquet(f"{base}/fact")
    series = current.groupBy(*SERIES_OF_RAW).agg(F.count(F.lit(1)).alias("n_rows"), F.max("_loaded_at").alias("last_loaded_at")).select("*", mark)
    if touched_only:
        series = _in_series(index, current.select(*SERIES_OF_RAW).distinct(), SERIES_OF_RAW, "left_anti").unionByName(series)
    series.write.mode("overwrite").parquet(f"{base}/series")
    commit_version(spark, root, version)
    return version


def apply_loads(spark: SparkSession, raw: DataFrame, root: str) -> str | None:
    """Apply every raw row loaded after the last applied load; returns the new version, or
    None when there was nothing new."""
    last_loaded = last_applied(spark, root)
    new_rows = raw if last_loaded is None else raw.where(F.col("_loaded_at") > F.lit(last_loaded))
    return merge_rows(spark, new_rows, root, new_version_name())


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact of the latest committed version (empty before the first one)."""
    return _live(spark, root, "fact", FACT_SALES, SERIES_OF_FACT, *_index(spark, root)).select(*FACT_COLUMNS)


def read_current_records(spark: SparkSession, root: str) -> DataFrame:
    """The current records of the latest committed version (empty before the first one)."""
    return _live(spark, root, "current", RAW_SERIES, SERIES_OF_RAW, *_index(spark, root)).select(*RAW_COLUMNS)


def last_applied(spark: SparkSession, root: str):
    """The latest load time among the applied rows, or None before the first version."""
    return max((h["last_loaded_at"] for h in _index(spark, root)[1] if h["last_loaded_at"] is not None), default=None)
