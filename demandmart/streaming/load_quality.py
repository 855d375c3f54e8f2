"""Quality of series rows per load day, maintained from a stream.

A streaming aggregation per load date keeps its counts in the state store and emits the
updated counts of every date a micro-batch touched, late rows included; each batch then
replaces those dates' rows in the published table.  State holds one row per load date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.functions.text import parse_measure
from demandmart.operators.staging import is_suppressed, is_unusable_period
from demandmart.schemas import RAW_SERIES
from demandmart.sources.storage import commit_version, committed_versions, read_current
from demandmart.streaming.sources import stream_table

QUALITY_COLUMNS = ("load_date", "rows", "suppressed", "bad_period", "unreadable")


def load_quality_counts(raw: DataFrame) -> DataFrame:
    """Per load date: rows, suppressed cells, unusable periods among the rest, and rows
    staging keeps with an unreadable measure."""
    sup = is_suppressed(F.col("cell_value"))
    bad = ~sup & is_unusable_period(F.col("time_slot_id"))
    unreadable = ~sup & ~is_unusable_period(F.col("time_slot_id")) & parse_measure(F.col("cell_value")).isNull()
    return raw.groupBy(F.to_date("_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(sup).alias("suppressed"),
        F.count_if(bad).alias("bad_period"), F.count_if(unreadable).alias("unreadable"),
    )


def _replace_dates(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    version = f"b{batch_id:012d}"
    versions = committed_versions(spark, root)
    if version in versions:
        return
    # the batch is used twice below; kept, the state behind it is updated once
    updated = batch.select(*QUALITY_COLUMNS).persist()
    merged = updated
    if versions:
        kept = read_current(spark, root).join(updated.select("load_date"), "load_date", "left_anti")
        merged = kept.select(*QUALITY_COLUMNS).unionByName(updated)
    merged.write.mode("overwrite").parquet(f"{root}/{version}")
    commit_version(spark, root, version)
    updated.unpersist()


def start_load_quality(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_table(spark, source, RAW_SERIES, max_files_per_trigger)
    counts = load_quality_counts(stream)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _replace_dates(spark, df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


QUALITY_SCHEMA = "load_date date, rows bigint, suppressed bigint, bad_period bigint, unreadable bigint"


def read_load_quality(spark: SparkSession, root: str) -> DataFrame:
    """The published counts (empty before the first micro-batch)."""
    if not committed_versions(spark, root):
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return read_current(spark, root, schema=spark.createDataFrame([], QUALITY_SCHEMA).schema).select(*QUALITY_COLUMNS)
