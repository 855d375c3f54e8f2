"""Series loads from stored API responses: snapshot replacement, upsert and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators.staging import RAW_COLUMNS, RECORD_KEY, current_records
from demandmart.schemas import RAW_SERIES
from demandmart.plans.common import materialize, raw_series
from demandmart.session import new_work_folder
from demandmart.sources.api import count_records, decode_errors, decode_payloads, parse_payloads
from demandmart.sources.retention import VersionedTable
from demandmart.sources.storage import (
    bucket_count,
    commit_version,
    new_version_name,
    overwrite_snapshot,
    read_current,
    write_version,
)
from demandmart.sources.tables import scan_table


def payload_decode_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored responses that yield no series record, with the reason."""
    return decode_errors(scan_table(spark, data_dir, "api_payloads"))


def load_series_snapshot_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Decode every stored response, quarantine undecodable ones, refuse an empty result and
    replace the raw series snapshot in one visible switch; returns the new snapshot.

    The quarantine and a one-row load report (records fetched, counted in the bodies; rows loaded, counted in the new files) are stored
    beside the snapshot under ``root``.
    """
    root = root or new_work_folder(spark, "series_load")
    payloads = materialize(spark, parse_payloads(scan_table(spark, data_dir, "api_payloads")), "parsed_payloads")
    version = new_version_name()
    write_version(decode_errors(payloads), f"{root}/quarantine", version)
    commit_version(spark, f"{root}/quarantine", version)
    snapshot_version, rows = overwrite_snapshot(decode_payloads(payloads), f"{root}/raw_series", "raw series snapshot")
    report = spark.createDataFrame([(snapshot_version, count_records(payloads), rows)], "version string, records_fetched long, rows_loaded long")
    report.coalesce(1).write.mode("append").parquet(f"{root}/load_reports")
    return read_current(spark, f"{root}/raw_series", schema=RAW_SERIES)


def merge_records_with_report(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert result per key with its outcome: 'inserted', 'updated' or 'unchanged'.

    ``target`` may hold several loads of a record; its current row is the one that counts.  Records
    seldom repeat, so rows are dealt by record first and sorted once, not before the shuffle too.
    """
    both = target.select(*RAW_COLUMNS, F.lit(0).alias("_src")).unionByName(
        source.select(*RAW_COLUMNS, F.lit(1).alias("_src"))).repartition(*RECORD_KEY)
    rest = [c for c in RAW_COLUMNS if c not in (*RECORD_KEY, "_loaded_at", "cell_value")]
    others = ["_loaded_at", "cell_value", *rest]
    rank = ["_loaded_at", "_src", "cell_value", *rest]
    agg = both.groupBy(*RECORD_KEY).agg(
        F.max(F.struct(*rank)).alias("_w"),
        F.max(F.when(F.col("_src") == 0, F.struct(*others))).alias("_t"),
    )
    won_by_source = F.col("_w._src") == 1
    outcome = (F.when(won_by_source & F.col("_t").isNull(), F.lit("inserted"))
               .when(won_by_source & ~F.struct(*[F.col(f"_w.{c}") for c in others]).eqNullSafe(F.col("_t")),
                     F.lit("updated"))
               .otherwise(F.lit("unchanged")))
    return agg.select(*[(F.col(f"_w.{c}") if c in others else F.col(c)).alias(c) for c in RAW_COLUMNS],
                      outcome.alias("outcome"))


def merge_payloads_into_series_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the decoded responses into the current raw series, publish the merged table
    as a new version with counts of rows inserted, updated and unchanged, and return it."""
    root = root or new_work_folder(spark, "series_merge")
    target = raw_series(spark, data_dir)
    source = decode_payloads(scan_table(spark, data_dir, "api_payloads"))
    merged = merge_records_with_report(target, source)
    version = new_version_name()
    # Each stored row keeps the outcome of the merge that produced it; readers of the
    # table read it with the raw series schema and never see that column.
    path = write_version(merged.select(*RAW_COLUMNS, "outcome"), f"{root}/raw_series", version)
    outcome = F.col("outcome")
    counts = spark.read.parquet(path).agg(
        F.count_if(outcome == "inserted").alias("inserted"), F.count_if(outcome == "updated").alias("updated"),
        F.count_if(outcome == "unchanged").alias("unchanged")).first()
    commit_version(spark, f"{root}/raw_series", version)
    spark.createDataFrame([(version, counts["inserted"], counts["updated"], counts["unchanged"])],
                          "version string, inserted long, updated long, unchanged long") \
        .coalesce(1).write.mode("append").parquet(f"{root}/merge_reports")
    return read_current(spark, f"{root}/raw_series", schema=RAW_SERIES)


def expire_old_versions_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the series year by year, each load a new version of the current records, then free the
    storage of all versions but the newest two; one row per version that was ever stored.

    A load merges the rows of its year into the version before, so no load reads all rows again.
    Versions are bucketed by record, so only the rows of the year are shuffled.
    How many files and bytes went is stored under ``root``.
    """
    root = root or new_work_folder(spark, "yearly_loads")
    raw, table, rows, current = raw_series(spark, data_dir), VersionedTable(spark, f"{root}/raw_series"), [], None
    years = raw.groupBy(F.year("_loaded_at").alias("year")).agg(F.max("_loaded_at").alias("through"), F.count(F.lit(1)).alias("n")).orderBy("year").collect()
    buckets = bucket_count(spark, sum(year["n"] for year in years))
    for number, year in enumerate(years, 1):
        loaded = raw.where(F.year("_loaded_at") == year["year"]).repartition(buckets, *RECORD_KEY)
        current = table.add_buckets(current_records(loaded if current is None else current.unionByName(loaded)), buckets, RECORD_KEY)
        rows.append((number, year["through"], current.count()))
    removed = table.expire()
    spark.createDataFrame([removed], "files long, bytes long").coalesce(1).write.mode("append").parquet(f"{root}/removals")
    readable = table.readable()
    kept = [name in readable for name in table.written]
    return spark.createDataFrame([(*row, is_kept) for row, is_kept in zip(rows, kept)], "version int, loaded_through timestamp_ntz, row_count long, is_kept boolean")
