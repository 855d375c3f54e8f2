"""Scheduled runs against one lasting folder: land what the network answered, then bring the
series and its mart, or the page history and its files, up to date.

Both runs take answers as a table.  The jobs read recorded ones; for live ones pass the result of
``sources.fetch.read_series_api`` or ``sources.fetch.fetch_pages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators.pages import STATUS_EMPTY, STATUS_FAILED, STATUS_LOADED, classify_attempts
from demandmart.operators.staging import RAW_COLUMNS
from demandmart.plans.common import materialize, raw_series
from demandmart.plans.load_jobs import merge_records_with_report
from demandmart.plans.mart_jobs import build_mart_version
from demandmart.plans.page_jobs import publish_pages
from demandmart.schemas import API_PAYLOADS, RAW_SERIES
from demandmart.session import new_work_folder
from demandmart.sources.api import count_records, decode_errors, decode_payloads, parse_payloads
from demandmart.sources.fetch import fetched_markdown
from demandmart.sources.storage import current_version, new_version_name, read_current, write_version
from demandmart.sources.tables import scan_table

SERIES_REPORT = ("version string, requests long, requests_failed long, records_fetched long, "
                 "rows_inserted long, rows_updated long, rows_loaded long")


def _land_answers(spark: SparkSession, answers: DataFrame, root: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Write ``answers`` once and add those that the folder doesn't hold yet to its ``api_answers``;
    returns this run's answers and all of them, both read back, so that no request is sent twice."""
    if "payload_id" not in answers.columns:
        answers = answers.withColumn("payload_id", F.xxhash64("request_month", "geo", "fetched_at", "body"))
    answers.select(*API_PAYLOADS.names).write.parquet(f"{root}/runs/{run}")
    landed = spark.read.schema(API_PAYLOADS).parquet(f"{root}/runs/{run}")
    path = f"{root}/api_answers"
    spark.createDataFrame([], API_PAYLOADS).write.mode("append").parquet(path)      # makes the table in the first run
    known = spark.read.schema(API_PAYLOADS).parquet(path).select("payload_id")
    landed.dropDuplicates(["payload_id"]).join(known, "payload_id", "left_anti").select(*API_PAYLOADS.names).write.mode("append").parquet(path)
    return landed, spark.read.schema(API_PAYLOADS).parquet(path)


def run_series_load(spark: SparkSession, answers: DataFrame, first_series: DataFrame, root: str) -> str:
    """Merge the API's ``answers`` into the series under ``root`` and rebuild its mart; returns the
    new version.

    ``answers`` are stored ones or the result of ``read_series_api``.  Every answer is stored once,
    failed requests (status 400 or above) and undecodable bodies included.  The merged series, the
    mart tables and their check results form one version, which readers see once all are written.
    ``first_series`` stands in for the series in the first run.  A run whose answers hold no record
    fails and leaves the previous version current; a run that was stopped can start again.

    Where answers of several runs have the same time, all of them are merged again, so the order
    of the runs doesn't matter.
    """
    version = new_version_name()
    landed, known = _land_answers(spark, answers, root, version)
    accepted = F.coalesce(F.col("http_status") < 400, F.lit(True))
    parsed = materialize(spark, parse_payloads(landed.where(accepted)), "parsed_answers")
    write_version(decode_errors(parsed), f"{root}/quarantine", version)
    records = count_records(parsed)
    if not records:
        raise ValueError("no answer holds a record; the series and its mart stay as they are")
    earlier = (known.where(accepted).join(landed.select("payload_id").distinct(), "payload_id", "left_anti")
               .join(landed.select("fetched_at").distinct(), "fetched_at", "left_semi"))
    mart = f"{root}/mart"
    stored = read_current(spark, mart, "series", RAW_SERIES) if current_version(spark, mart) else first_series
    merged = write_version(merge_records_with_report(stored, decode_payloads(parsed).unionByName(decode_payloads(earlier))), mart, version, "series")
    outcome = F.col("outcome")
    rows = spark.read.parquet(merged).agg(F.count_if(outcome == "inserted").alias("inserted"), F.count_if(outcome == "updated").alias("updated"),
                                          F.count(F.lit(1)).alias("loaded")).first()
    build_mart_version(spark, spark.read.parquet(merged).select(*RAW_COLUMNS), mart, version=version, is_current=True)
    requests = landed.agg(F.count(F.lit(1)).alias("sent"), F.count_if(F.col("http_status") >= 400).alias("failed")).first()
    spark.createDataFrame([(version, requests["sent"], requests["failed"], records, rows["inserted"], rows["updated"], rows["loaded"])],
                          SERIES_REPORT).coalesce(1).write.mode("append").parquet(f"{root}/load_reports")
    return version


def scheduled_series_run_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The monthly series run over the recorded API answers; returns the fact after it."""
    root = root or new_work_folder(spark, "series_run")
    run_series_load(spark, scan_table(spark, data_dir, "api_payloads"), raw_series(spark, data_dir), root)
    return read_current(spark, f"{root}/mart", "fact_sales")


def recorded_outcomes(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """What became of each target, from the page fetcher's recorded answers.

    An object must hold markdown; a mapping may hold plain content instead, or nothing.  Every
    other answer, and none at all, is a failure with a message.
    """
    kind, markdown = F.col("result_type"), F.nullif("markdown", F.lit(""))
    text = F.coalesce(markdown, F.when(kind == "mapping", F.nullif("content", F.lit(""))))
    error = (F.when(F.col("answered_at").isNull(), F.lit("no answer"))
             .when(F.col("failure").isNotNull(), F.col("failure"))
             .when(~F.coalesce(kind.isin("object", "mapping"), F.lit(False)), F.concat(F.lit("unexpected answer: "), F.coalesce(kind, F.lit("none"))))
             .when((kind == "object") & markdown.isNull(), F.lit("object without markdown")))
    status = F.when(error.isNotNull(), STATUS_FAILED).when(text.isNull(), STATUS_EMPTY).otherwise(STATUS_LOADED)
    return targets.select("target_id", "url", "source_name").join(responses, "target_id", "left").select(
        "target_id", "url", "source_name", status.alias("status"), F.when(error.isNull(), text).alias("content"),
        F.col("answered_at").alias("scraped_at"), error.alias("error"))


def fetched_outcomes(fetched: DataFrame) -> DataFrame:
    """The same for pages that ``fetch_pages`` fetched just now."""
    return classify_attempts(fetched_markdown(fetched)).select("url", "source_name", "status", "content", "scraped_at", "error")


def run_page_load(spark: SparkSession, outcomes: DataFrame, root: str, loaded_at=None) -> DataFrame:
    """Store every outcome under ``root``, add loaded pages to its history, write their files and
    report how many of the targets were loaded; returns the stored outcomes.

    The outcomes are written first and read back, so each target is fetched once.
    """
    run = new_version_name()
    outcomes.write.parquet(f"{root}/outcomes/{run}")
    stored = spark.read.parquet(f"{root}/outcomes/{run}")
    publish_pages(spark, stored.where(F.col("status") == STATUS_LOADED), root, loaded_at)
    stored.agg(F.lit(run).alias("run"), F.count_if(F.col("status") == STATUS_LOADED).alias("loaded"), F.count(F.lit(1)).alias("targets")
               ).write.mode("append").parquet(f"{root}/load_reports")
    return stored


def scheduled_page_run_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The page run over all targets and the fetcher's recorded answers; one row per target."""
    outcomes = recorded_outcomes(scan_table(spark, data_dir, "scrape_targets"), scan_table(spark, data_dir, "page_responses"))
    return run_page_load(spark, outcomes, root or new_work_folder(spark, "page_run")).drop("error")
