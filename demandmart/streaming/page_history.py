"""Loaded pages appended to the page history as fetch results stream in.

The Parquet file sink commits each micro-batch in its metadata log together with the
checkpointed source offsets, so every loaded attempt lands exactly once even when the
job stops mid-batch and restarts; readers of the folder see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.operators.pages import STATUS_LOADED, classify_attempts
from demandmart.schemas import SCRAPE_RESULTS
from demandmart.streaming.sources import stream_table

HISTORY_COLUMNS = ("fetch_id", "url", "source_name", "content", "scraped_at")


def start_page_history(spark: SparkSession, source: str, history: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = stream_table(spark, source, SCRAPE_RESULTS, max_files_per_trigger)
    loaded = classify_attempts(stream).where(F.col("status") == STATUS_LOADED).select(*HISTORY_COLUMNS)
    writer = loaded.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(history)


HISTORY_SCHEMA = "fetch_id bigint, url string, source_name string, content string, scraped_at timestamp_ntz"


def read_page_history(spark: SparkSession, history: str) -> DataFrame:
    """The appended history; the file sink's log lists committed files only."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history).select(*HISTORY_COLUMNS)
