"""The current series kept up to date from a stream of raw series loads.

Each micro-batch is merged into the current table; only the series that the batch touches
are written, and the rest of the table is carried over by reference.  The merge keeps, per record key, the row
of the greatest load time (then the greatest cell value), so it is idempotent and
order-free: a replayed batch, late rows and any split of the input into batches give the
same table.  Every batch publishes a new version named after its batch id; a replay of an
already committed batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandmart.plans.incremental import merge_rows, read_current_records
from demandmart.schemas import RAW_SERIES
from demandmart.sources.storage import committed_versions
from demandmart.streaming.sources import stream_table


def _version_for(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    version = _version_for(batch_id)
    if version in committed_versions(spark, root):
        return
    merge_rows(spark, batch, root, version, build_fact=False)


def start_series_current(spark: SparkSession, source: str, root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; returns the running ``StreamingQuery``."""
    stream = stream_table(spark, source, RAW_SERIES, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_series_current(spark: SparkSession, root: str) -> DataFrame:
    return read_current_records(spark, root)
