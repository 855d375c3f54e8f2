"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandmart.sources.storage import _hadoop_path


def stream_table(spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.  ``location`` is a folder of files or a single
    file (then its folder is watched for files of that name)."""
    fs, p = _hadoop_path(spark, location)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(location)
