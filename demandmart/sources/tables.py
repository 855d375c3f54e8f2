"""Scans of the landed tables by logical name, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from demandmart.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: one Parquet dataset per table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a landed table with its declared schema (filters and projections push down)."""
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(data_dir, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


def run_query(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """SQL over published views with bound parameters (lists bind as arrays:
    ``array_contains(:codes, category_code)``)."""
    return spark.sql(sql, args=args or {})


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> DataFrame:
    """Create the namespace and a Parquet catalog table if they are missing; an existing
    table and its rows are left as they are."""
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{where}")
    return spark.table(name)
