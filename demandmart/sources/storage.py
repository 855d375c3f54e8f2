"""Sinks: versioned table publishing, append-only history and markdown export.

A versioned table (or a set of tables published together) lives under one root folder.
Each build writes a new version folder; readers only ever see versions that carry a
commit marker in ``_commits/``, and the current version is the greatest committed one.
A build that fails or is refused leaves no marker, so the previous version stays
readable.  Creating the marker is a single file creation on the shared file system.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.functions.text import url_slug, utf8_bytes

COMMITS = "_commits"
#: Rows that a bucket should hold.
BUCKET_ROWS = 500_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def new_version_name() -> str:
    """Sortable, unique version name: milliseconds since the epoch plus a random tag."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, p = _hadoop_path(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def commit_version(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one for readers of ``root``."""
    fs, p = _hadoop_path(spark, f"{root}/{COMMITS}/{version}")
    fs.create(p, True).close()


def write_version(df: DataFrame, root: str, version: str, table: str | None = None,
                  partition_by: list[str] | None = None, sort_by: list[str] | None = None) -> str:
    """Write ``df`` as (one table of) a new, not yet visible version; returns its path."""
    path = f"{root}/{version}" + (f"/{table}" if table else "")
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a table of ``rows`` rows: enough to keep every core busy and each bucket small."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // BUCKET_ROWS))


def write_buckets(df: DataFrame, path: str, buckets: int, keys: Sequence[str], mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet files bucketed by ``keys`` and read it back.  Rows that are repartitioned
    by the same keys into as many partitions meet the stored ones without shuffling those.

    Spark keeps buckets in its catalog only, so the files are a table there until they are read back;
    they stay when its entry goes.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    df.write.format("parquet").mode(mode).bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def read_current(spark: SparkSession, root: str, table: str | None = None, schema=None) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    path = f"{root}/{version}" + (f"/{table}" if table else "")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def overwrite_snapshot(df: DataFrame, root: str, name: str = "snapshot") -> tuple[str, int]:
    """Replace a snapshot table in one visible switch and return (version, rows written).

    Rows are counted from the written files (a footer-only read).  An empty result is
    refused: the new version is never committed and the previous snapshot stays current.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = write_version(df, root, version)
    rows = spark.read.parquet(path).count()
    if rows <= 0:
        raise ValueError(f"refusing to publish an empty {name}; the previous version stays current")
    commit_version(spark, root, version)
    return version, rows


def append_history(df: DataFrame, path: str, loaded_at=None) -> None:
    """Append rows to an append-only history without deduplication, stamping the load time.

    The history is partitioned by ``_load_date``, so that readers of few loads skip the others.
    """
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None else F.localtimestamp()
    stamped = df.withColumn("_loaded_at", stamp).withColumn("_load_date", F.to_date("_loaded_at"))
    stamped.write.mode("append").partitionBy("_load_date").parquet(path)


def _arrow_target(directory: str):
    from pyarrow import fs as pafs

    if directory.startswith("file:") and not directory.startswith("file://"):
        directory = directory[len("file:"):]
    if "://" in directory:
        filesystem, base = pafs.FileSystem.from_uri(directory)
    else:
        filesystem, base = pafs.LocalFileSystem(), directory
    return filesystem, base.rstrip("/")


def _write_files(directory: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _arrow_target(directory)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for name, text in zip(batch["file_name"], batch["content"]):
                data = text.encode("utf-8")
                with filesystem.open_output_stream(f"{base}/{name}") as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": batch["file_name"], "url": batch["url"],
                                "n_bytes": pd.Series(sizes, dtype="int64")})

    return write


def latest_per_slug(pages: DataFrame) -> DataFrame:
    """One winning history row per file slug: latest ``scraped_at``, then greatest url, then
    greatest content.  An aggregate (partial per task), so a hot slug never gathers its rows
    in one task."""
    winner = F.max(F.struct("scraped_at", "url", "content", "source_name"))
    return (
        pages.select(url_slug("url").alias("slug"), "scraped_at", "url", "content", "source_name")
        .groupBy("slug")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
        .select("slug", "w.url", "w.source_name", "w.scraped_at", "w.content", "versions")
    )


def export_markdown(pages: DataFrame, directory: str) -> DataFrame:
    """Write ``<slug>.md`` in UTF-8 for the winning row of each slug, replacing existing files,
    and return the manifest ``(file_name, url, n_bytes)``.

    Files are written by the tasks themselves to the shared folder; a retried task writes
    the same bytes again, so reruns leave the same files.  The manifest is lazy: every
    evaluation exports again, so store it once (as the jobs do) before reading it twice.
    """
    winners = latest_per_slug(pages).select(
        F.concat("slug", F.lit(".md")).alias("file_name"), "url", "content"
    )
    # a path without a scheme means the cluster's default file system, as for Spark's own writers
    fs, path = _hadoop_path(pages.sparkSession, directory)
    directory = fs.makeQualified(path).toString()
    manifest = winners.mapInPandas(_write_files(directory), "file_name string, url string, n_bytes long")
    return manifest


def manifest_expected(pages: DataFrame) -> DataFrame:
    """The manifest an export of ``pages`` produces, computed without writing."""
    return latest_per_slug(pages).select(
        F.concat("slug", F.lit(".md")).alias("file_name"), "url", utf8_bytes("content").alias("n_bytes")
    )
