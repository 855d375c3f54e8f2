"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for written tables, checkpoints and exports.

    The folder is the one the cluster names in ``spark.checkpoint.dir`` (or the one set on
    the context with ``setCheckpointDir``).  Jobs write intermediate and published tables
    under it so that lost executors never lose data that lives on one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for the cluster"
        )
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """Session for a single machine: adaptive execution on, UTC clock, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("demandmart")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()
