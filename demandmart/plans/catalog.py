"""Job names for the command line: each maps to a job of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandmart.plans import load_jobs, mart_jobs, model_jobs, page_jobs, scheduled_jobs, seasonality_jobs, series_jobs, stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def _named(module, suffix: str = "_job") -> dict[str, Job]:
    return {name[: -len(suffix)]: getattr(module, name) for name in dir(module)
            if name.endswith(suffix) and callable(getattr(module, name))}


def jobs() -> dict[str, Job]:
    """Every job, by the name of what it returns."""
    out: dict[str, Job] = {}
    for module in (series_jobs, mart_jobs, seasonality_jobs, load_jobs, page_jobs, model_jobs, scheduled_jobs, stream_jobs):
        out.update(_named(module))
    return out
