"""Fetching scrape targets and reading the statistics API inside Spark tasks.

Network access is injected: ``fetch_pages`` takes a fetcher callable and the API source a
transport named by ``module:function``, so recorded responses can stand in for the
network.  Each task fetches its share of the targets; a failure is recorded on its row and
never stops the other fetches.
"""

import datetime as dt
import importlib
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FETCH_SCHEMA = ("url string, source_name string, markdown string, content string, html string, "
                "error string, scraped_at timestamp_ntz")


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def resolve_fetch_result(result: Any) -> dict:
    """Normalise a fetcher's answer to ``markdown`` / ``content`` / ``html`` text.

    A dict is read by key; a plain string is markdown; an object is read through its
    ``markdown`` attribute, which must hold text.  Any other answer is an error.
    """
    if isinstance(result, dict):
        return {k: result.get(k) for k in ("markdown", "content", "html")}
    if isinstance(result, str):
        return {"markdown": result, "content": None, "html": None}
    if getattr(result, "markdown", None):
        return {"markdown": getattr(result, "markdown"), "content": getattr(result, "content", None), "html": None}
    raise TypeError(f"unexpected fetch result of type {type(result).__name__}")


def fetch_pages(targets: DataFrame, fetcher: Callable[[dict], Any], partitions: int | None = None,
                clock: Callable[[dict], dt.datetime] | None = None) -> DataFrame:
    """Fetch every target row (``url``, ``source_name`` and any extra columns, passed to the
    fetcher as a dict) and stamp the UTC fetch time.  ``partitions`` bounds how many fetches
    run at once; by default every core fetches.  Store the result before using it twice: a re-evaluation fetches again.
    """
    stamp = clock or (lambda row: _utc_now())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                rec = {"url": row.get("url"), "source_name": row.get("source_name"), "markdown": None,
                       "content": None, "html": None, "error": None}
                # A failed fetch is recorded on its row; it never fails the job.
                try:
                    rec.update(resolve_fetch_result(fetcher(row)))
                except Exception as exc:
                    rec["error"] = f"{type(exc).__name__}: {exc}"
                rec["scraped_at"] = stamp(row)
                out.append(rec)
            yield pd.DataFrame(out, columns=["url", "source_name", "markdown", "content", "html", "error", "scraped_at"])

    source = targets.repartition(partitions or targets.sparkSession.sparkContext.defaultParallelism)
    return source.mapInPandas(run, FETCH_SCHEMA)


def fetched_markdown(fetched: DataFrame) -> DataFrame:
    """Fill missing markdown from fetched HTML, converted inside the cluster."""
    from demandmart.operators.pages import html_to_markdown

    md = F.coalesce(F.nullif(F.col("markdown"), F.lit("")), F.when(F.col("html").isNotNull(), html_to_markdown(F.col("html"))),
                    F.col("markdown"))
    return fetched.withColumn("markdown", md).drop("html")


# --- statistics API -----------------------------------------------------------------------

API_FIELDS = ("cell_value", "error_data", "time_slot_id", "seasonally_adj", "category_code", "data_type_code")


def http_transport(endpoint: str, params: dict, timeout: float = 60.0) -> tuple[int, str]:
    """GET ``endpoint`` with query ``params``; a refused request is an answer too, with its status."""
    url = f"{endpoint}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")


def _load_callable(spec: str) -> Callable:
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def _months(start: str, end: str) -> list[str]:
    y, m = map(int, start.split("-"))
    ey, em = map(int, end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


class _MonthGeo(InputPartition):
    def __init__(self, month: str, geo: str):
        super().__init__((month, geo))
        self.month, self.geo = month, geo


class SeriesApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.endpoint = options.get("endpoint", "")
        self.fields = options.get("fields", ",".join(API_FIELDS))
        self.geos = [g for g in options.get("geos", "us:*").split(";") if g]
        self.months = _months(options["start"], options["end"])
        self.transport = options.get("transport", "demandmart.sources.fetch:http_transport")

    def partitions(self):
        return [_MonthGeo(m, g) for m in self.months for g in self.geos]

    def read(self, partition: _MonthGeo):
        transport = _load_callable(self.transport)
        params = {"get": self.fields, "for": partition.geo, "time": partition.month}
        status, body = transport(self.endpoint, params)
        yield (partition.month, partition.geo, body, int(status), _utc_now())


class SeriesApiDataSource(DataSource):
    """``spark.read.format("series_api")``: one stored response per requested month and
    geography, read in parallel, one input partition each (the API answers one month per
    request).  Options: ``start``, ``end`` ('YYYY-MM'), ``geos`` (';'-separated),
    ``endpoint``, ``fields`` and ``transport`` ('module:function')."""

    @classmethod
    def name(cls) -> str:
        return "series_api"

    def schema(self) -> str:
        return "request_month string, geo string, body string, http_status int, fetched_at timestamp_ntz"

    def reader(self, schema) -> DataSourceReader:
        return SeriesApiReader(self.options)


def read_series_api(spark, start: str, end: str, geos: list[str], endpoint: str = "",
                    transport: str | None = None) -> DataFrame:
    """Register the API source and read responses for every month and geography."""
    spark.dataSource.register(SeriesApiDataSource)
    reader = spark.read.format("series_api").option("start", start).option("end", end).option(
        "geos", ";".join(geos)).option("endpoint", endpoint)
    if transport:
        reader = reader.option("transport", transport)
    return reader.load()
