"""Decoding of stored API responses into raw series records.

A response body is a JSON array of string arrays: element 0 is the header and every later
element one record.  Fields are found by header name, so the order of fields may change
between responses; a short record leaves NULLs, surplus cells are ignored.  Bodies are parsed
by a strict JSON parser that keeps numbers as they were sent, which Spark's own lenient one
does not; each task parses its share.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

RECORD_FIELDS = ("cell_value", "error_data", "time_slot_id", "seasonally_adj", "category_code", "data_type_code")
RAW_COLUMNS = RECORD_FIELDS + ("geo_level", "_loaded_at")
#: Bodies turned into rows at a time.
PARSE_ROWS = 128


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _cell(value) -> str | None:
    if value is None or isinstance(value, str):
        # half of a surrogate pair, which JSON can escape but UTF-8 can't hold, becomes a question mark
        return value and value.encode("utf-8", "replace").decode("utf-8")
    return json.dumps(value)


def parse_rows(body: str | None) -> list[list[str | None]] | None:
    """The rows of a body as text, or None when it is not, as a whole, a JSON array of arrays."""
    try:
        rows = json.loads(body or "", parse_int=str, parse_float=str, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if isinstance(rows, list) and all(isinstance(row, list) for row in rows):
        return [[_cell(value) for value in row] for row in rows]
    return None


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """``payloads`` with ``rows`` (array of string arrays, NULL when undecodable) and ``has_body``
    instead of ``body``.

    The functions below take payloads or this; a job that uses several stores it once.
    """
    if "rows" in payloads.columns:
        return payloads
    kept = [field for field in payloads.schema if field.name != "body"]
    schema = StructType([*kept, StructField("has_body", BooleanType()), StructField("rows", ArrayType(ArrayType(StringType())))])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PARSE_ROWS):
                part = batch.slice(at, PARSE_ROWS)
                bodies = part.column("body")
                rows = pa.array(map(parse_rows, bodies.to_pylist()), pa.list_(pa.list_(pa.string())))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), bodies.is_valid(), rows], schema.names)

    return payloads.mapInArrow(parse, schema)


def count_records(payloads: DataFrame) -> int:
    """Records that the readable bodies hold, header rows left out."""
    records = F.greatest(F.coalesce(F.size("rows"), F.lit(0)) - 1, F.lit(0))
    return parse_payloads(payloads).agg(F.sum(records).alias("n")).first()["n"] or 0


def decode_status() -> Column:
    """Why a parsed payload yields no records: 'null_body', 'undecodable', 'header_only', or NULL."""
    return (
        F.when(~F.col("has_body"), F.lit("null_body"))
        .when(F.col("rows").isNull(), F.lit("undecodable"))
        .when(F.size("rows") <= 1, F.lit("header_only"))
    )


def _field(header: Column, record: Column, name: str) -> Column:
    # array_position is 1-based and 0 when absent; get() gives NULL out of range.
    return F.get(record, F.array_position(header, F.lit(name)).cast("int") - F.lit(1))


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One raw series row per record of every decodable body.

    ``time_slot_id`` is the record's ``time`` when non-empty (the API answers with slot '0'
    and the period in ``time``); ``geo_level`` and ``_loaded_at`` come from the payload.
    Records of repeated payloads are all kept.
    """
    parsed = parse_payloads(payloads).select(
        F.col("rows").alias("_rows"), F.col("geo").alias("geo_level"), F.col("fetched_at").alias("_loaded_at"),
    ).where(F.size("_rows") > 1)
    records = parsed.select(
        F.col("_rows")[0].alias("_header"),
        F.explode(F.slice("_rows", 2, F.size("_rows") - 1)).alias("_record"),
        "geo_level", "_loaded_at",
    )
    h, r = F.col("_header"), F.col("_record")
    time = _field(h, r, "time")
    cols = {name: _field(h, r, name) for name in RECORD_FIELDS}
    cols["time_slot_id"] = F.coalesce(F.nullif(time, F.lit("")), cols["time_slot_id"])
    return records.select(*[cols[n].alias(n) for n in RECORD_FIELDS], "geo_level", "_loaded_at")


def decode_errors(payloads: DataFrame) -> DataFrame:
    """Quarantine: payloads that yield no record, with the reason."""
    return (
        parse_payloads(payloads).select("payload_id", "request_month", "http_status", decode_status().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
