"""Declared schemas of the landed tables and the mart; tables are never read by inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, I, L, D = StringType(), TimestampNTZType(), IntegerType(), LongType(), DoubleType()

RAW_SERIES = _schema(
    ("cell_value", S), ("error_data", S), ("time_slot_id", S), ("seasonally_adj", S),
    ("category_code", S), ("data_type_code", S), ("geo_level", S), ("_loaded_at", TS),
)
API_PAYLOADS = _schema(
    ("payload_id", L), ("request_month", S), ("geo", S), ("body", S), ("http_status", I), ("fetched_at", TS),
)
SCRAPE_TARGETS = _schema(("target_id", L), ("url", S), ("source_name", S), ("added_at", TS))
SCRAPE_RESULTS = _schema(
    ("fetch_id", L), ("run_id", L), ("target_id", L), ("url", S), ("source_name", S),
    ("markdown", S), ("content", S), ("error", S), ("scraped_at", TS),
)
RAW_PAGES = _schema(("url", S), ("source_name", S), ("content", S), ("scraped_at", TS), ("_loaded_at", TS))
FILTER_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("category_codes", ArrayType(S)), ("year_min", I), ("year_max", I),
)
PAGE_LABELS = _schema(("fetch_id", L), ("is_not_found", I), ("labeled_at", TS))
PAGES = _schema(("page_id", L), ("url", S), ("html", S))

PAGE_RESPONSES = _schema(
    ("target_id", L), ("result_type", S), ("markdown", S), ("content", S), ("failure", S), ("answered_at", TS),
)
KB_QUESTIONS = _schema(("question_id", L), ("question", S), ("asked_at", TS))
SURVEY_SERIES = StructType([*RAW_SERIES.fields, StructField("parent_geo", S)])

STAGED_SERIES = _schema(
    ("period", S), ("geo_level", S), ("category_code", S), ("data_type_code", S), ("seasonally_adj", S),
    ("error_data", S), ("sales_millions", D), ("_loaded_at", TS),
)
DIM_DATE = _schema(("period", S), ("year", I), ("month", I), ("quarter", I), ("season", S))
DIM_CATEGORY = _schema(("category_code", S), ("category_name", S))
DIM_REGION = _schema(("region_code", S), ("region_name", S), ("region_type", S))
FACT_SALES = _schema(
    ("period", S), ("region_code", S), ("category_code", S), ("data_type_code", S), ("seasonally_adj", S),
    ("sales_millions", D), ("month_over_month_pct", D), ("year_over_year_pct", D),
)
CHECK_RESULTS = StructType(
    [
        StructField("table_name", S), StructField("column_name", S), StructField("check_name", S),
        StructField("failures", L), StructField("passed", BooleanType()),
    ]
)

TABLES: dict[str, StructType] = {
    "raw_series": RAW_SERIES,
    "api_payloads": API_PAYLOADS,
    "scrape_targets": SCRAPE_TARGETS,
    "scrape_results": SCRAPE_RESULTS,
    "raw_pages": RAW_PAGES,
    "filter_requests": FILTER_REQUESTS,
    "page_labels": PAGE_LABELS,
    "pages": PAGES,
    "page_responses": PAGE_RESPONSES,
    "kb_questions": KB_QUESTIONS,
    "survey_series": SURVEY_SERIES,
}
