"""Column -> Column helpers built only from Spark's built-in expressions."""

from demandmart.functions.formatting import money_millions_text, signed_percent_text, whole_percent_text
from demandmart.functions.growth import growth_rate
from demandmart.functions.labels import (
    CATEGORY_LABELS,
    MONTH_ACTIONS,
    MONTH_NAMES,
    category_label,
    month_action,
    month_name,
)
from demandmart.functions.periods import (
    month_index,
    period_month,
    period_quarter,
    period_year,
    season_of,
    valid_month,
)
from demandmart.functions.text import code_points, parse_measure, resolve_text, url_slug, utf8_bytes

__all__ = [
    "CATEGORY_LABELS",
    "MONTH_ACTIONS",
    "MONTH_NAMES",
    "category_label",
    "code_points",
    "growth_rate",
    "money_millions_text",
    "month_action",
    "month_index",
    "month_name",
    "parse_measure",
    "period_month",
    "period_quarter",
    "period_year",
    "resolve_text",
    "season_of",
    "signed_percent_text",
    "url_slug",
    "utf8_bytes",
    "valid_month",
    "whole_percent_text",
]
