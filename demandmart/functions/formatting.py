"""Display text for headline figures; rounding is half to even."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_millions_text(value) -> Column:
    """'$1,234M': a value in millions rounded to a whole number with thousands separators."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(F.lit("$"), F.format_number(v, 0), F.lit("M")))


def whole_percent_text(fraction) -> Column:
    """'-79%': a fraction times 100, rounded to a whole number."""
    v = _col(fraction)
    txt = F.regexp_replace(F.format_number(v * F.lit(100.0), 0), ",", "")
    return F.when(v.isNotNull(), F.concat(txt, F.lit("%")))


def signed_percent_text(fraction) -> Column:
    """'+63.3%': a fraction times 100 with one decimal and a leading sign."""
    v = _col(fraction)
    txt = F.regexp_replace(F.format_number(v * F.lit(100.0), 1), ",", "")
    signed = F.when(F.startswith(txt, F.lit("-")), txt).otherwise(F.concat(F.lit("+"), txt))
    return F.when(v.isNotNull(), F.concat(signed, F.lit("%")))
