"""Growth rates as fractions (0.05 is 5%)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def growth_rate(current, base) -> Column:
    """``(current - base) / base``; NULL when the base is missing, zero or negative, or
    the current value is missing."""
    cur = F.col(current) if isinstance(current, str) else current
    b = F.col(base) if isinstance(base, str) else base
    return F.when((b > 0) & cur.isNotNull(), (cur - b) / b)
