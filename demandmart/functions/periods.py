"""Period text ('YYYY-MM') to calendar parts.

Periods are not validated: the year is read from the first four characters and the
month from the last two, so '2020-7' gives month -7 and '2023-04-15' gives month 15.
Characters that do not form an integer give NULL.  Text order of well-formed periods is
time order; arithmetic uses the month index ``year * 12 + month``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(period) -> Column:
    """Integer of the first four characters, NULL when they are not an integer."""
    return F.left(_col(period), F.lit(4)).try_cast("int")


def period_month(period) -> Column:
    """Integer of the last two characters (a sign is allowed), NULL otherwise."""
    return F.right(_col(period), F.lit(2)).try_cast("int")


def period_quarter(month) -> Column:
    """Ceiling of month / 3 as an integer; month 13 gives 5 and month -7 gives -2."""
    return F.ceil(_col(month) / F.lit(3)).cast("int")


def season_of(month) -> Column:
    """Retail season: 12, 1, 2 Winter; 3-5 Spring; 6-8 Summer; every other value Fall."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def valid_month(month) -> Column:
    """True when the month is a calendar month 1..12."""
    m = _col(month)
    return m.isNotNull() & (m >= 1) & (m <= 12)


def month_index(period, calendar_only: bool = False) -> Column:
    """``year * 12 + month`` of a period; with ``calendar_only`` NULL unless month is 1..12."""
    y = period_year(period)
    m = period_month(period)
    idx = y * F.lit(12) + m
    if calendar_only:
        return F.when(valid_month(m), idx)
    return idx


def index_to_period(index) -> Column:
    """Month index back to canonical 'YYYY-MM' text (months 1..12)."""
    i = _col(index)
    year = F.floor((i - F.lit(1)) / F.lit(12)).cast("int")
    month = (i - year * F.lit(12)).cast("int")
    return F.format_string("%04d-%02d", year, month)
