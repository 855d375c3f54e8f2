"""Text helpers: measure parsing, URL slugs, resolved page text and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent, padded by ASCII white space.
_WS = "[ \\t\\n\\r\\f\\x0B]*"
DECIMAL_PATTERN = "^" + _WS + "([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)" + _WS + "\\z"

ZERO_TOKENS = ("Z",)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(cell, zero_tokens=ZERO_TOKENS) -> Column:
    """Cell text to a double: zero markers give 0, decimal text its value, anything else
    (junk, 'NaN', numbers beyond the range of a double, hex, non-ASCII digits) NULL."""
    c = _col(cell)
    number = F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("double")
    # text that doesn't match extracts as '', which casts to NULL
    return F.when(c.isin(*zero_tokens), F.lit(0.0)).when(F.abs(number) < F.lit(float("inf")), number).cast("double")


def url_slug(url, max_len: int = 100) -> Column:
    """File slug of a URL: drop every lower-case 'http://' and 'https://', turn each run of
    characters other than ASCII letters and digits into '_', trim '_' at both ends, then
    keep the first ``max_len`` characters."""
    u = _col(url)
    no_scheme = F.regexp_replace(u, "https?://", "")
    underscored = F.regexp_replace(no_scheme, "[^a-zA-Z0-9]+", "_")
    trimmed = F.regexp_replace(underscored, "^_+|_+$", "")
    return F.substring(trimmed, 1, max_len)


def resolve_text(markdown, content) -> Column:
    """First non-empty of markdown and content, else the empty string."""
    return F.coalesce(F.nullif(_col(markdown), F.lit("")), F.nullif(_col(content), F.lit("")), F.lit(""))


def code_points(text) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text)).cast("bigint")


def utf8_bytes(text) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(text)).cast("bigint")
