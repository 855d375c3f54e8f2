"""Fixed lookups of the retail domain: category names, month names, planning actions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retail category codes of the monthly retail trade statistics and their published names.
CATEGORY_LABELS: dict[str, str] = {
    "441": "Motor Vehicle and Parts Dealers",
    "442": "Furniture and Home Furnishings Stores",
    "443": "Electronics and Appliance Stores",
    "444": "Building Material and Garden Equipment",
    "445": "Food and Beverage Stores",
    "446": "Health and Personal Care Stores",
    "447": "Gasoline Stations",
    "448": "Clothing and Clothing Accessories Stores",
    "4481": "Clothing Stores",
    "4482": "Shoe Stores",
    "4483": "Jewelry, Luggage, and Leather Goods Stores",
    "451": "Sporting Goods, Hobby, Book, and Music Stores",
    "452": "General Merchandise Stores",
    "4521": "Department Stores",
    "4529": "Other General Merchandise Stores",
    "453": "Miscellaneous Store Retailers",
    "454": "Nonstore Retailers",
    "44X72": "Retail Trade and Food Services",
    "44": "Retail Trade",
    "722": "Food Services and Drinking Places",
}

# Abbreviated month names, January first.
MONTH_NAMES: list[str] = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Planning action per calendar month; months not listed are 'Normal'.
MONTH_ACTIONS: dict[int, str] = {
    1: "Markdown Window",
    2: "Markdown Window",
    8: "Build Inventory",
    9: "Build Inventory",
    10: "Build Inventory",
    11: "Peak Season",
    12: "Peak Season",
}
DEFAULT_ACTION = "Normal"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def category_label(code, labels: dict[str, str] | None = None) -> Column:
    """Readable name of a category code; an unknown code names itself, NULL stays NULL."""
    c = _col(code)
    return F.coalesce(F.try_element_at(_literal_map(labels or CATEGORY_LABELS), c), c)


def month_name(month) -> Column:
    """'Jan'..'Dec' for 1..12, NULL for anything else."""
    names = {i + 1: n for i, n in enumerate(MONTH_NAMES)}
    return F.try_element_at(_literal_map(names), _col(month))


def month_action(month, actions: dict[int, str] | None = None, default: str = DEFAULT_ACTION) -> Column:
    """Planning action for a month; sales never change it."""
    return F.coalesce(F.try_element_at(_literal_map(actions or MONTH_ACTIONS), _col(month)), F.lit(default))
