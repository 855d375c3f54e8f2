"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        elif isinstance(v, dt.date):
            out.append((3, str(v)[:10] if not isinstance(v, dt.datetime) or v.time() == dt.time() else str(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    return a == b


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Assert that a Spark DataFrame and a DuckDB relation hold the same multiset of rows."""
    cols = columns or spark_df.columns
    left = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    right_df = duck_rel.df()
    assert list(right_df.columns) == list(cols), f"columns differ: {list(right_df.columns)} vs {cols}"
    right = [tuple(_norm(v) for v in r) for r in right_df.itertuples(index=False, name=None)]
    right = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in right]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"row {i} differs:\n spark     {a}\n reference {b}")
