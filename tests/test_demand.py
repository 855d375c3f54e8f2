"""Shift points, calendar effects, early signals and forecast ranges."""

from __future__ import annotations

import calendar
import datetime as dt
import itertools
import re

import numpy as np
import pandas as pd
import pytest

from demandmart.operators import profiling

SALES = "region_code string, category_code string, idx int, v double"


def exhaustive(x, least, cost):
    """The best way to cut ``x``, by trying them all."""
    best = None
    for n in range(len(x) // least):
        for cuts in itertools.combinations(range(1, len(x)), n):
            parts = np.split(x, cuts)
            if min(map(len, parts)) >= least:
                total = sum(np.abs(part - np.median(part)).sum() for part in parts) + cost * n
                if best is None or total < best[0] - 1e-9:
                    best = total, list(cuts)
    return best[1]


@pytest.mark.parametrize("turn", [1, -1])
def test_gap_report_shows_the_smallest_text_of_a_month(spark, turn):
    periods = ["2022/04", "2022-04", "2022-06", "2022-09", "2022/09", "2022-13", "0"][::turn]
    fact = spark.createDataFrame([(p, "US", None, "SM", "no") for p in periods], "period string, region_code string, category_code string, data_type_code string, seasonally_adj string")
    row = profiling.series_gap_report(fact.coalesce(1)).drop("region_code", "category_code", "data_type_code", "seasonally_adj").first()
    assert tuple(row) == ("2022-04", "2022-09", 6, 3, 3)
