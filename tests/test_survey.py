"""Subtotals and similar seasons of the survey."""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np
import pytest

from demandmart.operators import survey


def index_to_text(idx):
    return f"{(idx - 1) // 12:04d}-{(idx - 1) % 12 + 1:02d}"


def plain_distance(a, b):
    """Warped distance by trying every path."""
    x, y = ([(i, v) for i, v in enumerate(s) if not np.isnan(v)] for s in (a, b))

    @lru_cache(None)
    def walk(i, j):
        if i < 0 or j < 0 or abs(x[i][0] - y[j][0]) > survey.APART:
            return np.inf
        own = (x[i][1] - y[j][1])**2
        return own if i == j == 0 else own + min(walk(i - 1, j), walk(i, j - 1), walk(i - 1, j - 1))

    return walk(len(x) - 1, len(y) - 1)


def test_nearest_season_equals_full_search():
    pick = np.random.default_rng(3)
    for _ in range(6):
        seasons = np.round(pick.uniform(.5, 1.5, (90, 12)), 1)
        seasons[pick.random((90, 12)) < .05] = np.nan
        full = np.array([plain_distance(seasons[0], other) for other in seasons[1:]])
        assert survey.warped_distance(seasons[0], seasons[1:]) == pytest.approx(full)
        assert (survey.least_distance(seasons[0], seasons[1:]) <= full + 1e-9).all()
        distance, row = survey.nearest_season(seasons[0], seasons[1:], np.arange(89))
        assert distance == pytest.approx(full.min()) and full[row] == pytest.approx(full.min())


def test_similar_seasons(spark, monkeypatch):
    monkeypatch.setattr(survey, "PAST_BLOCK", 2)
    shapes = {"now": [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 3, 5], "like": [1, 1, 1, 1, 1, 1, 1, 1, 1, 3, 5, 5], "flat": [2] * 12}
    rows = []
    for region, parent, year, shape, scale in (("N-1", "N", 2025, "now", 7), ("N-1", "N", 2024, "flat", 1), ("N-2", "N", 2023, "like", 90), ("N", None, 2024, "flat", 1), ("M-1", "M", 2024, "now", 1)):
        rows += [(f"{year}-{m + 1:02d}", region, parent, None, "SM", "no", float(v * scale)) for m, v in enumerate(shapes[shape])]
    staged = spark.createDataFrame(rows, "period string, geo_level string, parent_geo string, category_code string, data_type_code string, seasonally_adj string, sales_millions double")
    found = survey.similar_seasons(staged).collect()
    assert [(r.nation, r.region_code, r.category_code, r.match_region, r.match_end) for r in found] == [("N", "N-1", None, "N-2", "2023-12")]


def test_months_around_are_found_once_per_block(monkeypatch):
    seasons = np.random.default_rng(5).uniform(.5, 1.5, (40, 12))
    around = survey.months_around(seasons[10:])
    expected = [survey.nearest_season(own, seasons[10:], np.arange(30)) for own in seasons[:10]]
    monkeypatch.setattr(survey, "months_around", None)      # a second search for them would fail
    assert [survey.nearest_season(own, seasons[10:], np.arange(30), around) for own in seasons[:10]] == expected
