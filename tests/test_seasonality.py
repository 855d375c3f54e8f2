"""Seasonality figures on a hand-made slice."""

from __future__ import annotations

import datetime as dt

import pytest

from demandmart.operators import seasonality as S

YEAR = [50, 60, 80, 80, 90, 80, 80, 100, 90, 110, 140, 240]


def slice_df(spark, values_by_month, year=2024, code="448"):
    """A made-up analysis slice: one row per value, listed per calendar month."""
    rows = []
    for month, values in values_by_month.items():
        for i, v in enumerate(values if isinstance(values, list) else [values]):
            rows.append((f"{year}-{month:02d}", f"R{i}", year, month, code, "SM", "no", None if v is None else float(v)))
    return spark.createDataFrame(rows, "period string, region_code string, year int, month int, category_code string, "
                                       "data_type_code string, seasonally_adj string, sales_millions double")


def one_year(spark):
    return slice_df(spark, {m + 1: v for m, v in enumerate(YEAR)})


def test_headline_figures(spark):
    k = S.seasonality_kpis(one_year(spark)).first()
    assert k["overall_mean"] == pytest.approx(100.0)
    assert k["q4_uplift"] == pytest.approx(0.633333, abs=1e-6)
    assert k["dec_to_jan"] == pytest.approx(-0.791667, abs=1e-6)
    assert (k["peak_month"], k["trough_month"]) == (12, 1)


def test_index_drop_window_and_actions(spark):
    sl = one_year(spark)
    idx = {r["month"]: r["seasonal_index"] for r in S.seasonal_index(sl).collect()}
    assert idx[12] == pytest.approx(1.4)
    drop = S.steepest_drop(sl).first()
    assert (drop["from_month"], drop["to_month"]) == (12, 1) and drop["change"] == pytest.approx(-0.791667, abs=1e-6)
    ow = S.order_window(sl).first()
    assert (ow["order_open"], ow["order_close"]) == (dt.date(2024, 10, 6), dt.date(2024, 10, 20))
    actions = [r["action"] for r in S.action_calendar(sl).collect()]
    assert sorted(actions) == sorted(["Markdown Window"] * 2 + ["Normal"] * 5 + ["Build Inventory"] * 3 + ["Peak Season"] * 2)


def test_edge_cases(spark):
    flat = S.seasonality_kpis(slice_df(spark, {m: 10 for m in range(1, 13)})).first()
    assert (flat["peak_month"], flat["trough_month"]) == (1, 1)
    zero = S.seasonality_kpis(slice_df(spark, {m: 0 for m in range(1, 13)})).first()
    assert zero["q4_uplift"] == 0.0
    no_q4 = S.seasonality_kpis(slice_df(spark, {m: 10 for m in range(1, 10)})).first()
    assert no_q4["q4_uplift"] is None
    no_jan = slice_df(spark, {m: 10 for m in range(2, 13)})
    assert S.month_pair_change(no_jan, 12, 1).count() == 0
    # Unequal rows per month: means are over rows, not means of monthly means.
    uneven = S.seasonality_kpis(slice_df(spark, {1: [10, 20, 30], 2: 100})).first()
    assert uneven["overall_mean"] == pytest.approx(40.0)
    with_nulls = S.seasonality_kpis(slice_df(spark, {1: [None, 10], 2: [None]})).first()
    assert (with_nulls["peak_month"], with_nulls["trough_month"], with_nulls["n_rows"]) == (1, 1, 3)


def test_season_uplift_over_chosen_months(spark):
    sl = one_year(spark)
    q4 = S.season_uplift(sl).first()
    assert q4["uplift"] == pytest.approx(0.633333, abs=1e-6)
    summer = S.season_uplift(sl, months=(6, 7, 8)).first()
    assert summer["uplift"] == pytest.approx((80 + 80 + 100) / 3 / 100 - 1)
