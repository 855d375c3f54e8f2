"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from demandmart.operators.profiling import approx_distinct_series, approx_quantiles
from demandmart.operators.staging import stage_series
from demandmart.sources.tables import scan_table


def test_distinct_series_within_five_percent(spark, data_dirs):
    raw = scan_table(spark, data_dirs["sf0.01"], "raw_series")
    approx = {r["category_code"]: r["approx_series"] for r in approx_distinct_series(raw).collect()}
    exact = {r["category_code"]: r["n"] for r in raw.groupBy("category_code").agg(
        F.count_distinct(F.struct("geo_level", "data_type_code", "seasonally_adj")).alias("n")).collect()}
    assert set(approx) == set(exact)
    for code, n in exact.items():
        assert abs(approx[code] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark, data_dirs):
    staged = stage_series(scan_table(spark, data_dirs["odd"], "raw_series"))
    got = {(r["category_code"], r["data_type_code"]): r for r in approx_quantiles(staged).collect()}
    values = {}
    for r in staged.where(F.col("sales_millions").isNotNull()).select("category_code", "data_type_code",
                                                                       "sales_millions").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[key][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (key, col)
