"""Incremental refresh equals a full rebuild; models meet their held-out quality bars."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from demandmart.operators.classifier import cross_validated_agreement
from demandmart.operators.forecasting import backtest, seasonal_adjustment, seasonal_forecast
from demandmart.operators.inventory import stock_risk_signals
from demandmart.plans.common import mart_fact
from demandmart.plans import incremental
from demandmart.plans.incremental import apply_loads, last_applied, read_current_records, read_fact
from demandmart.plans.model_jobs import labelled_pages
from demandmart.sources.storage import current_version
from demandmart.sources.tables import scan_table
from tests.test_streaming import _Rel
from tests.frames import assert_same_rows


def test_incremental_equals_full_and_resumes(spark, data_dirs):
    data_dir = data_dirs["odd"]
    raw = scan_table(spark, data_dir, "raw_series")
    root = tempfile.mkdtemp(prefix="incr-")
    cut = F.lit("2025-06-01 00:00:00").cast("timestamp_ntz")
    apply_loads(spark, raw.where(F.col("_loaded_at") < cut), root)
    first = current_version(spark, root)
    # A run that stops before its commit leaves the previous version current.
    failing = raw.withColumn("cell_value", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception):
        apply_loads(spark, failing, root)
    assert current_version(spark, root) == first
    apply_loads(spark, raw, root)
    assert apply_loads(spark, raw, root) is None
    assert last_applied(spark, root) == raw.agg(F.max("_loaded_at")).first()[0]
    assert_same_rows(read_fact(spark, root), _Rel(mart_fact(spark, data_dir)))


def _load(spark, day, values):
    """One made-up load: a value per category and month."""
    rows = [(value, "no", month, "no", category, "SM", None, f"2025-01-{day:02d} 00:00:00") for (category, month), value in values.items()]
    names = "cell_value string, error_data string, time_slot_id string, seasonally_adj string, category_code string, data_type_code string, geo_level string, at string"
    return spark.createDataFrame(rows, names).withColumn("_loaded_at", F.col("at").cast("timestamp_ntz")).drop("at")


def test_only_touched_series_are_written(spark):
    root = tempfile.mkdtemp(prefix="incr-")
    first = _load(spark, 1, {(c, m): "100" for c in ("448", "451", None) for m in ("2024-01", "2024-02")})
    apply_loads(spark, first, root)
    revised = _load(spark, 2, {("451", "2024-01"): "50", (None, "2024-03"): "200"})
    version = apply_loads(spark, first.union(revised), root)
    for table in ("current", "fact"):
        written = spark.read.parquet(f"{root}/{version}/{table}")
        assert {r[0] for r in written.select("category_code").collect()} == {"451", None}
    growth = {(r["category_code"], r["period"]): r["month_over_month_pct"] for r in read_fact(spark, root).collect()}
    assert growth == {("448", "2024-01"): None, ("448", "2024-02"): 0.0, ("451", "2024-01"): None, ("451", "2024-02"): 1.0,
                      (None, "2024-01"): None, (None, "2024-02"): 0.0, (None, "2024-03"): 1.0}


def test_a_series_is_stored_in_one_file(spark):
    root = tempfile.mkdtemp(prefix="incr-")
    load = _load(spark, 1, {(str(c), f"2024-{m:02d}"): "100" for c in range(20) for m in range(1, 13)})
    version = apply_loads(spark, load, root)
    files = spark.read.parquet(f"{root}/{version}/current").withColumn("file", F.input_file_name())
    assert files.select("file").distinct().count() > 1
    assert files.select("category_code", "file").distinct().count() == 20


def test_many_loads_are_gathered_again(spark, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_VERSIONS", 2)
    root = tempfile.mkdtemp(prefix="incr-")
    for day, category in enumerate(("448", "451", "452"), 1):
        version = apply_loads(spark, _load(spark, day, {(category, "2024-01"): str(day)}), root)
    assert spark.read.parquet(f"{root}/{version}/current").count() == 3
    assert {(r["category_code"], r["cell_value"]) for r in read_current_records(spark, root).collect()} == {("448", "1"), ("451", "2"), ("452", "3")}


def test_forecast_beats_seasonal_naive_on_held_out_year(spark, data_dirs):
    fact = mart_fact(spark, data_dirs["sf0.01"]).where((F.col("data_type_code") == "SM") & (F.col("seasonally_adj") == "no"))
    res = backtest(fact, "2025-03").first()
    assert res["points"] > 100
    assert res["median_error"] <= res["naive_median_error"]
    fc = seasonal_forecast(fact)
    assert fc.where(F.col("forecast") < 0).count() == 0
    assert fc.groupBy("region_code", "category_code").count().where(F.col("count") != 12).count() == 0


def test_seasonal_adjustment_recovers_trend(spark):
    pattern = [0.8, 0.85, 0.95, 1.0, 1.05, 1.0, 0.98, 1.02, 0.97, 1.05, 1.2, 1.13]
    rows = []
    for i in range(48):
        year, month = 2020 + i // 12, i % 12 + 1
        trend = 1000 * (1.002 ** i)
        rows.append((f"{year}-{month:02d}", "R1", "448", "SM", "no", trend * pattern[month - 1], None, None))
    fact = spark.createDataFrame(rows, "period string, region_code string, category_code string, data_type_code string, "
                                       "seasonally_adj string, sales_millions double, month_over_month_pct double, "
                                       "year_over_year_pct double")
    out = seasonal_adjustment(fact).orderBy("period").collect()
    for i, r in enumerate(out):
        assert r["adjusted_value"] == pytest.approx(1000 * (1.002 ** i), rel=0.01)


def test_stock_risk_flags_planted_overstock(spark):
    rows = []
    for i in range(14):
        period = f"{2024 + i // 12}-{i % 12 + 1:02d}"
        inv = 1000.0 + (10 * (i % 3)) if i < 13 else 2000.0
        rows += [(period, "R1", "448", "IM", "yes", inv), (period, "R1", "448", "SM", "yes", 500.0)]
    fact = spark.createDataFrame(rows, "period string, region_code string, category_code string, data_type_code string, "
                                       "seasonally_adj string, sales_millions double")
    r = stock_risk_signals(fact).first()
    assert r["period"] == "2025-02" and r["signal"] == "overstock"


def test_not_found_classifier_cross_validation(spark, data_dirs):
    assert cross_validated_agreement(labelled_pages(spark, data_dirs["sf0.01"])) >= 0.9


def test_adjustment_accuracy_against_true_trend(spark):
    from demandmart.operators.forecasting import seasonal_adjustment_accuracy

    pattern = [0.8, 0.85, 0.95, 1.0, 1.05, 1.0, 0.98, 1.02, 0.97, 1.05, 1.2, 1.13]
    rows = []
    for i in range(48):
        period = f"{2020 + i // 12}-{i % 12 + 1:02d}"
        trend = 1000 * (1.002 ** i)
        # Made-up published series: the trend itself is the adjusted value.
        rows.append((period, "R1", "448", "SM", "no", trend * pattern[i % 12], None, None))
        rows.append((period, "R1", "448", "SM", "yes", trend, None, None))
    fact = spark.createDataFrame(rows, "period string, region_code string, category_code string, data_type_code string, "
                                       "seasonally_adj string, sales_millions double, month_over_month_pct double, "
                                       "year_over_year_pct double")
    r = seasonal_adjustment_accuracy(fact).first()
    assert r["points"] == 48 and r["adjusted_mape"] < 0.01 < r["unadjusted_mape"]
