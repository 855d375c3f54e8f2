"""Value history, values out of line and regional forecasts."""

from __future__ import annotations

import statistics
from collections import defaultdict

import pytest

from demandmart.operators.reconciliation import regional_backtest
from demandmart.operators.staging import RECORD_KEY, latest_per_key, series_as_of, stage_series
from demandmart.operators.values import series_value_history, suspect_values
from demandmart.plans import mart_jobs, model_jobs
from demandmart.plans.common import mart_fact, raw_series
from demandmart.schemas import RAW_SERIES
from demandmart.sources.tables import scan_table

def _record(value, loaded, category="448"):
    import datetime as dt
    return (value, "no", "2024-01", "no", category, "SM", "US", dt.datetime(2024, loaded, 5))


def test_value_history_spans(spark):
    rows = [_record("5", 2), _record("5", 3), _record("7", 4), _record("6", 4), _record("5", 5), _record(None, 6), _record(None, 7),
            _record("5", 2), _record(None, 2, None), _record("1", 3, None)]
    got = series_value_history(spark.createDataFrame(rows, RAW_SERIES)).collect()
    spans = sorted((str(r.category_code), r.valid_from.month, r.cell_value, r.valid_to and r.valid_to.month, r.is_current) for r in got)
    assert spans == [("448", 2, "5", 4, False), ("448", 4, "7", 5, False), ("448", 5, "5", 6, False), ("448", 6, None, None, True),
                     ("None", 2, None, 3, False), ("None", 3, "1", None, True)]


@pytest.mark.parametrize("cutoff", ["2022-06-30 00:00:00", "2024-01-31 23:59:59"])
def test_value_history_rebuilds_past_series(spark, data_dirs, cutoff):
    raw = raw_series(spark, data_dirs["odd"])
    then = series_value_history(raw).where(f"valid_from <= timestamp_ntz '{cutoff}' and coalesce(valid_to > timestamp_ntz '{cutoff}', true)")
    columns = [*RECORD_KEY, "cell_value"]
    expected = series_as_of(raw, cutoff).select(*columns)
    assert then.select(*columns).exceptAll(expected).isEmpty()
    assert expected.exceptAll(then.select(*columns)).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_suspect_values_match_plain_medians(spark, data_dirs, dataset):
    series = defaultdict(list)
    for r in mart_fact(spark, data_dirs[dataset]).where("data_type_code = 'SM' and sales_millions is not null").collect():
        try:
            year, month = int(r.period[:4]), int(r.period[-2:])
        except ValueError:
            continue
        if 1 <= month <= 12:
            series[r.region_code, r.category_code, r.seasonally_adj].append((year * 12 + month, r.period, r.sales_millions))
    expected = set()
    for key, rows in series.items():
        for i, (index, period, value) in enumerate(rows):
            others = [v for j, (other, _, v) in enumerate(rows) if j != i and abs(other - index) <= 6]
            typical = statistics.median(others) if others else 0
            if typical > 0 and not typical / 5 <= value <= typical * 5:
                expected.add((period, *key, value, typical))
    got = [tuple(r) for r in mart_jobs.suspect_sales_values_job(spark, data_dirs[dataset]).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_suspect_values_need_neighbours(spark):
    rows = [("2024-01", "US", "1", "no", 7.0), ("2024-02", "US", "1", "no", 1000.0), ("2024-03", "US", "1", "no", 1100.0),
            ("2024-01", "US", "2", "no", 7.0), ("2025-01", "US", "2", "no", 1000.0)]
    fact = spark.createDataFrame(rows, "period string, region_code string, category_code string, seasonally_adj string, sales_millions double")
    assert [(r.period, r.category_code, r.typical) for r in suspect_values(fact).collect()] == [("2024-01", "1", 1050.0)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_regional_forecasts_add_up_and_beat_last_year(spark, data_dirs, dataset):
    totals = defaultdict(float)
    national = {}
    for r in model_jobs.regional_forecast_job(spark, data_dirs[dataset]).collect():
        assert r.forecast >= 0
        totals[r.nation, r.category_code, r.period] += r.forecast
        assert national.setdefault((r.nation, r.category_code, r.period), r.national_forecast) == r.national_forecast
    assert totals and totals == pytest.approx(national, rel=1e-6)
    survey = latest_per_key(scan_table(spark, data_dirs[dataset], "survey_series"), (*RECORD_KEY, "parent_geo"), ("_loaded_at", "cell_value"))
    errors = regional_backtest(stage_series(survey, keep=["parent_geo"]), "2025-03").first()
    assert errors.points > 100 and errors.median_error <= errors.naive_median_error
