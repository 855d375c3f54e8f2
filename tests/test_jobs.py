"""Job-level behaviour: stored-dimension slices, SQL over published views, default
category selection and rerunning the page ingest."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from demandmart.operators import seasonality as S
from demandmart.operators.mart import dim_category, dim_date
from demandmart.plans.common import mart_fact, staged_current
from demandmart.plans.page_jobs import ingest_pages_job
from demandmart.sources.tables import publish_view, run_query
from tests.frames import assert_same_rows
from tests.test_streaming import _Rel


def test_slice_with_stored_dimensions_equals_derived(spark, data_dirs):
    folder = tempfile.mkdtemp(prefix="dims-")
    staged = staged_current(spark, data_dirs["odd"])
    dim_date(staged).write.parquet(os.path.join(folder, "dim_date"))
    dim_category(staged).write.parquet(os.path.join(folder, "dim_category"))
    fact = mart_fact(spark, data_dirs["odd"])
    joined = S.sales_slice(fact, spark.read.parquet(os.path.join(folder, "dim_date")),
                           spark.read.parquet(os.path.join(folder, "dim_category")))
    assert_same_rows(joined, _Rel(S.sales_slice(fact)))


def test_sql_over_published_view_with_bound_list(spark, data_dirs):
    publish_view(mart_fact(spark, data_dirs["sf0.001"]), "fact_sales_view")
    got = run_query(spark, "SELECT count(*) AS n FROM fact_sales_view WHERE array_contains(:codes, category_code) "
                           "AND data_type_code = :measure", {"codes": F.array(F.lit("448"), F.lit("4481")),
                                                             "measure": "SM"}).first()["n"]
    expected = mart_fact(spark, data_dirs["sf0.001"]).where(
        F.col("category_code").isin("448", "4481") & (F.col("data_type_code") == "SM")).count()
    assert got == expected > 0


def test_default_categories_and_fallback(spark):
    with_clothing = spark.createDataFrame([("448", "Clothing and Clothing Accessories Stores"), ("4481", "Clothing Stores"),
                                           ("441", "Motor Vehicle and Parts Dealers")], "category_code string, category_name string")
    assert sorted(r["category_code"] for r in S.select_categories(with_clothing).collect()) == ["448", "4481"]
    without = spark.createDataFrame([("b2", "B"), ("a1", "A"), ("a0", "A"), ("n", None)], "category_code string, category_name string")
    assert sorted(r["category_code"] for r in S.select_categories(without).collect()) == ["a0", "a1"]
    assert [r["category_code"] for r in S.list_categories(without).collect()] == ["a0", "a1", "b2", "n"]


def test_ingest_rerun_doubles_history_and_keeps_files(spark, data_dirs):
    root = tempfile.mkdtemp(prefix="ingest-")
    first = ingest_pages_job(spark, data_dirs["sf0.001"], root=root)
    loaded = first.where(F.col("status") == "loaded").count()
    slugs = first.where(F.col("status") == "loaded").select("slug").distinct().count()
    files = {n: open(os.path.join(root, "corpus", n), "rb").read() for n in os.listdir(os.path.join(root, "corpus"))}
    ingest_pages_job(spark, data_dirs["sf0.001"], root=root)
    assert spark.read.parquet(os.path.join(root, "raw_pages")).count() == 2 * loaded
    assert {n: open(os.path.join(root, "corpus", n), "rb").read() for n in os.listdir(os.path.join(root, "corpus"))} == files
    assert len(files) == slugs
    assert first.count() > 0
    reports = spark.read.parquet(os.path.join(root, "load_reports"))
    assert reports.agg(F.sum("loaded")).first()[0] == 2 * loaded
