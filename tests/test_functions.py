"""Scalar helpers: measure parsing, period parts, labels, slugs and display text."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandmart.functions import (
    category_label,
    money_millions_text,
    month_action,
    month_name,
    parse_measure,
    period_month,
    period_quarter,
    period_year,
    season_of,
    signed_percent_text,
    url_slug,
    whole_percent_text,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_measure(spark):
    cells = ["120.5", "-0.4", "Z", "z", "1,234", "", " 7", "12.", ".5", "1e3", "NaN", "0x1F", "n/a", "--", None,
             "１２３", "+5 "]
    got = _one(spark, cells, parse_measure)
    assert got == [120.5, -0.4, 0.0, None, None, None, 7.0, 12.0, 0.5, 1000.0, None, None, None, None, None, None, 5.0]


def test_period_parts(spark):
    periods = ["2023-01", "2020-7", "2024-00", "2023-04-15", "2022/04", "202301", "2021-13", "abcd-ef"]
    years = _one(spark, periods, period_year)
    months = _one(spark, periods, period_month)
    assert years == [2023, 2020, 2024, 2023, 2022, 2023, 2021, None]
    assert months == [1, -7, 0, 15, 4, 1, 13, None]
    quarters = _one(spark, [1, 3, 4, 12, 13, -7, 0, None], period_quarter, "int")
    assert quarters == [1, 1, 2, 4, 5, -2, 0, None]
    seasons = _one(spark, [12, 1, 2, 3, 5, 6, 8, 9, 11, 13, None], season_of, "int")
    assert seasons == ["Winter", "Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall", "Fall", "Fall"]


def test_labels(spark):
    assert _one(spark, ["448", "4481", "44X72", "921", " 448", None], category_label) == [
        "Clothing and Clothing Accessories Stores", "Clothing Stores", "Retail Trade and Food Services", "921", " 448", None]
    assert _one(spark, [1, 12, 0, 13, None], month_name, "int") == ["Jan", "Dec", None, None, None]
    actions = _one(spark, list(range(0, 14)), month_action, "int")
    assert actions == ["Normal", "Markdown Window", "Markdown Window", "Normal", "Normal", "Normal", "Normal", "Normal",
                       "Build Inventory", "Build Inventory", "Build Inventory", "Peak Season", "Peak Season", "Normal"]


def test_display_text(spark):
    assert _one(spark, [1234.4, 240.0, None], money_millions_text, "double") == ["$1,234M", "$240M", None]
    assert _one(spark, [-0.791667, 0.005, None], whole_percent_text, "double") == ["-79%", "0%", None]
    assert _one(spark, [0.633333, -0.054, 0.0, None], signed_percent_text, "double") == ["+63.3%", "-5.4%", "+0.0%", None]


SLUG_CASES = {
    "https://www.example.com/tag/coats/": "www_example_com_tag_coats",
    "http://example.com/a-b?x=1#top": "example_com_a_b_x_1_top",
    "https://example.com/a_b?x=1#top": "example_com_a_b_x_1_top",
    "HTTPS://Example.com/é": "HTTPS_Example_com",
    "https://a.io/?u=http://b.io": "a_io_u_b_io",
    "https://" + "a" * 99 + "/b": "a" * 99 + "_",
}


def test_url_slug_examples(spark):
    urls = list(SLUG_CASES)
    assert _one(spark, urls, url_slug) == [SLUG_CASES[u] for u in urls]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9_-./:?#&= éhttpsHTTPS")), max_size=140),
                min_size=1, max_size=20))
def test_url_slug_is_a_plain_file_name(spark, urls):
    for url, slug in zip(urls, _one(spark, urls, url_slug)):
        assert len(slug) <= 100 and set(slug) <= set(string.ascii_letters + string.digits + "_")
        assert "__" not in slug and not slug.startswith("_")
        if "http" not in url:
            kept = "".join(ch for ch in url if ch.isascii() and ch.isalnum())
            assert kept.startswith(slug.replace("_", ""))


def test_parse_measure_takes_whole_cells_in_range(spark):
    assert _one(spark, ["5\x85", "5\n", "1e999", "-1e999", "1e308"], parse_measure) == [None, 5.0, None, None, 1e308]
