"""Fetch classification, page reports, HTML conversion and near-duplicate detection."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from demandmart.operators import pages as P
from demandmart.schemas import SCRAPE_RESULTS

T = dt.datetime(2025, 6, 5, 6, 0)


def test_classify_attempts(spark):
    # Invented fetch results for the test.
    rows = [(1, 1, 10, "https://a.io/x", "a", "# hi", "ignored", None, T),
            (2, 1, 10, "https://a.io/x", "a", "", "text only", None, T),
            (3, 1, 11, "https://a.io/y", "a", None, None, None, T),
            (4, 1, 11, "https://a.io/y", "a", "x", None, "timeout", T),
            (5, 1, 12, "https://a.io/z", "a", "   ", None, None, T),
            (6, 1, 12, "https://a.io/z", "a", "", "", None, T)]
    got = {r["fetch_id"]: (r["status"], r["content"], r["slug"])
           for r in P.classify_attempts(spark.createDataFrame(rows, SCRAPE_RESULTS)).collect()}
    assert got == {1: ("loaded", "# hi", "a_io_x"), 2: ("loaded", "text only", "a_io_x"), 3: ("empty", None, None),
                   4: ("failed", None, None), 5: ("loaded", "   ", "a_io_z"), 6: ("empty", None, None)}


def test_source_health_median_is_lower_median(spark):
    rows = [(i, 1, i, f"https://s.io/{i}", "s", "x" * n, None, None, T) for i, n in enumerate([5, 1, 3, 400])]
    h = P.source_health(P.classify_attempts(spark.createDataFrame(rows, SCRAPE_RESULTS))).first()
    assert (h["loaded"], h["short_pages"], h["median_chars"]) == (4, 3, 3)


def test_html_to_markdown(spark):
    # An invented page with the usual clutter and unclosed tags.
    html = ('<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style>'
            '<script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">A</a></li>'
            '<li><a href="/b">B &amp; C</a></li></ul></nav><!-- ad --><article><h1>Title &copy;</h1>'
            '<p><b>Bold start<br><p>Second &quot;para&quot;</article><footer>&middot; end</footer></body></html>')
    md = spark.createDataFrame([(html,)], "html string").select(P.html_to_markdown(F.col("html"))).first()[0]
    assert "<" not in md and "var t" not in md and "margin" not in md and "ad" not in md.split()
    assert "- [A](/a)" in md and "- [B & C](/b)" in md
    assert "# Title ©" in md and '**Bold start' in md and 'Second "para"' in md and "· end" in md


def _brute_force_pairs(spark, history, threshold):
    latest = history.groupBy("url").agg(F.max(F.struct("scraped_at", "content")).alias("l")).select(
        "url", "l.content").collect()
    sets = {}
    for r in latest:
        toks = re.findall(r"[^\W_]+", r["content"].lower())
        if len(toks) >= 5:
            sets[r["url"]] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    urls = sorted(sets)
    out = {}
    for i, a in enumerate(urls):
        for b in urls[i + 1:]:
            s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if s >= threshold:
                out[(a, b)] = s
    return out


def test_near_duplicates_against_brute_force(spark, data_dirs):
    history = spark.read.parquet(f"{data_dirs['sf0.1']}/raw_pages.parquet")
    got = {(r["url_a"], r["url_b"]): r["similarity"] for r in P.near_duplicate_pages(history).collect()}
    truth = _brute_force_pairs(spark, history, 0.7)
    must = {k for k, v in truth.items() if v >= 0.9}
    assert len(must) > 0
    assert len(must - set(got)) <= 0.05 * len(must)
    for pair, sim in got.items():
        assert pair in truth and abs(truth[pair] - sim) < 1e-9


def test_near_duplicates_small_made_up_pages(spark):
    # Invented texts: two mirrors, one edited copy, one unrelated page and a too-short page.
    base = " ".join(f"word{i}" for i in range(60))
    rows = [("https://a.io/1", base), ("https://b.io/1", base), ("https://c.io/1", base + " extra"),
            ("https://d.io/1", " ".join(f"other{i}" for i in range(60))), ("https://e.io/1", "too short page")]
    hist = spark.createDataFrame([(u, "s", c, T, T) for u, c in rows],
                                 "url string, source_name string, content string, scraped_at timestamp_ntz, "
                                 "_loaded_at timestamp_ntz")
    got = {(r["url_a"], r["url_b"]): round(r["similarity"], 6) for r in P.near_duplicate_pages(hist).collect()}
    assert got == {("https://a.io/1", "https://b.io/1"): 1.0, ("https://a.io/1", "https://c.io/1"): round(56 / 57, 6),
                   ("https://b.io/1", "https://c.io/1"): round(56 / 57, 6)}


def test_pairs_of_a_split_group_are_complete(spark):
    members = spark.createDataFrame([("hot", i) for i in range(40)] + [("small", 1), ("small", 2), ("single", 1)], "g string, m long")
    got = sorted(tuple(r) for r in P._pairs_within(members, ["g"], "m", block=7).collect())
    assert got == [("hot", a, b) for a in range(40) for b in range(a + 1, 40)] + [("small", 1, 2)]


def test_url_mismatch_and_orphans(spark):
    results = spark.createDataFrame([(1, 1, 10, "https://a.io", "a", None, None, None, T),
                                     (2, 1, 11, "https://b.io", "b", None, None, None, T),
                                     (3, 1, 12, "https://c.io", "c", None, None, None, T)], SCRAPE_RESULTS)
    targets = spark.createDataFrame([(10, "https://a.io", "a", T), (11, "https://B.io", "b", T)],
                                    "target_id long, url string, source_name string, added_at timestamp_ntz")
    got = {r["fetch_id"]: r["reason"] for r in P.orphan_fetch_results(results, targets).collect()}
    assert got == {2: "url_mismatch", 3: "missing_target"}


def test_content_changes_across_blocks(spark):
    day = dt.timedelta(days=1)
    # Invented scrape history: A, B on day one, A on day two, A and C at the same time on day three.
    rows = [("u", "A", T), ("u", "B", T + dt.timedelta(hours=1)), ("u", "A", T + day), ("u", "A", T + 2 * day),
            ("u", "C", T + 2 * day), ("v", "X", T)]
    hist = spark.createDataFrame(rows, "url string, content string, scraped_at timestamp_ntz")
    got = {r["url"]: (r["scrapes"], r["distinct_contents"], r["changes"]) for r in P.content_change_history(hist).collect()}
    assert got == {"u": (5, 3, 3), "v": (1, 1, 0)}
