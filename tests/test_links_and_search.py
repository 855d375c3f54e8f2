"""Links of stored pages, and full-text search."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from demandmart.operators import search
from demandmart.operators.links import clean_url, uncovered_links
from demandmart.plans import page_jobs
from demandmart.sources.storage import latest_per_slug
from demandmart.sources.tables import scan_table

DAY = dt.datetime(2024, 1, 1)


def _found(spark, content, page="HTTPS://Shop.Example/a?b#c", targets=("https://known.example/x#top",)):
    pages = spark.createDataFrame([(page, content, DAY)], "url string, content string, scraped_at timestamp_ntz")
    known = spark.createDataFrame([(t,) for t in targets], "url string")
    return {r.url for r in uncovered_links(pages, known).collect()}


def test_addresses_end_at_white_space_or_unpaired_bracket(spark):
    assert _found(spark, "[a](http://a.example/x(1)(2(3))y) [b](http://b.example/q \"title\") [c](http://c.example/(open") == {
        "http://a.example/x(1)(2(3))y", "http://b.example/q", "http://c.example/(open"}


def test_images_are_no_links_but_linked_images_are(spark):
    assert _found(spark, "![i](http://i.example/i.png) [![j](http://j.example/j.png)](http://k.example/)") == {"http://k.example/"}


def test_addresses_are_cleaned_and_completed(spark):
    assert _found(spark, "[a](/Path#x) [b](//cdn.example/y) [c](#top) [d](mail) [e](HTTP://Big.Example/Case) [f](https://KNOWN.example/x)") == {
        "https://shop.example/Path", "http://big.example/Case"}
    assert _found(spark, "[a](/path)", page="shop/a") == set()


def test_links_count_pages_once(spark):
    rows = [("http://a.example/1", "[x](http://n.example/) [y](http://n.example/#z)", DAY + dt.timedelta(days=2)),
            ("http://a.example/1", "[x](http://n.example/)", DAY), ("http://a.example/2", "[x](http://n.example/)", DAY + dt.timedelta(days=1)),
            ("http://a.example/3", "", DAY)]
    pages = spark.createDataFrame(rows, "url string, content string, scraped_at timestamp_ntz")
    assert [tuple(r) for r in uncovered_links(pages, spark.createDataFrame([], "url string")).collect()] == [("http://n.example/", 2, DAY)]


def test_clean_url(spark):
    urls = [(" HTTPS://A.Example?Q=1#f\n", "https://a.example?Q=1"), ("Ftp://A", "Ftp://A"), ("http://É.Example/É", "http://É.example/É"), ("#", "")]
    got = spark.createDataFrame(urls, "url string, want string").select(clean_url(F.col("url")), "want")
    assert all(a == b for a, b in got.collect())


def test_search_matches_plain_scoring(spark, data_dirs):
    for dataset in ("sf0.01", "odd"):
        data_dir = data_dirs[dataset]

        def words(text):
            return [w.lower() for w in re.findall(r"[^\W_]+", text)]

        pages = {r.slug: (r.url, Counter(words(r.content))) for r in latest_per_slug(scan_table(spark, data_dir, "raw_pages")).collect()}
        mean = sum(c.total() for _, c in pages.values()) / len(pages)
        spread = Counter(w for _, c in pages.values() for w in c)
        expected = {}
        for q in scan_table(spark, data_dir, "kb_questions").where("question is not null").collect():
            scores = []
            for slug, (url, terms) in pages.items():
                score = sum(math.log(1 + (len(pages) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * terms[w]
                            / (terms[w] + 1.2 * (0.25 + 0.75 * terms.total() / mean)) for w in set(words(q.question)) if w in terms)
                if round(score, 6) > 0:
                    scores.append((-round(score, 6), slug, url))
            for rank, (score, slug, url) in enumerate(sorted(scores)[:5], 1):
                expected[q.question_id, rank] = (slug, url, -score)
        got = {(r.question_id, r.rank): (r.slug, r.url, r.score) for r in page_jobs.knowledge_base_search_job(spark, data_dir).collect()}
        assert expected and got.keys() == expected.keys()
        for key, (slug, url, score) in expected.items():
            assert got[key][:2] == (slug, url) and abs(got[key][2] - score) < 2e-6


def test_search_in_small_blocks_finds_the_same_pages(spark, monkeypatch):
    pages = spark.createDataFrame([(f"p{i:02}", f"http://p/{i}", ["tea", *["cup"] * (i % 4), *["pot"] * (i % 3)]) for i in range(40)], "slug string, url string, terms array<string>")
    questions = spark.createDataFrame([(1, "cup"), (2, "Pot, cup and tea?"), (3, "none"), (4, None), (5, "tea")], "question_id long, question string")
    whole = {(r.question_id, r.rank): (r.slug, r.score) for r in search.search_pages(pages, questions).collect()}
    for name, value in (("PAGE_BLOCK", 7), ("QUESTION_BLOCK", 2), ("ADDED", 5)):
        monkeypatch.setattr(search, name, value)
    found = search.search_pages(pages, questions)
    assert {(r.question_id, r.rank): (r.slug, r.score) for r in found.collect()} == whole
    assert [whole[5, rank][0] for rank in range(1, 6)] == ["p00", "p12", "p24", "p36", "p04"] and len(whole) == 15
