"""Toxicity, secrets, addresses and vector search on small invented rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from demandmart.llm import secret_scan, toxicity, url_filter, vector_search


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    # invented texts: "zorgle" and "blarf" stand for insults
    pick = random.Random(4)
    plain = ["river", "stone", "market", "window", "yellow", "garden", "paper", "seven"]
    rows, labels = [], []
    for i in range(400):
        words = [pick.choice(plain) for _ in range(pick.randint(5, 60))]
        toxic = i % 4 == 0
        if toxic:
            words.insert(pick.randrange(len(words)), pick.choice(["zorgle", "blarfing"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int"), exceptions=("zorgle fish",))
    cases = [(1, "stone Z0RGLE river"), (2, "window zоrglе"), (3, "a zorgle fish in the river"), (4, "river stone"), (5, None), (6, ""), (7, "unzorgle")]
    test = spark.createDataFrame(cases, "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(test, model).collect()}
    assert min(scores[1], scores[2]) > 0.7 and max(scores[k] for k in (3, 4, 5, 6, 7)) < 0.3
    assert toxicity.score_toxicity(test.limit(0), model).collect() == []


def test_toxicity_without_labels_accepts_everything(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().toxicity < 0.1


def test_secrets(spark):
    # invented credentials
    text = 'é PassWord = "abcdefghijkl" token:short AKIAABCDEFGHIJKLMN 0123456789abcdef0 pwd: kX9#mQ2$vL7! pwd: password123'
    found = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [(s.kind, text[s.start:s.end]) for s in found] == [
        ("assign", 'PassWord = "abcdefghijkl'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0"), ("guess", "kX9#mQ2$vL7!")]
    assert secret_scan.find_spans("") == []


def test_guess_cost_orders_values():
    weak = ["password1", "qwertyuiop", "aaaaaaaaaaaaaa", "2024-01-02", "welcome2023"]
    assert max(map(secret_scan.guess_cost, weak)) < secret_scan.STRONG < secret_scan.guess_cost("f81d4fae7dec11d0")
    assert secret_scan.guess_cost("x" * 100_000) < secret_scan.STRONG


def test_secret_table(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "0123456789abcdef")], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in secret_scan.scan_secrets(docs).collect()) == [0, 0, 1]


def test_random_letters_are_secrets_and_prose_is_not(spark):
    # invented credentials and prose
    texts = ["Good communication helps.", "They value communication", "The secret is communication.", "pwd: hqzvkxwjbtrm", "passphrase: hqzvkxwjbtrm"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.secrets] for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [], 3: ["hqzvkxwjbtrm"], 4: ["hqzvkxwjbtrm"]}


def test_rare_words_are_no_secrets_in_a_large_vocabulary(spark):
    # invented texts: 120,000 commoner words, one that two texts hold, and a random value
    word = F.translate((F.col("id") % 120_000 + 10**6).cast("string"), "0123456789", "abcdefghij")
    common = spark.range(480_000).select(F.col("id").alias("doc_id"), word.alias("text"))
    rare = spark.createDataFrame([(-1, "a zymurgically brewed ale"), (-2, "zymurgically"), (-3, "passphrase: zymurgically"), (-4, "passphrase: hqzvkxwjbtrm")], "doc_id long, text string")
    found = secret_scan.scan_secrets(common.unionByName(rare)).where("doc_id < 0").collect()
    assert {r.doc_id: len(r.secrets) for r in found} == {-1: 0, -2: 0, -3: 0, -4: 1}


def test_secret_scan_of_no_texts(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_url_rules_and_model(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://example.net/fr/", "ftp://sub.example.com/de/x#y", "http://b.org/fr/1", "http://net", "nothing", None, "",
            "http://casinopoker.example.com/en/", "http://garden.example.com/en/", "http://notexample.net/en/", "http://x.net?u=http://y.org/fr/"]
    urls += ["http://c.org/fr/2", "http://d.org/fr/", "http://e.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [found[i].rule for i in range(len(urls))] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, None, "net/", None, *["org/fr/"] * 3]
    assert (found[0].host, found[0].path) == ("a.example.net", "/en/1") and (found[11].host, found[11].path) == ("x.net", "")
    assert (found[6].host, found[6].path) == (found[5].host, found[5].path) == ("", "")
    assert found[8].verdict == "block" and found[9].verdict == "allow"
    assert url_filter.filter_urls(pages.limit(0)).collect() == []


def test_joined_host_names_are_split_however_many_pages_they_have(spark):
    # invented pages, whose texts repeat the name of their site
    page = F.struct(F.concat(F.lit("http://cheaploans.com/"), "id").alias("url"), F.lit("<p>Cheaploans</p>").alias("html"))
    pages = spark.range(20_000).select(F.col("id").alias("page_id"), page.alias("page")).select("page_id", "page.*")
    for table in (pages, pages.drop("html")):
        assert {r.verdict for r in url_filter.filter_urls(table).select("verdict").distinct().collect()} == {"block"}


def test_rules_leave_no_trace_in_the_model(spark):
    # invented pages: what the rules test, whole or in parts, says nothing about other addresses
    rows = [f"http://{name}.example.net/{lang}/{i}" for i, name in enumerate(["river", "stone", "garden", "paper"] * 10) for lang in ("fr", "de")]
    rows += [f"http://{name}.example.org/fr/{i}" for i, name in enumerate(["river", "stone", "garden", "paper"] * 30)]
    rows += ["http://river.example.com/en/1", "http://market.example.com/en/", "http://example.com/", "http://org.example.com/en/1"]
    html = "<p>ex amp le or g net com river stone garden paper market</p>"
    pages = spark.createDataFrame([(i, url, html) for i, url in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(rows) - 4, len(rows))] == [(None, "allow")] * 4


def test_rare_words_count_in_a_large_vocabulary(spark):
    # 70,000 commoner words, and one site word that only the blocked addresses hold
    common = spark.range(140_000).select("id", (F.col("id") % 70_000).alias("word")).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://a.example.org/fr/"), F.lit("q"), F.translate(F.col("word").cast("string"), "0123456789", "abcdefghij"), F.lit("/"), F.col("id").cast("string")).alias("url"))
    rare = [(10**6 + i, f"http://zorgle{'abcdefghijklmnopqrst'[i]}.net/x/zorgle") for i in range(20)] + [(10**7, "http://b.example.com/en/zorgle"), (10**7 + 1, "http://b.example.com/en/qbcd")]
    pages = common.unionByName(spark.createDataFrame(rare, "page_id long, url string"))
    found = {r.page_id: r.verdict for r in url_filter.filter_urls(pages).where("page_id >= 10000000").collect()}
    assert found[10**7 + 1] == "allow"
    scores = url_filter.word_odds(url_filter.judged_urls(pages), url_filter.split_hosts(url_filter.judged_urls(pages), url_filter.written_words(pages), ()), (), ())
    assert scores.where("word = 'zorgle'").first().odds > 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 60)
    pick = np.random.default_rng(1)
    vectors = np.round(pick.normal(size=(400, 6)), 1)
    vectors[50:90] = vectors[50]
    vectors[100:130, :3] = -1e-20      # rounds down to -1
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1100, [1.0, None]), (1200, [float("nan")] * 6), (1300, [1.0, 2.0]), (1400, [])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, 10).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024).astype(int)
    for query in (0, 100, 200, 300):
        scores = whole @ whole[query]
        best = [int(i) for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == [
            (k + 1, i, int(scores[i])) for k, i in enumerate(best)]
    assert {r.query_id for r in found} == {0, 100, 200, 300}
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect() == []
