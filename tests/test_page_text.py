"""Page texts, version differences, link ranks and key phrases against plain versions."""

from __future__ import annotations

import datetime as dt
import difflib
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from demandmart.operators import page_text
from demandmart.operators.link_rank import link_graph, rank_links
from demandmart.plans import page_jobs
from demandmart.sources.tables import scan_table

DAY = dt.datetime(2024, 1, 1)


def test_shared_blocks_go_and_own_blocks_stay(spark):
    menu, footer = "home\n  shop", "contact us "
    texts = [f"{menu}\n \t\nown text {i}\nsecond line\n\n\n{footer}\n\n{footer}\n" for i in range(3)] + [f"\n\n  {menu}\n\nHome\n  shop", " \n\t", "", "a\r\n\r\nb"]
    urls = ["HTTP://A.example/1", "http://a.example/2", "https://a.example/3?x", "http://a.example/4", "http://a.example/5", "no scheme", "http://b.example/"]
    pages = spark.createDataFrame([(str(i), url, None, text) for i, (url, text) in enumerate(zip(urls, texts))], "slug string, url string, source_name string, content string")
    found = {r.slug: (r.site, r.main_text, r.blocks_dropped) for r in page_text.main_texts(page_text.page_blocks(pages)).collect()}
    assert found == {**{str(i): ("a.example", f"own text {i}\nsecond line", 3) for i in range(3)}, "3": ("a.example", "  home\n  shop\n\nHome\n  shop", 0),
                     "4": ("a.example", "", 0), "5": ("", "", 0), "6": ("b.example", "a\r\n\nb", 0)}


@pytest.mark.parametrize("bits", [1 << 26, 40])
def test_fewest_changes_rebuild_the_later_version(monkeypatch, bits):
    monkeypatch.setattr(page_text, "TABLE_BITS", bits)
    pick = random.Random(2)

    def fewest(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        return len(a) + len(b) - 2 * table[-1, -1]

    for _ in range(400):
        before, after = ("\n".join(pick.choices("abcdé ", k=pick.randint(0, 14))) for _ in range(2))
        changes = page_text.line_changes(before, after)
        lines = before.split("\n")
        for change in sorted((c for c in changes if c["change"] == "removed"), key=lambda c: -c["line_no"]):
            assert lines.pop(change["line_no"] - 1) == change["line"]
        for change in sorted((c for c in changes if c["change"] == "added"), key=lambda c: c["line_no"]):
            lines.insert(change["line_no"] - 1, change["line"])
        assert "\n".join(lines) == after and len(changes) == fewest(before.split("\n"), after.split("\n"))


def test_versions_of_stored_pages(spark, data_dirs):
    rows = page_jobs.page_version_diff_job(spark, data_dirs["odd"]).collect()
    versions = defaultdict(set)
    for r in scan_table(spark, data_dirs["odd"], "raw_pages").collect():
        versions[r.url].add((r.scraped_at, r.content))
    assert len(rows) == sum(len(v) - 1 for v in versions.values())
    for r in rows:
        _, after = sorted(versions[r.url], key=lambda v: (v[0], v[1].encode()))[r.version - 1]
        _, before = sorted(versions[r.url], key=lambda v: (v[0], v[1].encode()))[r.version - 2]
        assert len(after.split("\n")) - len(before.split("\n")) == r.lines_added - r.lines_removed == 2 * r.lines_added - len(r.changes)
        assert (before == after) == (not r.changes)
        same = difflib.SequenceMatcher(None, before.split("\n"), after.split("\n"), autojunk=False)
        assert r.lines_added <= len(after.split("\n")) - sum(m.size for m in same.get_matching_blocks())


def test_link_ranks_equal_a_dense_solution(spark, tmp_path):
    texts = {"http://a.io/1": "[x](/2) [y](/3) [self](/1) ![i](/9)", "http://a.io/2": "[x](/1#top) [z](http://b.io)", "http://A.io/3#f": "[x](/1) [x](/1)", "http://a.io/4": "nothing"}
    pages = spark.createDataFrame([(url, "s", text, DAY, DAY) for url, text in [*texts.items(), ("http://a.io/1", "[w](/5)")]],
                                  "url string, source_name string, content string, scraped_at timestamp_ntz, _loaded_at timestamp_ntz")
    count = itertools.count()

    def store(df, name):
        path = str(tmp_path / f"{name}{next(count)}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    found = {r.url: r for r in rank_links(*link_graph(pages), store=store).collect()}
    names = ["http://a.io/1", "http://a.io/2", "http://a.io/3", "http://a.io/4", "http://a.io/5", "http://b.io"]
    out = {0: [1, 2, 4], 1: [0, 5], 2: [0]}
    matrix = np.full((6, 6), 1 / 6)
    for source, targets in out.items():
        matrix[:, source] = [(t in targets) / len(targets) for t in range(6)]
    scores = np.linalg.solve(np.eye(6) - .85 * matrix, np.full(6, .15 / 6))
    assert {u: r.score for u, r in found.items()} == pytest.approx(dict(zip(names, scores)), rel=1e-6)
    assert [found[n].linking_pages for n in names] == [2, 1, 1, 0, 1, 1] and [found[n].is_stored for n in names] == [True] * 4 + [False] * 2


def test_key_phrases_equal_plain_counts(spark):
    pick = random.Random(5)
    words = ["market", "price", "Demand", "retail", "sales", "stock"]
    rows = [(pick.choice(["a", " A ", "b", None]), " ".join(pick.choices(words, k=9)) + pick.choice([" zorgle blarf", "", " [link](http://zorgle.io/x(y)z) end"])) for _ in range(60)]
    rows += [("b", f"frum quib snark {i}") for i in range(8)] + [("a", "")]
    docs = []
    for source, text in rows:
        terms = text.replace("(http://zorgle.io/x(y)z)", " ").replace("[", " ").replace("]", " ").lower().split()
        if text:
            docs.append((source and source.strip().lower(), {" ".join(terms[i:i + n]) for n in (1, 2, 3) for i in range(len(terms) - n + 1)}))
    held, of, n = Counter((s, p) for s, ps in docs for p in ps), Counter(s for s, _ in docs), len(docs)
    anywhere, expected = Counter(p for _, ps in docs for p in ps), defaultdict(list)
    for (source, phrase), a in held.items():
        A, k = of[source], anywhere[phrase]
        b, B = k - a, n - A
        if a >= 3 and a * B > b * A:
            cells = [(a, k * A / n), (b, k * B / n), (A - a, (n - k) * A / n), (B - b, (n - k) * B / n)]
            expected[source].append((-round(2 * sum(o * math.log(o / e) for o, e in cells if o), 6), phrase, a))
    found = page_text.key_phrases(spark.createDataFrame(rows, "source_name string, main_text string")).collect()
    got = {(r.source, r["rank"]): (r.phrase, r.documents, r.score) for r in found}
    assert got == {(s, i + 1): (phrase, a, pytest.approx(-score, abs=2e-6)) for s, ps in expected.items() for i, (score, phrase, a) in enumerate(sorted(ps)[:20])}
