"""Ranked lexical search and embedding whitening against plain versions, on small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from demandmart.llm import lexical_search, whitening

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(items, docs, k):
    """``(item_id, rank, doc_id, score)`` by scoring every document for every item."""
    terms = {i: TERMS.findall((text or "").translate(LOWER)) for i, text in docs}
    counts = {i: Counter(words) for i, words in terms.items()}
    n_docs, total = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 25 + 75 * len(terms[i]) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERMS.findall((text or "").translate(LOWER)) if t in c)
            if score > 0:
                scores.append((-score, i))
        found += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(8)
    words = ["Stone", "stone", "río", "market", "x9", "42", "garden", "ÉCOLE", "école", "Yellow", "seven", "paper", "ox"]
    docs = [(i, pick.choice([" ", "-", "\n"]).join(pick.choices(words, range(13, 0, -1), k=pick.randint(1, 40)))) for i in range(300)]
    docs += [(900 + i, docs[5][1]) for i in range(30)]      # ties
    docs += [(2000, None), (2001, ""), (2002, "-- !"), (2003, "paper " * 5000 + "ox")]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 12)))) for i in range(20)]
    return [*items, (50, None), (51, ""), (52, "unheard"), (53, "stone " * 3000)], docs


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, corpus, small):
    if small:
        for name, size in {"ITEM_BYTES": 300, "ITEM_BLOCK": 3, "TERM_BLOCK": 4, "DOC_BLOCK": 16, "_PIECE": 50}.items():
            monkeypatch.setattr(lexical_search, name, size)
    items, docs = corpus
    found = lexical_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == ranked(items, docs, 7)


def test_ranks_of_empty_tables_and_null_ids(spark):
    items = spark.createDataFrame([(1, "a b"), (1, "b"), (None, "a")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "b"), (3, "b a"), (3, "b a"), (4, "c")], "doc_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in sorted(lexical_search.rank_documents(items, docs).collect())] == [(1, 1, 3), (1, 2, 3)]
    assert lexical_search.rank_documents(items.limit(0), docs).collect() == lexical_search.rank_documents(items, docs.limit(0)).collect() == []


def test_products_stay_exact_beyond_double_precision():
    pick = np.random.default_rng(2)
    impact, weights = pick.integers(0, 999_999, (3, 4096)), pick.integers(0, 2**28, (4096, 2))
    assert (lexical_search.exact_products(impact.astype(float), weights) == impact @ weights).all()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_a_dense_solution(spark, weigh_copies):
    pick = np.random.default_rng(5)
    vectors = (pick.normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, .5, .2]) + 1).astype(np.float32)
    vectors[100:180] = vectors[7]      # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[7].tolist()), (1, vectors[9].tolist())]
    odd = [(600, None), (601, []), (602, [1.0, None]), (603, [float("nan")] * 6), (604, [float("inf")] * 6)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), 4, weigh_copies).collect()
    x = np.floor(np.array([v for _, v in rows], float) * 256).astype(int)
    fit = x if weigh_copies else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and {r.n for r in found} == {len(fit)}
    for c in range(4):
        own = {r.vec_id: r for r in found if r.component == c + 1 and r.vec_id != 1}
        expected = (x - fit.mean(0)) @ directions[:, -1 - c] / np.sqrt(values[-1 - c])
        sign = np.sign(own[0].whitened * expected[0])
        for (vec_id, _), white, v in zip(rows, expected, x):
            if vec_id != 1:
                assert own[vec_id].whitened * sign == pytest.approx(white, abs=1e-9)
                assert own[vec_id].deviation == ((len(fit) * v - fit.sum(0))**2).sum()
        assert own[0].explained == pytest.approx(values[-1 - c] / values.sum()) and own[0].identity_error < 1e-9


def test_whitening_of_constant_huge_and_mixed_vectors(spark):
    rows = [(1, [2.0]), (2, [2.0]), (3, [1.0, 5.0]), (4, [2.0, 5.0]), (5, [1e30, -1e30, 0.0]), (6, [0.0, 0.0, -0.0]), (7, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {(r.vec_id, r.component): r for r in whitening.whiten_vectors(table).collect()}
    assert sorted(found) == [(1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2), *((i, c) for i in (5, 6, 7) for c in (1, 2, 3))]
    assert found[1, 1].whitened == found[3, 2].whitened == 0 and abs(found[3, 1].whitened) == pytest.approx(1)
    assert found[5, 1].deviation == 2**63 - 1 and found[4, 1].deviation == 256**2
    assert whitening.whiten_vectors(table.limit(0)).collect() == []
