"""The Jaccard join against all pairs of sets, on small invented rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from demandmart.llm import jaccard_join
from tests.llm.brute import near_groups


def edited(pick, words, share):
    """``words`` with about ``share`` of them replaced."""
    return [f"w{pick.randrange(10**6)}" if pick.random() < share else w for w in words]


@pytest.fixture(scope="module")
def documents():
    pick = random.Random(3)
    passage = [f"common{i}" for i in range(25)]
    texts = []
    for _ in range(60):      # small groups, many of them near the limit
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.randint(5, 120))]
        if pick.random() < .4:
            at = pick.randrange(len(words))
            words[at:at] = passage
        texts += [words, *(edited(pick, words, pick.choice([0, .01, .02, .03, .05])) for _ in range(pick.randint(0, 4)))]
    template = [f"t{i}" for i in range(100)]
    texts += [edited(pick, template, pick.choice([.005, .02, .04])) for _ in range(150)]      # one large group with outliers
    texts += [passage, passage[1:], passage[:-3], ["one"], ["ONE"], ["one", "two"], ["one"] * 40, ["one"] * 50]
    texts += [[*pick.sample([f"line{k} of a licence that many texts repeat" for k in range(8)], 5)] for _ in range(60)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    pick.shuffle(rows)
    return [*rows, (9000, None), (9001, ""), (9002, " \n")]


@pytest.mark.parametrize("limits", [{}, {"REGION_SHINGLES": 300, "PIVOTS": 3}, {"REGION_SHINGLES": 4000, "PIVOTS": 8, "SENT_IDS": 0}])
def test_components_equal_all_pairs(spark, monkeypatch, documents, limits):
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    found = jaccard_join.jaccard_components(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert len(found) == len(documents)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(documents, 80)


def test_a_large_group_takes_few_pivots(monkeypatch):
    pick, passes = random.Random(1), []
    template = [f"t{i}" for i in range(200)]
    texts = [" ".join(edited(pick, template, .01)) for _ in range(500)]      # a few lie outside
    sets = jaccard_join.shingle_sets(jaccard_join.pa.array(texts))
    settled = jaccard_join._settled
    monkeypatch.setattr(jaccard_join, "_settled", lambda *args: passes.append(1) or settled(*args))
    assert len(jaccard_join.region_links(sets)) > 400 and len(passes) < 60


def test_joining_a_region_takes_little_memory():
    pick = np.random.default_rng(2)
    template = pick.integers(0, 2**62, 400)
    sets = [np.unique(np.where(pick.random(400) < .01, pick.integers(0, 2**62, 400), template)) for _ in range(2500)]
    tracemalloc.start()
    links = jaccard_join.region_links(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == len(sets) - 1 and peak < 36 * sum(map(len, sets))


def test_repeated_and_null_ids_and_empty_tables(spark):
    text = " ".join(f"word{i}" for i in range(50))
    table = spark.createDataFrame([(1, text), (2, "x y z"), (2, text), (None, text), (3, text + " end"), (3, text + " end")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(table).collect()), key=str)
    assert found == [(0, 46, None), (1, 46, 1), (2, 3 - 2, 2), (2, 46, 1), (3, 47, 1), (3, 47, 1)]
    assert jaccard_join.jaccard_components(table.limit(0)).collect() == []


def test_key_counts_make_linked_sets_meet():
    pick = np.random.default_rng(0)
    for _ in range(300):
        n = int(pick.integers(1, 60))
        both = pick.integers(0, 2**62, 2 * n)
        a = np.sort(both[:n])
        b = np.sort(both[int(pick.integers(0, n)):n + int(pick.integers(0, n))])
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 80 * (len(a) + len(b) - shared):
            keys = np.intersect1d(a[:jaccard_join.key_count(len(a))], b[:jaccard_join.key_count(len(b))])
            assert len(keys) >= max(1, jaccard_join._least_shared(n) // 10)
