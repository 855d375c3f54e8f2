"""Substring, near and exact dedup against plain versions."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from demandmart.llm import common, exact_dedup, near_dedup, substring_dedup
from tests.llm.brute import near_groups, without_repeats

DOC = "doc_id long, text string"


@pytest.mark.parametrize("bucket_bytes", [8 << 20, 1500])
def test_repeated_passages_match_plain_version(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", bucket_bytes)
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choice("abé") for _ in range(pick.randint(0, 30))) + pick.choice(["", "\n ", "\t"])) for i in range(200)]
    rows += [(400, None), (401, ""), (402, "a"), (403, "  b")]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows[::-1], DOC), 5).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == without_repeats(rows, 5)
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in found)


def test_repeated_passages_odd_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "x a b c d e"), (1, "z z a b c d e f")]
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, DOC), 5).collect()
    assert sorted((r.doc_id or 99, r.kept_text) for r in found) == [(1, "a b c d e f"), (1, "a b c d e f"), (1, "z z"), (99, "x")]
    assert substring_dedup.remove_repeated_passages(spark.createDataFrame([], DOC)).collect() == []


@pytest.mark.parametrize("classes, shingles", [(4000, 2_000_000), (3, 400)])
def test_near_groups_match_all_pairs(spark, monkeypatch, classes, shingles):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", classes)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", shingles)
    pick, rows = random.Random(5), []
    words = [f"w{k}" for k in range(500)]
    for _ in range(30):
        base = [pick.choice(words) for _ in range(pick.randint(1, 150))]
        for copy in range(pick.randint(1, 8)):
            changed = list(base)
            for _ in range(pick.randint(0, 4)):
                changed[pick.randrange(len(changed))] = pick.choice(words)
            rows.append((len(rows) * 3 + 1, " ".join(changed).upper() if copy % 2 else " ".join(changed)))
    rows += [(9000, None), (9001, ""), (9002, " \n"), (9003, "a"), (9004, "A")]
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, DOC)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_stay_whole_before_a_key_that_ends_in_a_zero_byte():
    batches = [pa.RecordBatch.from_pydict({"key": keys, "row": rows}) for keys, rows in (
        ([b"a", b"b"], [1, 2]), ([b"b", b"b", b"c\0"], [3, 4, 5]), ([b"c\0", b"d"], [6, 7]))]
    tables = [table.to_pydict() for table in common.whole_groups(iter(batches), ["key"])]
    assert [row for table in tables for row in table["row"]] == [1, 2, 3, 4, 5, 6, 7]
    assert sum(len(set(table["key"])) for table in tables) == 4


def test_near_copies_odd_rows(spark):
    rows = [(5, "a b c d e f", "x"), (None, "a b c d e f", "y"), (0, "a b c d e f", None), (7, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in near_dedup.drop_near_copies(docs).collect()) == [
        (False, 0, None), (False, 7, "z"), (True, 0, "y")]
    assert near_dedup.near_duplicate_groups(docs.limit(0)).collect() == []


def test_of_two_texts_under_one_id_only_the_near_copy_goes(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (2, "another text of its own here")], DOC)
    assert sorted((r.doc_id, r.text[:7]) for r in near_dedup.drop_near_copies(docs).collect()) == [(1, "word0 w"), (2, "another")]


def test_exact_copies(spark):
    rows = [(i, "common") for i in range(300)] + [(500, "a"), (501, "a "), (502, None), (503, ""), (504, "a"), (504, "a"), (None, "b"), (3, "b")]
    docs = spark.createDataFrame(rows, DOC)
    found = exact_dedup.duplicate_groups(docs).collect()
    kept = sorted((r.doc_id, r.group_size, r.text_sha256) for r in found if r.kept)
    expected = [(299, 300, "common"), (3, 2, "b"), (501, 1, "a "), (503, 2, ""), (504, 3, "a")]
    assert kept == sorted((i, n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in expected)
    assert len(found) == len(rows) and all(r.keep_id == 299 for r in found if r.group_size == 300)
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [3, 299, 501, 503, 504]
    assert exact_dedup.duplicate_groups(docs.limit(0)).collect() == []
