"""Tokenizers against their libraries, and the properties of a mix."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from demandmart.llm import byte_bpe, mixing, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = [" ", "  ", "\n", "\t", "a", "Hello", "ouen", "Σ", "İ", "'s", "<|endoftext|>", "é", "́", "12", "!?", "\x1c", "\x85", "　", "𝒳", "ﬁ"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(3000)] + ["x" * 5000, "ab " * 3000, ""]


def test_byte_bpe_equals_library_and_round_trips(texts):
    bpe = byte_bpe.load_ranks(byte_bpe.default_ranks())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for text in texts:
        ids = np.frombuffer(bpe.encode(text), np.int32)
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_perfect_hash_has_no_spare_slot_and_no_false_hit():
    entries = {f"word{k}".encode(): k for k in range(5000)}
    table = byte_bpe.PerfectHash(entries)
    assert table.size == len(entries) == len(table.keys)
    assert all(table.get(key) == value for key, value in entries.items())
    assert table.get(b"other") is None and table.get(b"") is None


def test_encode_and_decode_tables(spark):
    docs = spark.createDataFrame([(1, "Hello  world", 9), (1, None, 8), (None, "", 7)], "doc_id long, text string, ids int")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == [(0, b""), (1, b""), (1, b"Hello  world")]


def test_token_counts_equal_library(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in enumerate(texts)} | {-1: (0, 0)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()} == expected


def _targets(sizes, weights=(5, 2, 1), repeats=3):
    """Share out the words again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    fixed, open_sources = {}, set(names)
    while open_sources:
        rest, total = sum(sizes.values()) - sum(fixed.values()), sum(weight[s] for s in open_sources)
        above = {s for s in open_sources if rest * weight[s] / total > repeats * sizes[s]}
        if not above:
            return fixed | {s: rest * weight[s] / total for s in open_sources}
        fixed |= {s: float(repeats * sizes[s]) for s in above}
        open_sources -= above
    return fixed


def test_mix_meets_targets(spark):
    pick = random.Random(2)
    rows = [(i, "w " * pick.randint(0, 400), pick.choice(["big"] * 20 + ["a", "b", "é", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs).collect()
    sizes, taken = {}, {}
    for r in plan:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size and len(r.shards) == -(-r.taken // max(1, r.size))
    targets = _targets(sizes)
    assert len(plan) == len(rows)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert {(r.source, round(r.target, 6)) for r in plan} == {(s, round(t, 6)) for s, t in targets.items()}
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_plan(docs).collect()))


def test_mix_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (None, "", "y")], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.taken) for r in mixing.mix_plan(docs).collect()) == [(0, 0), (1, 2), (1, 2), (2, 0)]
    assert mixing.mix_plan(docs.limit(0)).collect() == []
    assert {r.text for r in mixing.mixed_documents(docs).collect()} == {"a b"}


def test_token_counts_remember_no_long_runs(spark, monkeypatch):
    held, encode = [], token_counts._encode_lengths
    monkeypatch.setattr(token_counts, "_encode_lengths", lambda tokenizer, runs, lengths: held.append(sum(map(len, lengths))) or encode(tokenizer, runs, lengths))
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "n_bytes": [0], "text": ["漢" * (5000 + i)]}) for i in range(20)]
    table = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    # the operator's function runs here instead of in a task
    monkeypatch.setattr(type(table), "mapInArrow", lambda self, function, schema: list(function(iter(batches))))
    assert len(token_counts.count_tokens(table)) == 20 and max(held) == 0
