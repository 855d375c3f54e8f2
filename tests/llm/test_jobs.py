"""Digests and flags of the corpus jobs, and what the pipeline leaves, on small invented tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from demandmart.llm import byte_bpe, jobs
from tests.llm.brute import without_repeats


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # invented texts: "zorgle" stands for an insult, and the credentials are made up
    pick, folder = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    words = [f"{a}{b}" for a in ("ri", "sto", "mar", "gar", "pa", "se") for b in ("ver", "ne", "ket", "den", "per", "ven")]
    texts = {i: " ".join(pick.choices(words, k=40)) + (" zorgle" if i % 4 == 0 else "") for i in range(200)}
    texts |= {300: texts[1], 301: texts[1], 302: texts[2] + " end", 303: None, 304: "é token=abcdefghijkl12 AKIAABCDEFGHIJKLMN", 305: "word " * 3000}
    spark.createDataFrame([(i, text, "en", "ab"[i % 2], 0) for i, text in texts.items()], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_digests_and_flags(spark, tables):
    folder, texts = tables
    cut = without_repeats(texts.items(), 20)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages_job(spark, folder).collect()} == {
        i: (words, removed, sha(kept)) for i, (words, removed, kept) in cut.items()}
    found = {r.doc_id: r for r in jobs.secrets_job(spark, folder).where("doc_id >= 303").collect()}
    assert (found[304].n_assign, found[304].n_access, found[304].n_hex) == (1, 1, 0)
    assert found[304].spans == "assign:2:22,access:23:41" and found[304].base_sha256 == sha(found[304].spans) and found[303].base_sha256 == sha("")
    assert {r.doc_id for r in jobs.token_counts_job(spark, folder).where("over_limit").collect()} == {305}
    scores = jobs.toxicity_job(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= .7) for r in scores)
    assert {r.doc_id for r in scores if r.predicted} == {i for i in range(200) if i % 4 == 0}


def test_pipeline_keeps_one_clean_text_of_each(spark, tables):
    folder, texts = tables
    bpe = byte_bpe.load_ranks(byte_bpe.default_ranks())
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {bpe.decode(np.array(r.ids, np.int32)).decode() for r in rows}
    clean = {i: text or "" for i, text in texts.items() if not (i < 200 and i % 4 == 0)}
    assert kept <= set(clean.values()) and not any("zorgle" in text for text in kept)
    # of the near copies 2 and 302 one stays; a mix may leave out texts of a source that has too many words
    assert texts[302] not in kept and len({r.doc_id for r in rows}) == len(kept)
