"""Remove passages that repeat earlier text anywhere in the corpus.

Every window of 20 consecutive words gets a Rabin-Karp hash.  Windows meet by hash in buckets;
all but the first occurrence of each are marked, and the marked windows of a document merge
into maximal removal intervals.

A task drops windows that repeat within its own batch before the shuffle, so a passage that a
third of all documents share reaches its bucket once per batch.  Buckets hold about 16 MB of
text each; their number follows the input.  A bucket is chosen by a second, independent hash,
so the bits that tell windows apart grow with the corpus as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import WORD_PATTERN, pack, stored, text_slices, unpack, whole_groups
from demandmart.llm.rolling import scramble, window_hashes, window_starts, word_hashes

WINDOW = 20
#: Text that a task hashes at a time, and text per bucket.
BUCKET_BYTES = 8 << 20
_NO_ID = 2**63 - 1
#: Windows of one bucket, or marked windows of one group of documents (hashes null), packed.
_FIELDS = "bucket long, n int, docs int, hashes binary, ids binary, marks binary, counts binary, starts binary"


def _ranked(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Dense rank by id, then mark; rows that repeat both share a rank."""
    order = np.lexsort((marks, ids))
    new = np.concatenate([[0], (np.diff(ids[order]) != 0) | (np.diff(marks[order]) != 0)]) if len(ids) else order
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _later(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one at an earlier place, and which are first (one of each)."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]]))
    lengths = np.diff(np.append(starts, len(order)))
    later = np.zeros(len(hashes), bool)
    many = lengths > 1
    firsts = order[starts]
    if many.any():
        inside = np.repeat(many, lengths)
        members, sizes = order[inside], lengths[many]
        begin = np.cumsum(sizes) - sizes
        least = np.minimum.reduceat(places[members], begin)
        later[members] = places[members] > np.repeat(least, sizes)
        own = np.flatnonzero(~later[members])
        firsts[many] = members[own[np.searchsorted(own, begin)]]
    return later, firsts


def _marked_rows(text: np.ndarray, start: np.ndarray, ids: np.ndarray, marks: np.ndarray, n_groups: int) -> list[dict]:
    """Marked window starts, packed into one row for each group of documents."""
    if not len(text):
        return []
    groups = (scramble(ids.view(np.uint64)) % np.uint64(n_groups)).astype(np.int64)
    order = np.lexsort((start, text, groups[text]))
    text, start = text[order], start[order].astype(np.int32)
    cuts = np.flatnonzero(np.diff(groups[text], prepend=-1)).tolist()
    rows = []
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        heads = np.flatnonzero(np.diff(text[a:b], prepend=-1))
        own = text[a:b][heads]
        rows.append({"bucket": int(groups[text[a]]), "n": b - a, "docs": len(heads), "ids": ids[own].tobytes(), "marks": marks[own].tobytes(),
                     "counts": pack(np.diff(np.append(heads, b - a)).astype(np.int32)), "starts": pack(start[a:b])})
    return rows


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its marked windows."""
    for table in whole_groups(batches, ["bucket"]):
        rows = table.to_pylist()
        ids, marks = (np.frombuffer(b"".join(r[c] for r in rows), kind) for c, kind in (("ids", np.int64), ("marks", np.int32)))
        counts = np.concatenate([unpack(r["counts"], r["docs"], "i4") for r in rows])
        starts = np.concatenate([unpack(r["starts"], r["n"], "i4") for r in rows])
        text = np.repeat(_ranked(ids, marks), counts)
        order = np.lexsort((starts, text))
        heads = np.flatnonzero(np.diff(text[order], prepend=-1))
        own = np.repeat(np.arange(len(ids)), counts)[order][heads]
        offsets = pa.array(np.append(heads, len(order)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(marks[own]), pa.ListArray.from_arrays(offsets, pa.array(starts[order]))],
                                         ["id", "mark", "marked"])


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


_SCHEMA = pa.schema([("bucket", pa.int64()), ("n", pa.int32()), ("docs", pa.int32()), ("hashes", pa.binary()),
                     ("ids", pa.binary()), ("marks", pa.binary()), ("counts", pa.binary()), ("starts", pa.binary())])


def _hash_windows(length: int, n_buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=BUCKET_BYTES):
                ids, marks = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "mark"))
                ranks = _ranked(ids, marks)
                words, counts = word_hashes(part.column("text"))
                text, start = window_starts(counts, length)
                at = np.repeat(np.cumsum(counts) - counts, np.maximum(counts - length + 1, 0)) + start
                if not len(at):
                    continue
                hashes = window_hashes(words, length)[at]
                buckets = (window_hashes(words, length, 0xA0761D6478BD642F)[at] % np.uint64(n_buckets)).astype(np.int64)
                later, firsts = _later(hashes, (ranks[text] << 32) + start)
                yield _batch(_marked_rows(text[later], start[later], ids, marks, n_buckets), _SCHEMA)
                # by bucket, document and start, so that the numbers to ship are small differences
                firsts = firsts[np.lexsort((start[firsts], text[firsts], buckets[firsts]))]
                cuts = np.searchsorted(buckets[firsts], np.arange(n_buckets + 1)) if n_buckets < len(firsts) else np.append(
                    np.flatnonzero(np.diff(buckets[firsts], prepend=-1)), len(firsts))
                rows = []
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    if a == b:
                        continue
                    own, begin = text[firsts[a:b]], start[firsts[a:b]].astype(np.int32)
                    heads = np.flatnonzero(np.diff(own, prepend=-1))
                    steps = np.diff(begin, prepend=np.int32(0))
                    steps[heads] = begin[heads]
                    rows.append({"bucket": int(buckets[firsts[a]]), "n": b - a, "hashes": hashes[firsts[a:b]].tobytes(), "docs": len(heads),
                                 "ids": pack(np.diff(ids[own[heads]], prepend=np.int64(0))), "marks": marks[own[heads]].tobytes(),
                                 "counts": pack(np.diff(np.append(heads, b - a)).astype(np.int32)), "starts": pack(steps.astype(np.int32))})
                yield _batch(rows, _SCHEMA)

    return run


def _mark_repeats(n_groups: int):
    """Marked windows from whole buckets; marks made before the shuffle pass through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            buckets = table.column("bucket").to_numpy()
            cuts = np.flatnonzero(np.diff(buckets, prepend=-1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(buckets)]):
                group = table.slice(a, b - a)
                packed = pc.is_valid(group.column("hashes"))
                yield from group.filter(pc.invert(packed)).combine_chunks().to_batches()
                rows = group.filter(packed).to_pylist()
                if not rows:
                    continue
                hashes = np.frombuffer(b"".join(r["hashes"] for r in rows), np.uint64)
                ids = np.concatenate([np.cumsum(unpack(r["ids"], r["docs"], "i8")) for r in rows])
                marks = np.frombuffer(b"".join(r["marks"] for r in rows), np.int32)
                counts = np.concatenate([unpack(r["counts"], r["docs"], "i4") for r in rows])
                text = np.repeat(np.arange(len(ids)), counts)
                start = np.cumsum(np.concatenate([unpack(r["starts"], r["n"], "i4") for r in rows]), dtype=np.int64)
                heads = np.cumsum(counts) - counts
                start -= np.repeat(np.concatenate([[0], start[heads[1:] - 1]]), counts)
                later, _ = _later(hashes, (_ranked(ids, marks)[text] << 32) + start)
                yield _batch(_marked_rows(text[later], start[later], ids, marks, n_groups), _SCHEMA)

    return run


def _merge(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal intervals of words that the marked windows, sorted by start, cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(starts[1:] > starts[:-1] + length) + 1
    return list(zip(starts[np.append(0, cut)].tolist(), (starts[np.append(cut - 1, len(starts) - 1)] + length).tolist()))


def _remove(length: int):
    find = re.compile(WORD_PATTERN).findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, max_bytes=BUCKET_BYTES):
                n_words, removed, spans, texts = [], [], [], []
                for text, starts in zip(part.column("text"), part.column("marked")):
                    words = find(text.as_py() or "")
                    own = _merge(starts.values.to_numpy(), length) if starts.is_valid else []
                    n_words.append(len(words))
                    removed.append(sum(b - a for a, b in own))
                    spans.append([{"start": a, "end": b} for a, b in own])
                    for a, b in reversed(own):
                        del words[a:b]
                    texts.append(" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "removed", "kept_text"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window whose words also start earlier in the corpus.

    Earlier means a smaller ``doc_id`` or an earlier start in the same document; null ids come
    last.  Different texts under one id count as one place, rows that repeat id and text stay
    alike.  Returns, per row of ``docs``, ``doc_id, n_words, n_removed, removed`` (intervals of
    word numbers, end exclusive) and ``kept_text`` (kept words joined by one space).  Null texts
    count as empty.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    keyed = named.withColumn("id", F.coalesce("doc_id", F.lit(_NO_ID))).withColumn("mark", F.hash("text"))
    size = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_buckets = size // BUCKET_BYTES + 1
    windows = keyed.select("id", "mark", "text").mapInArrow(_hash_windows(window, n_buckets), _FIELDS)
    gathered = windows.repartition(int(min(n_buckets, 100_000)), "bucket").sortWithinPartitions("bucket")
    marked = stored(gathered.mapInArrow(_mark_repeats(n_buckets), _FIELDS).drop("hashes"), "repeated-windows")
    per_doc = (marked.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(_per_document, "id long, mark int, marked array<int>"))
    out = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,end:int>>, kept_text string"
    return keyed.join(per_doc, ["id", "mark"], "left").select("doc_id", "text", "marked").mapInArrow(_remove(window), out)
