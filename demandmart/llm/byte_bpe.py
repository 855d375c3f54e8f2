"""Byte-level BPE encoding and decoding with a public rank file.

A text splits into pieces by the tokenizer's pattern.  A piece that is a vocabulary entry is
resolved by one probe of a minimal perfect hash table; any other piece is merged from its
bytes, lowest rank first, with a heap over a linked list.  Results equal the tiktoken
library's ``encode_ordinary``.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandmart.llm.common import text_slices

#: The split pattern that belongs to the rank files, with white space as Unicode defines it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded runs and pieces that a worker process remembers at most; it bounds memory, not results.
REMEMBERED = 800_000


class PerfectHash:
    """Minimal perfect hash from byte strings to their values: as many slots as keys.

    Keys fall into buckets of about two.  From the largest bucket on, each tries displacements
    until its keys land on free slots; buckets of one key take the slots that are left.
    """

    def __init__(self, entries: dict[bytes, int]):
        self.size = n = len(entries)
        self.n_buckets = n // 2 + 1
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in entries:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % self.n_buckets, []).append((h >> 34, key))
        self.displaced = [0] * self.n_buckets
        self.keys: list[bytes | None] = [None] * n
        free = n
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                while self.keys[free - 1] is not None:
                    free -= 1
                slots, self.displaced[bucket] = [free - 1], -free
            else:
                d = 0
                while True:
                    slots = [self._slot(h, d) for h, _ in members]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    d += 1
                self.displaced[bucket] = d
            for slot, (_, key) in zip(slots, members):
                self.keys[slot] = key
        self.values = [entries[key] for key in self.keys]

    def _slot(self, h: int, d: int) -> int:
        return ((h ^ d * 0x9E3779B1) * 0x85EBCA77 >> 15) % self.size

    def get(self, key: bytes) -> int | None:
        """The key's value, or None if it isn't one of the entries."""
        h = xxhash.xxh3_64_intdigest(key)
        d = self.displaced[h % self.n_buckets]
        slot = -d - 1 if d < 0 else self._slot(h >> 34, d)
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: of all neighbours that form an entry, the lowest rank (the leftmost
    of equals) merges first.  A heap finds it; links skip merged parts.  n log n in length."""
    n = len(piece)
    get, push, pop = ranks.get, heapq.heappush, heapq.heappop
    bits = n.bit_length()
    low = (1 << bits) - 1
    end = list(range(1, n + 2))       # where the part that starts here ends; 0 once merged away
    before = list(range(-1, n))       # where the part before starts
    # an entry orders by rank, then start: both and the end of the pair are packed in one integer
    heap = [((r << bits) + i << bits) + i + 2 for i in range(n - 1) if (r := get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = pop(heap)
        stop, start = entry & low, entry >> bits & low
        middle = end[start]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two has merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            after = end[stop]
            if (r := get(piece[start:after])) is not None:
                push(heap, ((r << bits) + start << bits) + after)
        if start:
            first = before[start]
            if (r := get(piece[first:stop])) is not None:
                push(heap, ((r << bits) + first << bits) + stop)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one rank file."""

    #: A space after white space may belong to the run before it; texts with such runs are split as a whole.
    _joined_space = regex.compile(r"\p{White_Space} (?:\p{White_Space}|$)")

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.tokens = {i: token for token, i in ranks.items()}
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(text) < 100:
            self.known[text] = ids
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        token = self.whole.get(data)
        return np.array(merge_bytes(data, self.ranks) if token is None else [token], np.int32).tobytes()

    def _encode_run(self, run: str) -> bytes:
        return b"".join([self.known.get(piece) or self._remember(piece, self._encode_piece(piece)) for piece in self.pieces(run)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers.

        No piece spans the start of a run of white space, so the text is cut before its spaces,
        and a run seen before is not encoded again.
        """
        if self._joined_space.search(text):
            return self._encode_run(text)
        first, *rest = text.split(" ")
        get = self.known.get
        runs = [first, *[" " + part for part in rest]]
        return b"".join([get(run) or self._remember(run, self._encode_run(run)) for run in runs])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of ids; an id outside the vocabulary raises ``KeyError``."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """Read a rank file (base64 token and rank per line), once per worker process."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _as_lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; null and empty texts give an
    empty array.  One row per row of ``docs``; other columns are ignored."""
    path = ranks_path or default_ranks()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(path)
        for batch in batches:
            for part in text_slices(batch, max_bytes=4 << 20):
                ids = _as_lists([bpe.encode(t.as_py() or "") for t in part.column("text")])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``decoded`` (binary), the bytes that the ids stand for; other
    columns stay.  Null ids decode to no bytes."""
    path = ranks_path or default_ranks()
    others = [c for c in encoded.columns if c not in ("ids", "decoded")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(path)
        for batch in batches:
            decoded = pa.array([bpe.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), decoded], [*others, "decoded"])

    rows = encoded.select(*others, "ids")
    return rows.mapInArrow(decode, T.StructType([*rows.schema.fields[:-1], T.StructField("decoded", T.BinaryType())]))
