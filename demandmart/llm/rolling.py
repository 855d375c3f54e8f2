"""Rabin-Karp hashes of words and of word windows, vectorised over whole batches.

Arithmetic is modulo 2**64 with odd bases, so a window's hash is a difference of prefix sums
times an inverse power, whatever its place in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTE_BASE, _BYTE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text.

    Words are runs of bytes other than the space and tab to carriage return; with ``lower``,
    A to Z count as a to z.  Null texts have no words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], ~_SEPARATOR[data], [False]])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]     # texts touch each other without a separator
    first[edges] |= inside[edges + 1]
    last[edges[1:] - 1] |= inside[edges[1:]]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):   # in pieces of whole words, so that memory stays small for any text
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _PIECE)))
        part = data[starts[a]:ends[b - 1]]
        values = _BYTE_VALUES[_LOWER[part] if lower else part]
        sums = _prefix_sums(values * _powers(_BYTE_BASE, len(part))[:-1])
        s, e = starts[a:b] - starts[a], ends[a:b] - starts[a]
        hashes[a:b] = (sums[e] - sums[s]) * _powers(_BYTE_INVERSE, len(part))[s]
        a = b
    counts = np.diff(np.searchsorted(starts, offsets))
    return scramble(hashes), counts


def window_hashes(words: np.ndarray, length: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Hash of every window of ``length`` consecutive words, by start; windows that a caller's
    texts don't hold whole are the caller's to leave out."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = _prefix_sums(words * _powers(base, len(words))[:-1])
    inverse = _powers(pow(base, -1, 2**64), n)[:-1]
    return scramble((sums[length:] - sums[:-length]) * inverse)


def window_starts(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts of ``counts`` words in a row: text number and start within it of every window."""
    windows = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    return text, np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
