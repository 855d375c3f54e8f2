"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeats(rows, length):
    """``{doc_id: (words, removed, kept text)}`` with every window of earlier text cut."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, cut = WORDS.findall(text or ""), set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            if window in seen:
                cut.update(range(at, at + length))
            seen.add(window)
        result[doc_id] = len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)
    return result


def near_groups(rows, percent=85):
    """``{doc_id: (set size, smallest linked id)}`` from all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = WORDS.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}
