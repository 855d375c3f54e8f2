"""Toxicity of whole texts by a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits or signs that stand for
letters become one plain letter, so a disguised insult matches like a plain one.  The lexicon
holds word beginnings learned from labelled documents; an Aho-Corasick automaton finds them all
in one pass, except inside exception phrases.  The weight found, taken per word of the text and
in all, gives a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored, text_slices

#: Characters read as the letter before them: letters of other scripts, digits and signs.
LOOK_ALIKES = {
    "a": "аαɑ4@", "b": "вβ8", "c": "сϲ", "d": "ԁ", "e": "еεє3", "g": "ɡ9", "h": "һн", "i": "іιı1l|!", "j": "ј", "k": "кκ",
    "m": "м", "n": "пη", "o": "оοσ0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ2",
}
#: Harmless phrases whose words the lexicon may hold.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "pond scum", "class clown")
#: Labelled documents to learn from, lexicon entries, and lengths of word beginnings, at most.
SAMPLE, ENTRIES, PREFIXES = 20_000, 2_000, range(3, 9)
#: Toxic documents an entry needs, and how many times likelier toxic documents must hold it.
LEAST_DOCS, LEAST_RATIO = 5, 20.0

_FOLD = {ord(x): letter for letter, others in LOOK_ALIKES.items() for x in others}
_WORDS = regex.compile(r"\p{L}+")


class ToxicityModel(NamedTuple):
    """Folded word beginnings with weights, folded exception phrases, and the fitted curve."""

    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]


def fold(text: str) -> str:
    """Lower-case with look-alikes replaced."""
    return text.lower().translate(_FOLD)


@lru_cache(maxsize=2)
def _automaton(lexicon: tuple, exceptions: tuple):
    found = ahocorasick.Automaton()
    for term, weight in lexicon:
        found.add_word(term, (len(term), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), None))
    found.make_automaton()
    return found


def features(text: str | None, lexicon: tuple, exceptions: tuple) -> tuple[float, float]:
    """Log of the weight found per 100 words, and of the weight in all; 0 and 0 without a match."""
    if not text or not (lexicon or exceptions):
        return 0.0, 0.0
    text = fold(text)
    weights, excused = {}, []
    for last, (length, weight) in _automaton(lexicon, exceptions).iter(text):
        start = last - length + 1
        if start and text[start - 1].isalpha():
            continue
        if weight is None:
            excused.append((start, last))
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    total = sum(w for at, w in weights.items() if not any(a <= at <= b for a, b in excused))
    return (math.log1p(100 * total / (text.count(" ") + 1)), math.log1p(total)) if total else (0.0, 0.0)


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each word beginning, summed per batch."""
    for batch in batches:
        for part in text_slices(batch, max_bytes=8 << 20):
            counts = {0: Counter(), 1: Counter()}
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                words = set(_WORDS.findall(fold(text or "")))
                counts[toxic].update({word[:n] for word in words for n in PREFIXES if n <= len(word)})
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0, 1))],
                                             ["term", "clean", "toxic"])


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with a small ridge, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn lexicon weights and curve from at most ``sample`` labelled documents, chosen by a hash.

    Only texts and labels count.  Rows with a null id or label are left out; an id labelled both
    ways is toxic.  Without labelled documents nothing is toxic.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    rows = stored(rows.select("text", "toxic"), "labelled-texts")
    n = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    terms = (rows.mapInArrow(_beginnings, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= LEAST_DOCS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
             .orderBy(F.desc("toxic"), "term").limit(ENTRIES).select("term", F.log("ratio").alias("weight")).collect())
    weights = {t["term"]: t["weight"] for t in terms}
    # a longer beginning adds nothing where a shorter one weighs as much
    lexicon = tuple(sorted((t, w) for t, w in weights.items() if all(weights.get(t[:k], -1.0) < w for k in range(1, len(t)))))
    excused = tuple(fold(phrase) for phrase in exceptions)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py(), lexicon, excused) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.float64()) for k in (0, 1)] + [batch.column("toxic")], ["density", "total", "toxic"])

    points = rows.mapInArrow(measure, "density double, total double, toxic int").toPandas()
    curve = _fit(points[["density", "total"]].to_numpy(), points["toxic"].to_numpy()) if clean and toxic else (-5.0, 0.0, 0.0)
    return ToxicityModel(lexicon, excused, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with one more column: the probability that the text is toxic.  Null and empty texts
    score as texts without a match.  A column of that name is replaced."""
    others = [c for c in docs.columns if c != column]
    b, w_density, w_total = model.curve

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                density, total = features(text.as_py(), model.lexicon, model.exceptions)
                scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, b + w_density * density + w_total * total)))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(scores, pa.float64())], [*others, column])

    rows = docs.select(*others)
    return rows.mapInArrow(score, rows.withColumn(column, F.lit(0.0)).schema)
