"""Find secrets in texts.

Three patterns find assigned values, access keys and long hexadecimal strings.  Values in other
credential contexts are judged by how many guesses they would resist: the cheapest way to split a
value into words, dates, repeats, keyboard walks and brute-force parts.  The words are those that
passwords are often made of and all that several texts hold, each at the price of its rank.  Their
table stays in Spark, and the words inside the values are joined to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored, text_slices
from demandmart.llm.vocabulary import LETTERS, LONGEST, known_words

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Order of kinds at one start.
KINDS = ("assign", "access", "hex", "guess")
#: Wider credential contexts and the value that follows.
CONTEXT = re.compile(r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|(?:private|access|auth)[_-]?key)["']?\x20*(?:[:=]|=>|\x20is\x20)\x20*["']?([^\s"'<>,;]{6,})""", re.A)
_HINTS = ("pass", "pwd", "secret", "token", "api", "credential", "key")
#: Values that resist ten to this power guesses are secrets; weaker ones are placeholders or words.
STRONG = 9.0
#: Words that passwords are made of, commonest first.
WORDS = ("password", "admin", "welcome", "login", "secret", "letmein", "dragon", "monkey", "master", "sunshine", "princess", "football",
         "baseball", "shadow", "superman", "hello", "freedom", "whatever", "trustno", "test", "example", "changeme", "default", "user",
         "root", "guest", "token", "value", "your", "here", "none", "null", "true", "false", "string", "please", "enter", "love", "summer", "winter")
#: Letters of the shortest word, and steps of a doubled frequency in which words share a rank.
SHORTEST, RANK_STEPS = 3, 8
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_RANK = {word: k + 1 for k, word in enumerate(WORDS)}
_NEXT = {row[k:k + 2] for row in (*ROWS, *(r[::-1] for r in ROWS)) for k in range(len(row) - 1)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?")


def _alphabet(ch: str) -> float:
    """Log10 of the guesses for one brute-force character."""
    return math.log10(10 if ch.isdigit() else 26 if ch.islower() or ch.isupper() else 33)


def guess_cost(value: str, ranks: dict[str, int] = _RANK) -> float:
    """Log10 of the guesses that the cheapest segmentation needs, where a word costs its rank.
    Linear in the length."""
    n, low = len(value), value.lower()
    best = [0.0] + [math.inf] * n
    repeat = walk = 0      # where the runs that end here began
    ends: dict[int, list[tuple[int, float]]] = {}
    for i in range(n):
        for size in range(3, min(LONGEST, n - i) + 1):
            if (rank := ranks.get(low[i:i + size])):
                ends.setdefault(i + size, []).append((i, math.log10(rank) + 0.3 * (value[i:i + size] != low[i:i + size])))
        if (m := _DATE.match(value, i)):
            ends.setdefault(m.end(), []).append((i, 2.0 if m.end() - i == 4 else 4.5))
    for j in range(1, n + 1):
        ch = value[j - 1]
        if j > 1 and low[j - 2] != low[j - 1]:
            repeat = j - 1
        if j > 1 and low[j - 2:j] not in _NEXT:
            walk = j - 1
        mixed = 0.5 if j > 1 and ch.isdigit() != value[j - 2].isdigit() else 0.0  # letters and digits in turn are no language
        best[j] = best[j - 1] + _alphabet(ch) + mixed
        if j - repeat >= 3:
            best[j] = min(best[j], best[repeat] + _alphabet(ch) + math.log10(j - repeat))
        if j - walk >= 3:
            best[j] = min(best[j], best[walk] + 1.5 + math.log10(j - walk))
        for start, cost in ends.get(j, ()):
            best[j] = min(best[j], best[start] + cost + 0.3)
    return best[n]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands outside of values in credential contexts."""
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column("text"):
            text = text.as_py() or ""
            lower = text.lower()
            if any(hint in lower for hint in _HINTS):
                lower = CONTEXT.sub(" ", text).lower()
            counts.update({w for w in LETTERS.findall(lower) if 3 <= len(w) <= LONGEST})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def word_ranks(docs: DataFrame) -> DataFrame:
    """``word, n``: the rank of every word that several texts hold: how many words are about as common or more so.

    Words are ranked by steps of their frequency, of which there are some hundreds for any corpus.
    """
    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_count_words, "word string, n long")
    step = F.floor(F.log2("n") * RANK_STEPS).cast("int")
    words = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1").select("word", step.alias("step")), "word-steps")
    sizes = words.groupBy("step").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("step")).collect()
    ranks = zip((r["step"] for r in sizes), accumulate(r["words"] for r in sizes))
    return words.join(docs.sparkSession.createDataFrame(list(ranks), "step int, n long"), "step").select("word", "n")


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, number of kind, end)`` in code points, sorted; those of the kind ``guess`` are
    values in other credential contexts, still to be judged."""
    spans = []
    lower = text.lower()
    hinted = any(hint in lower for hint in _HINTS)
    if hinted:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if hinted:
        base = list(spans)
        for m in CONTEXT.finditer(text):
            a, b = m.span(1)
            if not any(s < b and a < e for s, _, e in base):
                spans.append((a, 3, b))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("value", pa.string())]))
    for batch in batches:
        for part in text_slices(batch):
            found = []
            for text in part.column("text"):
                text = text.as_py() or ""
                found.append([{"start": s, "kind": KINDS[k], "end": e, "value": text[s:e] if KINDS[k] == "guess" else None} for s, k, e in find_spans(text)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def strong_values(values: DataFrame, ranks: DataFrame) -> DataFrame:
    """The distinct values in the column ``string`` that resist too many guesses to be words."""
    @F.arrow_udf("boolean")
    def strong(strings: pa.Array, known: pa.Array) -> pa.Array:
        costs = []
        for value, words in zip(strings.to_pylist(), known.to_pylist()):
            own = {w["word"]: min(w["n"], _RANK.get(w["word"], w["n"])) for w in words}
            costs.append(guess_cost(value, _RANK | own))
        return pa.array([cost >= STRONG for cost in costs], pa.bool_())

    return known_words(values, ranks, SHORTEST).where(strong("string", "known")).select("string")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``start, kind, end`` (code points, end exclusive) by
    start, then kind.  Kinds are ``assign``, ``access``, ``hex`` and ``guess``.  Null and empty
    texts have none.  One row per row of ``docs``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(rows.mapInArrow(_scan, "doc_id long, spans array<struct<start:int,kind:string,end:int,value:string>>").withColumn(
        "row", F.monotonically_increasing_id()), "secret-spans")
    guesses = found.select("row", F.explode("spans").alias("span")).where("span.kind = 'guess'").select("row", "span.start", F.col("span.value").alias("string"))
    judged = guesses.join(strong_values(guesses, word_ranks(docs)), "string").groupBy("row").agg(F.collect_set("start").alias("strong"))
    secrets = F.filter("spans", lambda s: (s["kind"] != "guess") | F.coalesce(F.array_contains("strong", s["start"]), F.lit(False)))
    return found.join(judged, "row", "left").select(
        "doc_id", F.transform(secrets, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("secrets"))
