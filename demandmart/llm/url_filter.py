"""Judge page addresses by rules and, where none fits, by their words.

Hosts often join words without a separator; a unigram Viterbi search splits them.  A multinomial
naive Bayes model over the words of host and path then says whether an address resembles those
that the rules block or those that they allow.  Words that the rules themselves test are left
out before hosts are split, since they would only restate the rules, and words of unwanted sites
count as blocked from the start.

All word counts stay tables, and the words of the addresses are joined to them: however many
words there are, each counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored
from demandmart.llm.vocabulary import LETTERS, LONGEST, known_words

#: Rule and verdict: a host, which stands for its subdomains too, and the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words of unwanted sites to begin with, and how many blocked addresses each stands for.
UNWANTED = ("adult", "ads", "bet", "casino", "cheap", "crack", "escort", "loans", "pills", "poker", "porn", "spam", "torrent", "track", "viagra", "xxx")
UNWANTED_COUNT = 100
#: Added to every count, so that a word of one or two sites says little about others.
SMOOTHING = 10
_TAG = re.compile(r"<[^<>]*>")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first ``://`` with A-Z lower-cased, and path up to a query or fragment; both
    empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):   # a longer rule wraps the shorter ones
        name, _, start = rule.partition("/")
        own = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        fits = F.when(own, F.lit(rule)).otherwise(fits)
    return fits


def split_word(text: str, known: dict[str, float], unknown: float) -> list[str]:
    """Likeliest split of letters into words, from the log probabilities of those that they hold;
    letters of unknown words stay together."""
    best, back = [0.0], [0]
    for j in range(1, len(text) + 1):
        options = [(best[i] + known.get(text[i:j], unknown * (1 + (j - i) / 4)), i) for i in range(max(0, j - LONGEST), j)]
        score, i = max(options)
        best.append(score)
        back.append(i)
    words, j = [], len(text)
    while j:
        words.append(text[back[j]:j])
        j = back[j]
    return words[::-1]


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` with the verdict of the rule that fits, or null."""
    named = pages.select("page_id", F.col("url").cast("string").alias("_url"))
    host, path = host_and_path(F.col("_url"))
    split = named.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return ruled.withColumn("verdict", F.when(F.col("rule").isNotNull(), F.try_element_at(verdicts, "rule")))


def _count_written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of paths and page texts.  A page's own host name is left out: a joined name that its
    site repeats on every page would pass for one word."""
    for batch in batches:
        counts: Counter = Counter()
        for host, path, html in zip(*(batch.column(c) for c in ("host", "path", "html"))):
            own = set(LETTERS.findall(host.as_py()))
            written = f"{path.as_py()} {_TAG.sub(' ', html.as_py() or '')}".lower()
            counts.update(w for w in LETTERS.findall(written) if 1 < len(w) <= LONGEST and w not in own)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def written_words(pages: DataFrame) -> DataFrame:
    """``word, n``: how often paths and, if there is a column ``html``, page texts hold each word."""
    html = F.col("html").cast("string") if "html" in pages.columns else F.lit(None).cast("string")
    named = pages.select(F.col("url").cast("string").alias("_url"), html.alias("html"))
    host, path = host_and_path(F.col("_url"))
    texts = named.select(F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"), "html")
    return texts.mapInArrow(_count_written, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _runs(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(\p{L}+)"))


def split_hosts(hosts: DataFrame, written: DataFrame, unwanted: Sequence[str]) -> DataFrame:
    """``label, words``: every run of letters in the column ``host``, split into words by how often
    those are written."""
    seeds = F.explode(F.array(*map(F.lit, unwanted)) if unwanted else F.array().cast("array<string>"))
    seeded = written.unionByName(written.sparkSession.range(1).select(seeds.alias("word"), F.lit(UNWANTED_COUNT).cast("long").alias("n")))
    table = stored(seeded.groupBy("word").agg(F.sum("n").alias("n")), "written-words")
    total = (table.agg(F.sum("n")).first()[0] or 0) + 1

    @F.arrow_udf("array<string>")
    def words(labels: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([split_word(label, {w["word"]: math.log(w["n"] / total) for w in own}, -math.log(total) - 1)
                         for label, own in zip(labels.to_pylist(), known.to_pylist())], pa.list_(pa.string()))

    labels = known_words(hosts.select(F.explode(_runs("host")).alias("string")), table)
    return stored(labels.select(F.col("string").alias("label"), words("string", "known").alias("words")), "host-words")


def _words(urls: DataFrame, splits: DataFrame, tested: Sequence[str]) -> DataFrame:
    """``row, word`` for every word of an address, those of the host marked as such."""
    def untested(column: str, text: str) -> DataFrame:
        return urls.select("row", F.explode(_runs(column)).alias(text)).where(~F.col(text).isin([*tested]))

    hosts = untested("host", "label").join(splits, "label").select("row", F.explode("words").alias("word"))
    return hosts.select("row", F.concat(F.lit("host:"), "word").alias("word")).unionByName(untested("path", "word"))


def word_odds(judged: DataFrame, splits: DataFrame, tested: Sequence[str], unwanted: Sequence[str]) -> DataFrame:
    """``word, odds``: log odds of a blocked address for every word of the addresses that a rule has judged."""
    # a site with many pages is one example for each kind of path
    kinds = judged.where("verdict is not null").select("host", F.lower(F.regexp_replace("path", "[0-9]+", "0")).alias("path"), "verdict").distinct()
    kinds = stored(kinds.withColumn("row", F.monotonically_increasing_id()), "judged-addresses")
    counts = _words(kinds, splits, tested).join(kinds.select("row", "verdict"), "row").groupBy("word").agg(
        F.count_if(F.col("verdict") == "block").alias("blocked"), F.count_if(F.col("verdict") != "block").alias("other"))
    counts = stored(counts, "address-words")
    blocked, other = ((n or 0) + 1 for n in counts.agg(F.sum(F.col("blocked") + SMOOTHING), F.sum(F.col("other") + SMOOTHING)).first())
    seeds = counts.sparkSession.createDataFrame([("host:" + word, UNWANTED_COUNT, 0) for word in unwanted], counts.schema)
    own = counts.unionByName(seeds).groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("other").alias("other"))
    return own.select("word", (F.log((F.col("blocked") + SMOOTHING) / blocked) - F.log((F.col("other") + SMOOTHING) / other)).alias("odds"))


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule or else the model's.
    An address without words, such as a null one, gets what the rules decide more often.
    """
    judged = stored(judged_urls(pages, rules).withColumn("row", F.monotonically_increasing_id()), "judged-urls")
    tested = sorted({word for rule in rules for word in LETTERS.findall(rule)})
    splits = split_hosts(judged, written_words(pages), unwanted)
    n = {r["verdict"]: r["n"] for r in judged.groupBy("verdict").agg(F.count(F.lit(1)).alias("n")).collect()}
    prior = math.log((n.get("block", 0) + 1) / (n.get("allow", 0) + 1))

    open_urls = judged.where("verdict is null")
    scores = _words(open_urls.withColumn("path", F.lower("path")), splits, tested).join(word_odds(judged, splits, tested, unwanted), "word").groupBy("row").agg(F.sum("odds").alias("score"))
    guess = F.when(F.coalesce("score", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return judged.join(scores, "row", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"))
