"""What a stored page says: its own text without what its site repeats, what changed between two
scrapes, and the phrases that set an outlet apart."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.operators.links import WHITE_SPACE, clean_url, without_addresses
from demandmart.operators.pages import tokens

#: A block on so many pages of a site belongs to the site, not to the page.
SHARED_PAGES = 3
#: Bits of the table that a comparison of two versions holds at once.
TABLE_BITS = 1 << 26
#: Terms of the longest phrase, and pages of an outlet that must hold it.
PHRASE_TERMS, PHRASE_PAGES = 3, 3
_BLANK = " \\t\\n\\r\\f\\x0B"


def text_blocks(content: Column) -> Column:
    """Runs of lines that hold more than white space, in order."""
    inner = F.regexp_replace(F.regexp_replace(content, f"^[{_BLANK}]*\\n", ""), f"\\n[{_BLANK}]*\\z", "")
    return F.filter(F.split(inner, f"\\n[{_BLANK}]*\\n", -1), lambda block: block.rlike(f"[^{_BLANK}]"))


def page_blocks(pages: DataFrame) -> DataFrame:
    """``slug, url, source_name, site, blocks`` of each page; store it before :func:`main_texts`, which reads it three times."""
    site = F.regexp_extract(clean_url(F.col("url")), "^https?://([^/?]*)", 1)
    return pages.select("slug", "url", "source_name", site.alias("site"), text_blocks(F.col("content")).alias("blocks"))


def main_texts(blocks: DataFrame) -> DataFrame:
    """``slug, url, source_name, site, main_text, blocks_dropped``: each page without the blocks that
    several pages of its site share.  Blocks meet by digest, so long ones don't move to be counted."""
    def digest(block: Column) -> Column:
        return F.sha2(block.cast("binary"), 256)

    once = blocks.select("site", F.explode(F.array_distinct(F.transform("blocks", digest))).alias("digest"))
    shared = once.groupBy("site", "digest").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= SHARED_PAGES)
    each = blocks.select("slug", "site", F.posexplode("blocks").alias("at", "block")).withColumn("digest", digest(F.col("block")))
    own = each.join(shared, ["site", "digest"], "left_anti").groupBy("slug").agg(F.sort_array(F.collect_list(F.struct("at", "block"))).alias("own"))
    return blocks.join(own, "slug", "left").select(
        "slug", "url", "source_name", "site", F.coalesce(F.array_join("own.block", "\n\n"), F.lit("")).alias("main_text"),
        (F.size("blocks") - F.coalesce(F.size("own"), F.lit(0))).alias("blocks_dropped"))


def _shared_lengths(a: list, b: list) -> list[int]:
    """For every row of ``b``, one bit per row of ``a``: 0 where the longest common subsequence of the
    rows so far grows.  A whole row of the table is one addition of long integers."""
    masks: dict = {}
    for i, line in enumerate(a):
        masks[line] = masks.get(line, 0) | 1 << i
    full, state, rows = (1 << len(a)) - 1, (1 << len(a)) - 1, []
    for line in b:
        match = state & masks.get(line, 0)
        state = ((state + match) | (state - match)) & full
        rows.append(state)
    return rows


def common_lines(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of places of a longest common subsequence.  Long inputs are halved where the two halves
    share most, so that memory stays linear."""
    if not a or not b:
        return []
    if len(a) * len(b) > TABLE_BITS and len(b) > 1:
        half = len(b) // 2

        def gains(rows: list[int]) -> np.ndarray:
            bits = np.unpackbits(np.frombuffer(rows[-1].to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(a)]
            return np.concatenate([[0], np.cumsum(bits == 0)])

        cut = int(np.argmax(gains(_shared_lengths(a, b[:half])) + gains(_shared_lengths(a[::-1], b[half:][::-1]))[::-1]))
        return common_lines(a[:cut], b[:half]) + [(i + cut, j + half) for i, j in common_lines(a[cut:], b[half:])]
    rows, i, j, pairs = _shared_lengths(a, b), len(a), len(b), []
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def line_changes(before: str, after: str) -> list[dict]:
    """The fewest whole lines to remove from ``before`` and to add to get ``after``."""
    a, b = before.split("\n"), after.split("\n")
    # only lines that both versions hold can stay
    both = set(a) & set(b)
    left, right = ([i for i, line in enumerate(lines) if line in both] for lines in (a, b))
    kept = common_lines([a[i] for i in left], [b[j] for j in right])
    stay_a, stay_b = {left[i] for i, _ in kept}, {right[j] for _, j in kept}
    return [{"change": "removed", "line_no": i + 1, "line": line} for i, line in enumerate(a) if i not in stay_a] + [
        {"change": "added", "line_no": j + 1, "line": line} for j, line in enumerate(b) if j not in stay_b]


def version_changes(pages: DataFrame) -> DataFrame:
    """``url, version, scraped_at, lines_removed, lines_added, changes`` for every version of a page from
    its second on, against the one before."""
    line = pa.list_(pa.struct([("change", pa.string()), ("line_no", pa.int32()), ("line", pa.string())]))

    @F.arrow_udf("array<struct<change:string,line_no:int,line:string>>")
    def changes(before: pa.Array, after: pa.Array) -> pa.Array:
        return pa.array([line_changes(a.as_py(), b.as_py()) for a, b in zip(before, after)], line)

    order = Window.partitionBy("url").orderBy("scraped_at", "content")
    versions = pages.select("url", "scraped_at", "content").distinct().select(
        "url", "scraped_at", "content", F.row_number().over(order).alias("version"), F.lag("content").over(order).alias("before"))
    found = versions.where("version > 1").select("url", "version", "scraped_at", changes("before", "content").alias("changes"))

    def count(kind: str) -> Column:
        return F.size(F.filter("changes", lambda c: c["change"] == kind))

    return found.select("url", "version", "scraped_at", count("removed").alias("lines_removed"), count("added").alias("lines_added"), "changes")


def key_phrases(texts: DataFrame, k: int = 20) -> DataFrame:
    """``source, rank, phrase, documents, score``: phrases of up to three terms that an outlet's pages
    hold more often than all others, by log-likelihood ratio.  ``texts`` has ``source_name, main_text``."""
    terms = tokens(without_addresses(F.col("main_text")))
    docs = texts.where("main_text <> ''").select(F.struct(F.lower(F.trim("source_name", F.lit(WHITE_SPACE))).alias("source")).alias("of"), terms.alias("terms"))

    def phrases(length: int) -> Column:
        starts = F.when(F.size("terms") >= length, F.sequence(F.lit(1), F.size("terms") - length + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice("terms", at, length), " "))

    sizes = docs.groupBy("of").agg(F.count(F.lit(1)).alias("pages"))
    total = docs.count()
    held = docs.select("of", F.explode(F.array_distinct(F.concat(*map(phrases, range(1, PHRASE_TERMS + 1))))).alias("phrase"))
    counts = held.groupBy("phrase", "of").agg(F.count(F.lit(1)).alias("documents"))
    everywhere = counts.groupBy("phrase").agg(F.sum("documents").alias("anywhere"))
    found = counts.where(F.col("documents") >= PHRASE_PAGES).join(everywhere, "phrase").join(sizes, "of")
    own, others = F.col("pages"), total - F.col("pages")
    own_with, others_with, anywhere = F.col("documents"), F.col("anywhere") - F.col("documents"), F.col("anywhere")

    def part(seen: Column, share: Column, pages: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (share * pages / total))).otherwise(0.0)

    score = 2 * (part(own_with, anywhere, own) + part(others_with, anywhere, others)
                 + part(own - own_with, total - anywhere, own) + part(others - others_with, total - anywhere, others))
    best = Window.partitionBy("of").orderBy(F.desc("score"), "phrase")
    scored = found.where(own_with * others > others_with * own).select("of", "phrase", "documents", F.round(score, 6).alias("score"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("of.source", "rank", "phrase", "documents", "score")
