"""Full-text search over stored pages, ranked by BM25.

All questions meet all pages, block by block: a task scores one block of pages and keeps each
question's best, so what is shuffled grows with pages and questions, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandmart.operators.pages import tokens

#: Usual BM25 settings: saturation of repeated terms, and weight of a page's length.
K1, B = 1.2, 0.75
#: Pages of one block, questions scored at once, and term weights added up at once.
PAGE_BLOCK, QUESTION_BLOCK, ADDED = 2048, 256, 1 << 20

_FOUND = pa.schema([("question_id", pa.int64()), ("slug", pa.string()), ("url", pa.string()), ("score", pa.float64())])


def page_terms(pages: DataFrame) -> DataFrame:
    """``slug, url, terms`` of each page; store it before searching, as it is read three times."""
    return pages.select("slug", "url", tokens(F.col("content")).alias("terms"))


def _block_best(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best pages of a block for every question; ``weights`` has a row per page and term."""
    def best(weights: pa.Table, asked: pa.Table) -> pa.Table:
        if not weights.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        # pages are numbered in the order of ties
        weights = weights.take(pc.sort_indices(weights, [("slug", "ascending"), ("url", "ascending")], null_placement="at_start"))
        heads = np.arange(len(weights)) == 0
        for name in ("slug", "url"):
            heads[1:] |= np.diff(pa.chunked_array([weights.column(name).combine_chunks().dictionary_encode("encode").indices]).to_numpy()) != 0
        first_row, page = np.flatnonzero(heads), np.cumsum(heads) - 1
        terms = weights.column("term").combine_chunks().dictionary_encode()
        code = terms.indices.to_numpy()
        order = np.argsort(code, kind="stable")
        page, value = page[order], weights.column("weight").to_numpy()[order]
        many = np.bincount(code, minlength=len(terms.dictionary))
        begin = np.cumsum(many) - many

        lists = asked.column("terms").combine_chunks()
        wanted = pc.index_in(lists.flatten(), terms.dictionary).fill_null(-1).to_numpy()
        question = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        question, wanted = question[wanted >= 0], wanted[wanted >= 0]
        rows, pages, found = [], [], []
        for a in range(0, len(lists), QUESTION_BLOCK):
            own = slice(*np.searchsorted(question, [a, a + QUESTION_BLOCK]))
            scores = np.zeros(min(QUESTION_BLOCK, len(lists) - a) * len(first_row))
            for part in np.array_split(np.arange(own.start, own.stop), many[wanted[own]].sum() // ADDED + 1):
                n = many[wanted[part]]
                at = np.arange(n.sum()) + np.repeat(begin[wanted[part]] - (np.cumsum(n) - n), n)
                scores += np.bincount(np.repeat(question[part] - a, n) * len(first_row) + page[at], value[at], len(scores))
            scores = scores.reshape(-1, len(first_row)).round(6)
            least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(len(scores))
            row, column = np.nonzero((scores >= least[:, None]) & (scores > 0))
            best_first = np.lexsort((column, -scores[row, column], row))
            row, column = row[best_first], column[best_first]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            rows.append(row[kept] + a)
            pages.append(first_row[column[kept]])
            found.append(scores[row[kept], column[kept]])
        pages = np.concatenate(pages)
        return pa.Table.from_arrays([asked.column("question_id").take(np.concatenate(rows)), weights.column("slug").take(pages),
                                     weights.column("url").take(pages), pa.array(np.concatenate(found))], schema=_FOUND)

    return best


def search_pages(indexed: DataFrame, questions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pages of :func:`page_terms` that match each question best.

    Only terms that some question has leave the pages, and they are counted per page before they
    are shuffled.  Ties go to the smaller slug; questions that match nothing give no row.
    """
    size = indexed.agg(F.count(F.lit(1)).alias("pages"), F.avg(F.size("terms")).alias("length")).first()
    asked = questions.select(F.col("question_id").cast("long").alias("question_id"), F.array_distinct(tokens(F.col("question"))).alias("terms")).where(F.size("terms") > 0)
    found = indexed.select("slug", "url", F.size("terms").alias("length"), F.explode("terms").alias("term")).join(
        asked.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
    counts = found.groupBy("term", "slug", "url", "length").agg(F.count(F.lit(1)).alias("tf"))
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(size["pages"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damping = K1 * (1 - B + B * F.col("length") / F.lit(size["length"]))
    weights = counts.join(spread, "term").select("term", "slug", "url", (rarity * (K1 + 1) * F.col("tf") / (F.col("tf") + damping)).alias("weight"))
    blocks = -(-size["pages"] // PAGE_BLOCK) or 1
    placed = weights.withColumn("block", F.pmod(F.xxhash64("slug", "url"), F.lit(blocks)))
    whole = asked.groupBy("question_id").agg(F.flatten(F.collect_list("terms")).alias("terms"))
    sent = whole.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    keep = _block_best(k)
    scores = placed.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(
        lambda pages, some: keep(pages, some), "question_id long, slug string, url string, score double")
    best = Window.partitionBy("question_id").orderBy(F.desc("score"), "slug")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "question_id", "rank", "slug", "url", "score")
