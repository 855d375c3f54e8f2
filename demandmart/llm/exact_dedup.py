"""Exact duplicates with heavy hitters resolved apart from the rest.

A frequent-items sketch (Misra-Gries counters) proposes the texts that could hold a large
share of the rows.  Their true counts and winners are computed and broadcast, a few rows at
most, so the copies of a very common text are settled where they are read.  The digests of
all other texts take an ordinary shuffle.  Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandmart.llm.common import stored

#: Counters of the sketch: every text with more than about 1/1000 of the rows is proposed.
COUNTERS = 4096
#: Proposed texts at most; with 32-byte digests the broadcast table stays below 100 KB.
HEAVY = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of each whole text (null counts as empty) and a row number that
    tells repeated rows apart, stored once."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(digest).alias("digest"),
                    F.monotonically_increasing_id().alias("row_no")),
        "text-digests",
    )


def _winner():
    """Greatest id stays, null ids last; of rows that repeat an id, the first one."""
    return F.max(F.struct("doc_id", (-F.col("row_no")).alias("order"))).alias("best"), F.count(F.lit(1)).alias("group_size")


def resolve_copies(digests: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, row_no, digest, keep_id, group_size, kept``.

    Of equal digests the row with the greatest ``doc_id`` is kept; exactly one row of a group
    is kept even where rows repeat an id.  An empty input gives an empty result.
    """
    # the sketch takes strings of bounded length; the digest is one
    sketch = digests.agg(F.expr(f"approx_top_k(hex(digest), {HEAVY}, {COUNTERS})").alias("top"))
    proposed = sketch.select(F.explode("top").alias("t")).select(F.unhex(F.col("t.item")).alias("digest"))
    heavy = (digests.join(F.broadcast(proposed), "digest", "left_semi")
             .groupBy("digest").agg(*_winner()))
    heavy = stored(heavy, "frequent-texts")
    marked = digests.join(F.broadcast(heavy), "digest", "left")
    settled = marked.where("group_size is not null")
    rest = marked.where("group_size is null").drop("best", "group_size")
    rest = rest.join(rest.groupBy("digest").agg(*_winner()), "digest")
    return settled.unionByName(rest).select(
        "doc_id", "row_no", "digest", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == -F.col("best.order")).alias("kept"),
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its group's survivor and size, and whether the row itself stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Null and empty texts are one
    group.  Other columns of ``docs`` are ignored.
    """
    return resolve_copies(text_digests(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``duplicate_groups`` keeps, with all their columns.

    Rows that repeat both id and text are reduced to one.  The dropped ids, not the texts, are
    what the join needs; Spark broadcasts them only if their measured size allows it.
    """
    rows = stored(resolve_copies(text_digests(docs)), "copy-groups")
    keys = [F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")]
    repeated = F.max(F.col("kept").cast("int")).alias("stays"), F.count(F.lit(1)).alias("rows")
    affected = (rows.where("group_size > 1").groupBy(*keys).agg(*repeated)
                .where("stays = 0 or rows > 1"))
    whole = docs.select(F.struct("*").alias("doc"))
    digest = F.unhex(F.sha2(F.coalesce(F.col("doc.text"), F.lit("")).cast("binary"), 256))
    marked = whole.join(affected, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("_id")) & (digest == F.col("_digest")), "left")
    single = marked.where("stays is null").select("doc.*")
    once = marked.where("stays = 1").groupBy("_id", "_digest").agg(F.first("doc").alias("doc")).select("doc.*")
    return single.unionByName(once)
