"""Scraped market pages: attempt classification, run and target reports, the page history,
the exported corpus and near-duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandmart.functions.text import code_points, resolve_text, url_slug
from demandmart.operators.minhash import minhash_udf

STATUS_LOADED, STATUS_EMPTY, STATUS_FAILED = "loaded", "empty", "failed"


def classify_attempts(results: DataFrame) -> DataFrame:
    """Add ``status`` ('failed' when an error is recorded, else 'empty' for empty text, else
    'loaded'), the resolved ``content`` of loaded attempts and their file ``slug``.

    The text is the markdown when non-empty, else the plain content; white space alone
    counts as text, and 'not found' pages are loaded like any other page.
    """
    text = resolve_text(F.col("markdown"), F.col("content"))
    status = (F.when(F.col("error").isNotNull(), F.lit(STATUS_FAILED))
              .when(text == F.lit(""), F.lit(STATUS_EMPTY)).otherwise(F.lit(STATUS_LOADED)))
    loaded = status == F.lit(STATUS_LOADED)
    return results.select(
        *[c for c in results.columns if c not in ("content",)],
        status.alias("status"), F.when(loaded, text).alias("resolved"),
        F.when(loaded, url_slug(F.col("url"))).alias("slug"),
    ).withColumnRenamed("resolved", "content")


def load_summary(attempts: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run: attempts, distinct targets, loaded / empty / failed counts and characters loaded."""
    st = F.col("status")
    return attempts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_distinct("target_id").alias("distinct_targets"),
        F.count_if(st == STATUS_LOADED).alias("loaded"), F.count_if(st == STATUS_EMPTY).alias("empty"),
        F.count_if(st == STATUS_FAILED).alias("failed"),
        F.coalesce(F.sum(F.when(st == STATUS_LOADED, code_points(F.col("content")))), F.lit(0)).cast("bigint")
        .alias("loaded_chars"),
    )


def run_target_outcome(attempts: DataFrame) -> DataFrame:
    """Final attempt of each target in each run (latest fetch, ties to the greatest fetch id),
    with the number of tries and whether any try loaded."""
    final = F.max(F.struct("scraped_at", "fetch_id", "status")).alias("_f")
    return attempts.groupBy("run_id", "target_id").agg(
        F.count(F.lit(1)).alias("tries"), final, F.max(F.col("status") == STATUS_LOADED).alias("ever_loaded")
    ).select("run_id", "target_id", "tries", F.col("_f.fetch_id").alias("final_fetch_id"),
             F.col("_f.status").alias("final_status"), "ever_loaded")


def target_coverage(targets: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per target: attempts, loads, the status of its latest attempt and its latest load.

    Attempts are reduced per target first, so the join sees one row per target on both sides.
    """
    loaded = F.col("status") == STATUS_LOADED
    per_target = attempts.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(loaded).alias("loaded"),
        F.max(F.struct("scraped_at", "fetch_id", "status")).alias("_last"),
        F.max(F.when(loaded, F.col("scraped_at"))).alias("last_loaded"),
    )
    joined = targets.select("target_id", "url").join(per_target, "target_id", "left")
    return joined.select(
        "target_id", "url", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"), F.col("_last.status").alias("last_status"),
        "last_loaded",
    )


def _lower_median(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Exact lower median (rank ceil(n / 2)) per group, from counts per distinct value, so a
    group's work is bounded by its number of distinct values, not its rows."""
    counts = values.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*by)
    ordered = w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.select("*", F.sum("_k").over(ordered).alias("_cum"), F.sum("_k").over(w).alias("_n"))
    return cum.where(F.col("_cum") >= F.ceil(F.col("_n") / 2)).groupBy(*by).agg(F.min(value).alias("median"))


def source_health(attempts: DataFrame, short_chars: int = 300) -> DataFrame:
    """Per outlet: attempts by status, very short loaded pages and the lower median length."""
    st = F.col("status")
    loaded = st == STATUS_LOADED
    counts = attempts.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(loaded).alias("loaded"),
        F.count_if(st == STATUS_EMPTY).alias("empty"), F.count_if(st == STATUS_FAILED).alias("failed"),
        F.count_if(loaded & (code_points(F.trim(F.col("content"), F.lit(" \t\n\r\f\u000b"))) < short_chars))
        .alias("short_pages"),
    )
    lengths = attempts.where(loaded).select("source_name", code_points(F.col("content")).alias("_len"))
    med = _lower_median(lengths, ["source_name"], "_len")
    return counts.join(med, counts["source_name"].eqNullSafe(med["source_name"]), "left").select(
        counts["source_name"], "attempts", "loaded", "empty", "failed", "short_pages",
        F.col("median").cast("bigint").alias("median_chars"),
    )


def orphan_fetch_results(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Results whose target is missing ('missing_target') or whose url differs from the
    target's url ('url_mismatch')."""
    t = targets.select(F.col("target_id").alias("_tid"), F.col("url").alias("_turl"))
    joined = results.select("fetch_id", "target_id", "url").join(t, F.col("target_id") == F.col("_tid"), "left")
    reason = (F.when(F.col("_tid").isNull(), F.lit("missing_target"))
              .when(~F.col("url").eqNullSafe(F.col("_turl")), F.lit("url_mismatch")))
    return joined.select("fetch_id", "target_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_history_dedup(history: DataFrame) -> DataFrame:
    """One row per scrape: rows appended twice by reruns collapse, keeping the first load."""
    return history.groupBy("url", "source_name", "content", "scraped_at").agg(F.min("_loaded_at").alias("_loaded_at"))


def pages_by_source(history: DataFrame) -> DataFrame:
    return history.groupBy("source_name").agg(F.count(F.lit(1)).alias("pages"), F.min("scraped_at").alias("first_scraped"))


def content_change_history(scrapes: DataFrame, block: str = "day") -> DataFrame:
    """Per url: scrapes, distinct contents, content changes between consecutive scrapes
    (by time, then content) and the first and last scrape time.

    Changes are counted in two levels so a URL with a huge history never sits in one task:
    consecutive pairs inside each (url, ``block`` of scrape time) are compared with a window
    over that block, and each block's first scrape is compared with the previous block's
    last one through a window over one summary row per block.
    """
    blk = F.date_trunc(block, F.col("scraped_at")).alias("_blk")
    rows = scrapes.select("url", "content", "scraped_at", blk)
    inner_prev = F.lag("content", 1).over(Window.partitionBy("url", "_blk").orderBy("scraped_at", "content"))
    flagged = rows.select("*", (inner_prev.isNotNull() & (inner_prev != F.col("content"))).cast("int").alias("_chg"))
    blocks = flagged.groupBy("url", "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_chg").alias("_inner"),
        F.min(F.struct("scraped_at", "content")).alias("_first"), F.max(F.struct("scraped_at", "content")).alias("_last"),
    )
    prev_last = F.lag("_last", 1).over(Window.partitionBy("url").orderBy("_blk"))
    joined = blocks.select("*", (prev_last.isNotNull() & (prev_last["content"] != F.col("_first.content")))
                           .cast("int").alias("_edge"))
    per_url = joined.groupBy("url").agg(
        F.sum("_n").alias("scrapes"), (F.sum("_inner") + F.sum("_edge")).cast("bigint").alias("changes"),
        F.min("_first.scraped_at").alias("first_scraped"), F.max("_last.scraped_at").alias("last_scraped"),
    )
    distinct = scrapes.groupBy("url").agg(F.count_distinct("content").alias("distinct_contents"))
    return per_url.join(distinct, "url").select("url", F.col("scrapes").cast("bigint").alias("scrapes"),
                                                "distinct_contents", "changes", "first_scraped", "last_scraped")


def corpus_index(history: DataFrame) -> DataFrame:
    """One entry per exported file slug: the winning scrape and how many history rows share
    the slug."""
    from demandmart.sources.storage import latest_per_slug

    return latest_per_slug(history).select("slug", "url", "source_name", "scraped_at",
                                           code_points(F.col("content")).alias("n_chars"), "versions")


# --- near duplicates -------------------------------------------------------------------

TOKEN_PATTERN = "[\\p{L}\\p{Nd}]+"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, each then lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def shingles(token_col: str, k: int = 5) -> Column:
    """Distinct runs of ``k`` consecutive tokens of an array column (NULL below k tokens).

    Takes a column name so the tokens are computed once per row, not once per shingle.
    """
    t = F.col(token_col)
    n = F.size(t)
    runs = F.transform(F.sequence(F.lit(1), n - F.lit(k - 1)), lambda i: F.array_join(F.slice(t, i, k), " "))
    return F.when(n >= k, F.array_distinct(runs))


def page_shingles(history: DataFrame, k: int = 5) -> DataFrame:
    """(url, sh, set_id): the shingle set of each URL's latest content (ties to the greatest
    content) and a hash identifying identical sets; pages with fewer than ``k`` tokens are
    left out."""
    latest = history.groupBy("url").agg(F.max(F.struct("scraped_at", "content")).alias("_l"))
    tokenized = latest.select("url", tokens(F.col("_l.content")).alias("_t"))
    # Filter on the token count, never on the shingle column: a filter on it would be
    # pushed below the projection and repeat the tokenisation inside the shingle lambda.
    pages = tokenized.where(F.size("_t") >= k).select("url", shingles("_t", k).alias("sh"))
    return pages.withColumn("set_id", F.xxhash64(F.array_sort("sh")))


#: Members of one group that a task pairs with as many others at most.
PAIR_BLOCK = 2_000


def _pairs_within(members: DataFrame, group: Sequence[str], member: str, block: int = PAIR_BLOCK) -> DataFrame:
    """``x < y`` for all pairs of members of each group.

    A large group is cut into blocks and every pair of blocks has its own join key, so no task
    gets a whole hot group; groups of one are left out before the join.
    """
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    sized = members.select(*group, member).join(sizes, [*group]).withColumn("_blocks", F.ceil(F.col("_size") / block))
    own, every = F.pmod(F.xxhash64(member), F.col("_blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    left = sized.select(*group, F.col(member).alias("x"), own.alias("_i"), every.alias("_j"))
    right = sized.select(*group, F.col(member).alias("y"), every.alias("_i"), own.alias("_j"))
    return left.join(right, [*group, "_i", "_j"]).where("x < y").select(*group, "x", "y")


def near_duplicate_pairs(pages: DataFrame, bands: int = 16, rows: int = 6, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of URLs from :func:`page_shingles` rows with Jaccard similarity of at least
    ``min_similarity`` and the exact similarity.

    Pages with identical shingle sets are collapsed into one representative, so mirrored
    and generic pages do not flood the buckets.  Representatives get a MinHash signature
    of ``bands * rows`` values (:func:`minhash_udf`); pages sharing a band are candidates
    (with 16 bands of 6 rows a pair at 0.9 is missed with probability below 1e-5), and
    every candidate's similarity is computed exactly from the shingle sets.  URL pairs
    within one identical set have similarity 1.
    """
    groups = pages.groupBy("set_id").agg(F.first("sh").alias("sh"))
    hashed = groups.select("set_id", F.transform("sh", lambda s: F.xxhash64(s)).alias("_h"))
    signed = hashed.select("set_id", minhash_udf(bands * rows)(F.col("_h")).alias("_sig"))
    band_keys = signed.select(
        "set_id",
        F.posexplode(F.array(*[F.xxhash64(F.slice("_sig", b * rows + 1, rows)) for b in range(bands)])).alias("band", "bucket"),
    )
    cand = _pairs_within(band_keys, ["band", "bucket"], "set_id").select("x", "y").distinct()
    sx = groups.select(F.col("set_id").alias("x"), F.col("sh").alias("sx"))
    sy = groups.select(F.col("set_id").alias("y"), F.col("sh").alias("sy"))
    inter = F.size(F.array_intersect("sx", "sy"))
    sim = inter / (F.size("sx") + F.size("sy") - inter)
    set_pairs = cand.join(sx, "x").join(sy, "y").select("x", "y", sim.alias("similarity")).where(
        F.col("similarity") >= min_similarity)
    ma = pages.select(F.col("set_id").alias("x"), F.col("url").alias("ua"))
    mb = pages.select(F.col("set_id").alias("y"), F.col("url").alias("ub"))
    across = set_pairs.join(ma, "x").join(mb, "y").select("ua", "ub", "similarity")
    within = _pairs_within(pages, ["set_id"], "url").select(F.col("x").alias("ua"), F.col("y").alias("ub"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within).select(F.least("ua", "ub").alias("url_a"), F.greatest("ua", "ub").alias("url_b"), "similarity")


def near_duplicate_pages(history: DataFrame, k: int = 5, bands: int = 16, rows: int = 6,
                         min_similarity: float = 0.8) -> DataFrame:
    """Near-duplicate URL pairs of the page history (see :func:`near_duplicate_pairs`)."""
    return near_duplicate_pairs(page_shingles(history, k), bands, rows, min_similarity)


# --- HTML to markdown --------------------------------------------------------------------

# Named character references decoded after tags are removed (ampersand last).
HTML_ENTITIES = (
    ("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
    ("&copy;", "\u00a9"), ("&middot;", "\u00b7"), ("&mdash;", "\u2014"), ("&ndash;", "\u2013"),
    ("&hellip;", "\u2026"), ("&amp;", "&"),
)


def html_to_markdown(html: Column) -> Column:
    """Convert an HTML page to markdown with a chain of built-in regular expressions.

    Head, scripts, styles and comments are dropped; headings, links, list items, bold text,
    paragraphs and line breaks become markdown; other tags are stripped and common
    entities decoded.  Unclosed tags are tolerated.
    """
    x = html
    flags = "(?is)"
    for pat in ("<!--.*?-->", "<head\\b.*?</head\\s*>", "<script\\b.*?</script\\s*>", "<style\\b.*?</style\\s*>"):
        x = F.regexp_replace(x, flags + pat, "")
    for level in range(6, 0, -1):
        x = F.regexp_replace(x, f"{flags}<h{level}\\b[^>]*>(.*?)</h{level}\\s*>", "\n\n" + "#" * level + " $1\n\n")
    x = F.regexp_replace(x, flags + "<a\\b[^>]*?href\\s*=\\s*[\"']([^\"']*)[\"'][^>]*>(.*?)</a\\s*>", "[$2]($1)")
    x = F.regexp_replace(x, flags + "<li\\b[^>]*>", "\n- ")
    x = F.regexp_replace(x, flags + "</?(b|strong)\\b[^>]*>", "**")
    x = F.regexp_replace(x, flags + "</?(em|i)\\b[^>]*>", "_")
    x = F.regexp_replace(x, flags + "<br\\s*/?>", "\n")
    x = F.regexp_replace(x, flags + "</?(p|div|article|section|ul|ol|nav|footer|header|main|body|html)\\b[^>]*>", "\n\n")
    x = F.regexp_replace(x, flags + "<[^>]*>", "")
    for ent, ch in HTML_ENTITIES:
        x = F.replace(x, F.lit(ent), F.lit(ch))
    x = F.regexp_replace(x, "[ \\t]+\n", "\n")
    x = F.regexp_replace(x, "\n{3,}", "\n\n")
    return F.trim(x, F.lit(" \n\t\r"))
