"""Links in stored pages, and pages worth fetching that no target covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\f\x0b"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: An image up to its address, or else a link: group 1 is what follows up to white space, empty
#: for images.  The look-ahead leaves that text to be searched for further links.
LINK_PATTERN = r"!\[[^\[\]]*+\]\(|\]\((?=([^ \t\n\r\f\x0B]*))"


def _address(run: Column) -> Column:
    """The text before the first ')' that no '(' in it opens."""
    start = F.struct(F.lit(0).alias("open"), F.lit(0).alias("length"), F.lit(False).alias("ended"))

    def add(state: Column, part: Column) -> Column:
        opened = state["open"] + F.length(part) - F.length(F.replace(part, F.lit("("), F.lit("")))
        ended = opened == 0
        length = state["length"] + F.length(part) + F.when(ended, 0).otherwise(1)
        return F.when(state["ended"], state).otherwise(
            F.struct((opened - 1).alias("open"), length.alias("length"), ended.alias("ended")))

    length = F.aggregate(F.split(run, r"\)", -1), start, add, lambda state: state["length"])
    return F.when(run.contains(")"), F.substring(run, F.lit(1), length)).otherwise(run)


def without_addresses(text: Column) -> Column:
    """``text`` without the addresses of its links and images."""
    def rest(part: Column, i: Column) -> Column:
        address = _address(F.regexp_extract(part, r"^[^ \t\n\r\f\x0B]*", 0))
        return F.when(i == 0, part).otherwise(F.substring(part, F.length(address) + 1, F.length(part)))

    return F.array_join(F.transform(F.split(text, r"\]\(", -1), rest), "](")


def clean_url(url: Column) -> Column:
    """Trim white space, drop the fragment, and lower-case scheme and host."""
    bare = F.regexp_replace(F.trim(url, F.lit(WHITE_SPACE)), "(?s)#.*", "")
    site = F.regexp_extract(bare, "^(?i:https?://)[^/?]*", 0)
    return F.concat(F.translate(site, _UPPER, _LOWER), F.substring(bare, F.length(site) + 1, F.length(bare)))


def page_links(pages: DataFrame) -> DataFrame:
    """``page, link, scraped_at`` for each distinct web address that a stored page links to; addresses
    that start with one '/' belong to the page's own site."""
    found = pages.select(F.col("url").alias("page"), "scraped_at", F.explode(F.array_distinct(
        F.regexp_extract_all("content", F.lit(LINK_PATTERN), 1))).alias("_run")).where("_run <> ''")
    link = found.withColumn("_link", clean_url(_address(F.col("_run"))))
    site = F.regexp_extract(clean_url(F.col("page")), "^https?://[^/?]+", 0)
    full = (F.when(F.col("_link").rlike("^https?://"), F.col("_link"))
            .when(F.col("_link").rlike("^/(?!/)") & (site != ""), F.concat(site, F.col("_link"))))
    return link.select("page", full.alias("link"), "scraped_at").where("link is not null")


def uncovered_links(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Linked addresses that equal no target's, with the number of pages that link there and the
    first scrape that shows it."""
    per_page = page_links(pages).groupBy("link", "page").agg(F.min("scraped_at").alias("first_seen"))
    links = per_page.groupBy(F.col("link").alias("url")).agg(
        F.count("page").alias("linking_pages"), F.min("first_seen").alias("first_seen"))
    return links.join(targets.select(clean_url(F.col("url")).alias("url")), "url", "left_anti")
