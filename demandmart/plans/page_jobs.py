"""Jobs over scrape results, the page history and raw HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.functions.text import url_slug
from demandmart.operators import pages as P
from demandmart.operators.link_rank import link_graph, rank_links
from demandmart.operators.links import uncovered_links
from demandmart.operators.page_text import key_phrases, main_texts, page_blocks, version_changes
from demandmart.operators.search import page_terms, search_pages
from demandmart.plans.common import materialize
from demandmart.session import new_work_folder
from demandmart.sources.storage import append_history, export_markdown, latest_per_slug, new_version_name
from demandmart.sources.tables import scan_table

ATTEMPT_COLUMNS = ("fetch_id", "run_id", "url", "source_name", "status", "content", "slug", "scraped_at")


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.classify_attempts(scan_table(spark, data_dir, "scrape_results"))


def publish_pages(spark: SparkSession, loaded: DataFrame, root: str, loaded_at=None) -> None:
    """Append loaded pages to the history under ``root`` and write one markdown file for each slug
    among them, from its winning row in the whole history.

    Times and urls alone tell which rows win.  Texts are read only from the load dates that hold
    winners, usually just this one.
    """
    stamp = loaded_at or spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]
    append_history(loaded.select("url", "source_name", "content", "scraped_at"), f"{root}/raw_pages", stamp)
    history = spark.read.parquet(f"{root}/raw_pages").withColumn("_slug", url_slug(F.col("url")))
    touched = loaded.select(url_slug(F.col("url")).alias("_slug")).distinct()
    rows = history.select("_slug", "url", "scraped_at", "_load_date").join(touched, "_slug", "left_semi")
    newest = rows.groupBy("_slug").agg(F.max(F.struct("scraped_at", "url")).alias("w")).select("_slug", "w.*")
    dates = [r[0] for r in rows.join(newest, ["_slug", "url", "scraped_at"]).select("_load_date").distinct().collect()]
    winners = history.where(F.col("_load_date").isin(dates)).join(newest, ["_slug", "url", "scraped_at"], "left_semi")
    export_markdown(winners, f"{root}/corpus").write.mode("append").parquet(f"{root}/manifests")


def ingest_pages_job(spark: SparkSession, data_dir: str, root: str | None = None, loaded_at=None) -> DataFrame:
    """Classify every fetch attempt, append loaded pages to the page history, export one
    markdown file per slug touched by this load, and store a per-run load report.

    The classified attempts of each run are stored once, in their own folder, and read
    back, so the sinks never re-run the classification.  History rows are appended before files are written; files are
    exported for the slugs of this load, each from its winning history row.  Running again
    into the same ``root`` appends the pages again (the history is append-only) and
    rewrites the same files.
    """
    root = root or new_work_folder(spark, "ingest")
    classified = attempts(spark, data_dir).select(*ATTEMPT_COLUMNS, "target_id")
    attempts_path = f"{root}/attempts/{new_version_name()}"
    classified.write.parquet(attempts_path)
    stored = spark.read.parquet(attempts_path)
    publish_pages(spark, stored.where(F.col("status") == P.STATUS_LOADED), root, loaded_at)
    P.load_summary(stored).write.mode("append").parquet(f"{root}/load_reports")
    return stored.select(*ATTEMPT_COLUMNS)


def export_markdown_manifest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the page history as one markdown file per slug; returns the stored manifest."""
    root = root or new_work_folder(spark, "corpus_export")
    history = scan_table(spark, data_dir, "raw_pages")
    export_markdown(history, f"{root}/corpus").write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def url_slug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = scan_table(spark, data_dir, "scrape_targets")
    return targets.select("target_id", "url", url_slug(F.col("url")).alias("slug"))


def html_to_markdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = scan_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", P.html_to_markdown(F.col("html")).alias("markdown"))


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.load_summary(attempts(spark, data_dir))


def run_target_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.run_target_outcome(attempts(spark, data_dir))


def target_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.target_coverage(scan_table(spark, data_dir, "scrape_targets"), attempts(spark, data_dir))


def source_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.source_health(attempts(spark, data_dir))


def orphan_fetch_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.orphan_fetch_results(scan_table(spark, data_dir, "scrape_results"),
                                  scan_table(spark, data_dir, "scrape_targets"))


def page_history_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_history_dedup(scan_table(spark, data_dir, "raw_pages")).select(
        "url", "source_name", "content", "scraped_at", "_loaded_at")


def pages_by_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pages_by_source(scan_table(spark, data_dir, "raw_pages"))


def content_change_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.content_change_history(P.page_history_dedup(scan_table(spark, data_dir, "raw_pages")))


def corpus_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.corpus_index(scan_table(spark, data_dir, "raw_pages"))


def discover_scrape_targets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that stored pages link to and that no target covers yet."""
    return uncovered_links(scan_table(spark, data_dir, "raw_pages"), scan_table(spark, data_dir, "scrape_targets"))


def knowledge_base_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five stored pages that match each question best."""
    pages = page_terms(latest_per_slug(scan_table(spark, data_dir, "raw_pages")))
    return search_pages(materialize(spark, pages, "page_terms"), scan_table(spark, data_dir, "kb_questions"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_texts(materialize(spark, page_blocks(latest_per_slug(scan_table(spark, data_dir, "raw_pages"))), "page_blocks"))


def page_main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's own text, without menus, footers and notices that its site repeats."""
    return page_texts(spark, data_dir).select("slug", "url", "site", "main_text", "blocks_dropped")


def page_version_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that changed on a page between two successive scrapes."""
    return version_changes(scan_table(spark, data_dir, "raw_pages"))


def page_link_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the stored pages lead to most, to decide what to scrape and read first."""
    return rank_links(*link_graph(scan_table(spark, data_dir, "raw_pages")), store=lambda df, name: materialize(spark, df, name))


def source_key_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases that set each outlet apart from the others."""
    return key_phrases(materialize(spark, page_texts(spark, data_dir), "page_texts"))


def near_duplicate_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate URL pairs; the shingle sets are stored once and feed every later step."""
    shingled = materialize(spark, P.page_shingles(scan_table(spark, data_dir, "raw_pages")), "page_shingles")
    return P.near_duplicate_pairs(shingled)

