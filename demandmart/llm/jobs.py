"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the corpus operators to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandmart.llm.byte_bpe import decode_ids, encode_texts
from demandmart.llm.exact_dedup import duplicate_groups
from demandmart.llm.jaccard_join import jaccard_components
from demandmart.llm.lexical_search import rank_documents
from demandmart.llm.mixing import mix_plan
from demandmart.llm.near_dedup import near_duplicate_groups
from demandmart.llm.secret_scan import scan_secrets
from demandmart.llm.substring_dedup import remove_repeated_passages
from demandmart.llm.token_counts import count_tokens
from demandmart.llm.toxicity import learn_toxicity, score_toxicity
from demandmart.llm.url_filter import filter_urls
from demandmart.llm.vector_search import top_k
from demandmart.llm.whitening import whiten_vectors

#: A text is toxic from this score on.
TOXIC = 0.7
#: Tokens that fit the context of a model.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out():
    """A third of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those cut because their passage appears earlier, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes of every document."""
    return mix_plan(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-identical documents that every document belongs to, and which one stays."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors most similar to every hundredth vector."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from labelled documents outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = learn_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document as a count and a digest, and a digest of what they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encode_texts(_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "ids")
    return decode_ids(encoded).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return duplicate_groups(_table(spark, data_dir, "documents"))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a model's context."""
    return count_tokens(_table(spark, data_dir, "documents")).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts per kind and where they are."""
    def spans(kept):
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(spans(base).cast("binary"), 256).alias("base_sha256"), spans("secrets").alias("spans"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    return filter_urls(_table(spark, data_dir, "pages"))


def document_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best, to find leaked test questions."""
    return rank_documents(_table(spark, data_dir, "benchmark"), _table(spark, data_dir, "documents"))


def whitened_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the four directions in which the distinct vectors vary most, scaled to unit variance."""
    return whiten_vectors(_table(spark, data_dir, "embeddings"))


def linked_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents joined with all others that share four fifths of their shingles, as connected groups."""
    return jaccard_components(_table(spark, data_dir, "documents"))
