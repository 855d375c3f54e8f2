"""A 'not found' page classifier trained on reviewed fetches.

Features come only from the page itself: hashed word and character-trigram counts of the
resolved text (TF-IDF), hashed tokens of the URL and the outlet, and the page's length and
line count on a log scale.  A logistic regression turns them into a probability.  Training
and scoring are Spark ML stages, so both scale with the number of pages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FEATURES = 1 << 14
URL_FEATURES = 1 << 12


def page_features(pages: DataFrame) -> DataFrame:
    """Columns the model reads: text, url and outlet tokens and two length measures."""
    text = F.coalesce(F.col("content"), F.lit(""))
    return pages.select(
        "*",
        text.alias("_text"),
        F.concat_ws(" ", F.coalesce(F.col("url"), F.lit("")), F.coalesce(F.col("source_name"), F.lit(""))).alias("_where"),
        F.log1p(F.char_length(text)).alias("_log_chars"),
        F.log1p(F.size(F.split(text, "\n"))).alias("_log_lines"),
    )


def _stages():
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{Nd}]+", toLowercase=True)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    tf_words = HashingTF(inputCol="_words", outputCol="_tf_words", numFeatures=TEXT_FEATURES)
    tf_bigrams = HashingTF(inputCol="_bigrams", outputCol="_tf_bigrams", numFeatures=TEXT_FEATURES)
    idf_words = IDF(inputCol="_tf_words", outputCol="_idf_words", minDocFreq=1)
    idf_bigrams = IDF(inputCol="_tf_bigrams", outputCol="_idf_bigrams", minDocFreq=1)
    where = RegexTokenizer(inputCol="_where", outputCol="_where_tokens", pattern="[^a-zA-Z0-9]+", toLowercase=True)
    tf_where = HashingTF(inputCol="_where_tokens", outputCol="_tf_where", numFeatures=URL_FEATURES)
    assemble = VectorAssembler(inputCols=["_idf_words", "_idf_bigrams", "_tf_where", "_log_chars", "_log_lines"],
                               outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.02, tol=1e-5,
                               elasticNetParam=0.0, standardization=True)
    return [words, bigrams, tf_words, tf_bigrams, idf_words, idf_bigrams, where, tf_where, assemble, model]


def train_not_found_model(labelled: DataFrame) -> PipelineModel:
    """Fit on loaded pages with a 0/1 ``is_not_found`` label."""
    data = page_features(labelled).withColumn("label", F.col("is_not_found").cast("double"))
    return Pipeline(stages=_stages()).fit(data)


def score_pages(model: PipelineModel, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``p_not_found`` and ``predicted`` (1 when the probability reaches ``threshold``)."""
    scored = model.transform(page_features(pages))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select("fetch_id", p.alias("p_not_found"), (p >= threshold).cast("int").alias("predicted"))


def cross_validated_agreement(labelled: DataFrame, folds: int = 5, seed: int = 11) -> float:
    """Share of labelled pages whose out-of-fold prediction equals the label; folds are
    assigned by a hash of ``fetch_id`` so each fetch sits in exactly one fold."""
    fold = F.pmod(F.xxhash64(F.col("fetch_id"), F.lit(seed)), F.lit(folds))
    data = labelled.withColumn("_fold", fold).cache()
    agree = total = 0
    for k in range(folds):
        train, test = data.where(F.col("_fold") != k), data.where(F.col("_fold") == k)
        model = train_not_found_model(train)
        res = score_pages(model, test).join(test.select("fetch_id", "is_not_found"), "fetch_id").agg(
            F.count_if(F.col("predicted") == F.col("is_not_found")).alias("ok"), F.count(F.lit(1)).alias("n")).first()
        agree += res["ok"]
        total += res["n"]
    data.unpersist()
    return agree / total if total else float("nan")
