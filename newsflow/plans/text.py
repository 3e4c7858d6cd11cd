"""Text cleaning jobs over prediction requests and cleansed articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.functions import text as tf
from newsflow.operators.text import TextCleaner, text_features
from newsflow.plans.articles import cleansed_articles

# Accuracy of the quantile sketch: its rank error is at most n / accuracy.
LENGTH_QUANTILE_ACCURACY = 1000


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct request id (retried copies are equal)."""
    return read_table(spark, base_dir, "prediction_requests").dropDuplicates(["request_id"])


def cleaner_for(spark: SparkSession, base_dir: str, lexicon: bool = True) -> TextCleaner:
    return TextCleaner.from_tables(read_table(spark, base_dir, "stop_words"),
                                   read_table(spark, base_dir, "verb_forms"),
                                   read_table(spark, base_dir, "sentiment_words") if lexicon else None)


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(spark, base_dir).select("request_id", tf.normalize_text(F.col("search_text")).alias("normalized"))


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests(spark, base_dir).select(
        "request_id", tf.tokenize(tf.normalize_text(F.col("search_text"))).alias("tokens"))


def filter_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaner = TextCleaner.from_tables(read_table(spark, base_dir, "stop_words"))
    return requests(spark, base_dir).select("request_id", cleaner.kept(F.col("search_text")).alias("kept"))


def lemmatize_verbs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct kept token of the requests with its verb lemma."""
    cleaner = cleaner_for(spark, base_dir, lexicon=False)
    vocab = (requests(spark, base_dir).select(F.explode_outer(cleaner.kept(F.col("search_text"))).alias("token"))
             .where(F.col("token").isNotNull()).distinct())
    return vocab.select("token", cleaner.lemma(F.col("token")).alias("lemma"))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaner = cleaner_for(spark, base_dir, lexicon=False)
    return requests(spark, base_dir).select("request_id", cleaner.clean(F.col("search_text")).alias("clean"))


def sentiment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaner = cleaner_for(spark, base_dir)
    staged = requests(spark, base_dir).select("request_id", cleaner.clean_tokens(F.col("search_text")).alias("t"))
    scores = cleaner.sentiment(F.col("t"))
    return staged.select("request_id", scores["polarity"].alias("polarity"),
                         scores["subjectivity"].alias("subjectivity"))


def lexical_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned tokens per raw white-space token; 0 for blank text."""
    cleaner = cleaner_for(spark, base_dir, lexicon=False)
    text = F.col("search_text")
    distinct = F.size(F.array_distinct(cleaner.clean_tokens(text)))
    raw = tf.raw_token_count(text)
    value = F.when(text.isNull(), F.lit(None)).when(raw == 0, F.lit(0.0)).otherwise(distinct / raw)
    return requests(spark, base_dir).select("request_id", value.cast("double").alias("lexical_diversity"))


def article_text_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text, polarity, subjectivity and length of every cleansed article."""
    return text_features(cleansed_articles(spark, base_dir), cleaner_for(spark, base_dir))


def sentiment_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = article_text_features(spark, base_dir)
    return feats.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"), F.avg("len").cast("double").alias("avg_len"))


def approx_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of cleaned length per category from a mergeable quantile sketch."""
    feats = article_text_features(spark, base_dir)
    q = F.percentile_approx("len", [0.25, 0.5, 0.75], LENGTH_QUANTILE_ACCURACY)
    agg = feats.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("category", "n", F.col("q")[0].cast("int").alias("q1"),
                      F.col("q")[1].cast("int").alias("median"), F.col("q")[2].cast("int").alias("q3"))


# DuckDB statements of the normalisation and tokenising jobs over the request texts.
NORMALIZE_TEXT_SQL = r"""
SELECT request_id,
       lower(regexp_replace(replace(search_text, '''', ''), '[^\p{L}\p{Nl}\p{No}_]+', ' ', 'g')) AS normalized
FROM (SELECT DISTINCT request_id, search_text FROM prediction_requests)
"""

TOKENIZE_TEXT_SQL = r"""
WITH n AS (
  SELECT request_id,
         lower(regexp_replace(replace(search_text, '''', ''), '[^\p{L}\p{Nl}\p{No}_]+', ' ', 'g')) AS s
  FROM (SELECT DISTINCT request_id, search_text FROM prediction_requests)
)
SELECT request_id,
       CASE WHEN s IS NOT NULL THEN flatten(list_transform(regexp_extract_all(s, '[^ ]+'),
            lambda t: CASE WHEN t IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
                           THEN [t[1:3], t[4:]] ELSE [t] END)) END AS tokens
FROM n
"""

FILTER_TOKENS_SQL = r"""
WITH n AS (
  SELECT request_id,
         lower(regexp_replace(replace(search_text, '''', ''), '[^\p{L}\p{Nl}\p{No}_]+', ' ', 'g')) AS s
  FROM (SELECT DISTINCT request_id, search_text FROM prediction_requests)
), t AS (
  SELECT request_id,
         CASE WHEN s IS NOT NULL THEN flatten(list_transform(regexp_extract_all(s, '[^ ]+'),
              lambda t: CASE WHEN t IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
                             THEN [t[1:3], t[4:]] ELSE [t] END)) END AS tokens
  FROM n
), stops AS (SELECT list(DISTINCT word) AS w FROM stop_words WHERE list IN ('clean', 'custom'))
SELECT request_id, list_filter(tokens, lambda x: length(x) >= 3 AND NOT list_contains(w, x)) AS kept
FROM t, stops
"""
