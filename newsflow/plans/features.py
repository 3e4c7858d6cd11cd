"""Feature and sampling jobs over the cleansed articles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.functions.terms import term_tokens
from newsflow.operators import features as fx
from newsflow.operators.cleanse import labelled_text
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import join_by_id
from newsflow.operators import sampling
from newsflow.operators.text import VECTORIZER_LIST, stop_list
from newsflow.plans.articles import CLEANSED_ARTICLES_SQL, cleansed_articles
from newsflow.plans.text import article_text_features, cleaner_for

# Minimum document frequency of an n-gram term in model selection.
NGRAM_MIN_DF = 5
TOP_TERMS = 10


def vectorizer_stop_words(spark: SparkSession, base_dir: str) -> list[str]:
    return stop_list(read_table(spark, base_dir, "stop_words"), [VECTORIZER_LIST])


def model_terms(spark: SparkSession, base_dir: str) -> Callable[[Column], Column]:
    """The terms that the production vectoriser finds in a raw text, as a function of its column."""
    cleaner, stop_words = cleaner_for(spark, base_dir, lexicon=False), vectorizer_stop_words(spark, base_dir)
    return lambda text: term_tokens(cleaner.clean(text), stop_words)


def labelled_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, category, text)`` of cleansed articles with text, one row per id."""
    return labelled_text(cleansed_articles(spark, base_dir))


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, terms)`` of the cleaned article texts, as the production vectoriser sees them."""
    feats = materialize(article_text_features(spark, base_dir).select("id", "clean"))
    return fx.document_terms(feats, vectorizer_stop_words(spark, base_dir), text_col="clean")


def ngram_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, terms)`` of labelled article texts with unigrams and bigrams."""
    return fx.document_terms(materialize(labelled_articles(spark, base_dir)), vectorizer_stop_words(spark, base_dir),
                             bigrams=True)


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx.term_counts(clean_documents(spark, base_dir))


def tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    weights, _ = fx.tfidf(clean_documents(spark, base_dir))
    return weights.select("id", "term", "weight")


def tfidf_ngrams(spark: SparkSession, base_dir: str, min_df: int = NGRAM_MIN_DF) -> DataFrame:
    weights, _ = fx.tfidf(ngram_documents(spark, base_dir), min_df=min_df, sublinear=True)
    return weights.select("id", "term", "weight")


def top_terms_per_category(spark: SparkSession, base_dir: str, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` terms of highest mean TF-IDF weight per category (a top-k report)."""
    feats = materialize(article_text_features(spark, base_dir).select("id", "category", "clean"))
    docs = fx.document_terms(feats, vectorizer_stop_words(spark, base_dir), text_col="clean")
    weights, _ = fx.tfidf(docs)
    labelled = join_by_id(weights, feats.select("id", "category"))
    sums = labelled.groupBy("category", "term").agg(F.sum("weight").alias("_sum"))
    sizes = feats.groupBy("category").agg(F.count(F.lit(1)).alias("_docs"))
    scored = sums.join(sizes, "category").select(
        "category", "term", (F.col("_sum") / F.col("_docs")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("score"), "term"))
    return (scored.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "term", "score"))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.label_encode(cleansed_articles(spark, base_dir))


def label_factorize(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.label_factorize(labelled_articles(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    split = sampling.stratified_split(materialize(cleansed_articles(spark, base_dir).select("id", "category")), 0.2, seed)
    return split.select("id", "category", "split")


def holdout_split(spark: SparkSession, base_dir: str, seed: int = 0) -> DataFrame:
    docs = materialize(labelled_articles(spark, base_dir).select("id", "category"))
    split = sampling.stratified_split(docs, 0.33, seed, stratify=False)
    return split.select("id", "category", "split")


def stratified_kfold(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    folds = sampling.stratified_kfold(materialize(labelled_articles(spark, base_dir).select("id", "category")), k)
    return folds.select("id", "category", "fold_idx")


# DuckDB statements of the jobs above that do not depend on lemmatisation.

_LABELLED = CLEANSED_ARTICLES_SQL + """, labelled AS (
  SELECT id, category, text FROM cleansed WHERE text <> '--' AND text IS NOT NULL
)
"""

TFIDF_NGRAMS_SQL = _LABELLED + r"""
, stops AS (SELECT list(word) AS s FROM stop_words WHERE list = 'vectorizer')
, toks AS (
  SELECT id, list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'), lambda x: NOT list_contains(s, x)) AS t
  FROM labelled, stops
), terms AS (
  SELECT id, unnest(t || CASE WHEN len(t) >= 2
                              THEN list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])
                              ELSE [] END) AS term
  FROM toks
), counts AS (SELECT id, term, count(*) AS c FROM terms GROUP BY id, term)
, dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term HAVING count(*) >= 5)
, n AS (SELECT count(*) AS n FROM labelled)
, raw AS (
  SELECT id, term, (1 + ln(c)) * (1 + ln((1 + n) / (1 + df))) AS w FROM counts JOIN dfs USING (term), n
)
SELECT id, term, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM raw
"""

LABEL_ENCODE_SQL = CLEANSED_ARTICLES_SQL + """
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INTEGER AS label
FROM (SELECT DISTINCT category FROM cleansed WHERE text <> '--')
"""

LABEL_FACTORIZE_SQL = _LABELLED + """
SELECT category, (row_number() OVER (ORDER BY first_id, category) - 1)::INTEGER AS label
FROM (SELECT category, min(id) AS first_id FROM labelled GROUP BY category)
"""

STRATIFIED_KFOLD_SQL = _LABELLED + """
, r AS (
  SELECT id, category, row_number() OVER (PARTITION BY category ORDER BY id) - 1 AS rk,
         count(*) OVER (PARTITION BY category) AS n
  FROM labelled
), p AS (SELECT *, n // 5 AS q, n % 5 AS m FROM r)
SELECT id, category,
       (CASE WHEN rk < m * (q + 1) THEN rk // (q + 1) ELSE m + (rk - m * (q + 1)) // q END)::INTEGER AS fold_idx
FROM p
"""

HOLDOUT_SPLIT_SQL = _LABELLED + """
, r AS (SELECT id, category, row_number() OVER (ORDER BY md5('0:' || id), id) AS rk FROM labelled)
SELECT id, category, CASE WHEN rk <= ceil(0.33 * (SELECT count(*) FROM labelled)) THEN 'test' ELSE 'train' END AS split
FROM r
"""

STRATIFIED_SPLIT_SQL = CLEANSED_ARTICLES_SQL + """
, docs AS (SELECT id, category FROM cleansed WHERE text <> '--')
, tot AS (SELECT count(*) AS n, ceil(0.2 * count(*))::BIGINT AS t FROM docs)
, cls AS (
  SELECT category, count(*) AS nc, (count(*) * t) // n AS base, (count(*) * t) % n AS rem, n, t
  FROM docs, tot GROUP BY category, n, t
), extra AS (
  SELECT category, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, nc DESC, category)
                                    <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM cls
), r AS (
  SELECT id, category, row_number() OVER (PARTITION BY category ORDER BY md5('0:' || id), id) AS rk FROM docs
)
SELECT id, r.category, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN extra USING (category)
"""
