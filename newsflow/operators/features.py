"""Term counts, TF-IDF weights, vocabularies and feature vectors.

The long table ``(id, term, weight)`` is the one implementation of the weights;
MLlib vectors are built from it.  Documents are kept one row per id until they are
exploded, so counting terms per document and normalising per document reuse the
partitioning by id that the cleansing dedup already produced.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.terms import term_tokens, with_bigrams
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small, join_by_id
from newsflow.operators.ranking import dense_index


def document_terms(docs: DataFrame, stop_words: Collection[str], text_col: str = "text",
                   bigrams: bool = False, id_col: str = "id") -> DataFrame:
    """``(id, terms)``: one row per document with its terms in order, repeats kept."""
    tokens = term_tokens(F.col(text_col), stop_words)
    return docs.select(F.col(id_col).alias("id"), (with_bigrams(tokens) if bigrams else tokens).alias("terms"))


def term_counts(doc_terms: DataFrame) -> DataFrame:
    """``(id, term, count)`` for every term occurring in a document."""
    # explode_outer keeps the optimizer from copying the whole term expression into an
    # inferred "non-empty array" filter, which would compute every document's terms twice.
    return (doc_terms.select("id", F.explode_outer("terms").alias("term")).where(F.col("term").isNotNull())
            .groupBy("id", "term").agg(F.count(F.lit(1)).alias("count")))


def document_frequencies(counts: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf(df_col, n_docs: int):
    """Smoothed inverse document frequency ``1 + ln((1 + N) / (1 + df))``."""
    return F.lit(1.0) + F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + df_col))


@dataclass
class Vocabulary:
    """Kept terms with document frequency, IDF and a dense index in term order."""

    table: DataFrame  # term, df, idf, index
    size: int
    n_docs: int

    def lookup(self) -> DataFrame:
        return broadcast_if_small(self.table)


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 1) -> Vocabulary:
    """Vocabulary of ``counts`` with ``df >= min_df``; materialised in the checkpoint folder."""
    kept = document_frequencies(counts).where(F.col("df") >= F.lit(min_df))
    kept = kept.withColumn("idf", idf(F.col("df"), n_docs))
    table, size = dense_index(kept, "term", "index")
    return Vocabulary(table, size, n_docs)


def weigh(counts: DataFrame, vocab: Vocabulary, sublinear: bool = False) -> DataFrame:
    """``(id, term, index, weight)``: TF-IDF over the vocabulary's terms, unit length per id.

    Terms outside the vocabulary are ignored; the norm runs over the known terms only.
    """
    tf = (F.lit(1.0) + F.log(F.col("count").cast("double"))) if sublinear else F.col("count").cast("double")
    joined = counts.join(vocab.lookup().select("term", "idf", "index"), "term")
    raw = joined.select("id", "term", "index", (tf * F.col("idf")).alias("_w"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("id")))
    return raw.select("id", "term", "index", (F.col("_w") / norm).alias("weight"))


def tfidf(doc_terms: DataFrame, min_df: int = 1, sublinear: bool = False) -> tuple[DataFrame, Vocabulary]:
    """Weights of every document, with the vocabulary fitted on the same documents."""
    counts = materialize(term_counts(doc_terms))
    vocab = fit_vocabulary(counts, doc_terms.count(), min_df)
    return weigh(counts, vocab, sublinear), vocab


_VECTOR_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def to_vectors(docs: DataFrame, weights: DataFrame, size: int, keep: Collection[str] = ()) -> DataFrame:
    """One sparse ``features`` vector per document of ``docs``; no known term gives an empty one.

    Built by the JVM from the JSON form of MLlib's vector type, so no Python runs per row.
    """
    entries = weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("index").cast("int").alias("i"), F.col("weight").alias("w")))).alias("_e"))
    joined = join_by_id(docs, entries, "left")
    e = F.coalesce(F.col("_e"), F.array().cast("array<struct<i:int,w:double>>"))
    js = F.to_json(F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                            F.transform(e, lambda x: x["i"]).alias("indices"),
                            F.transform(e, lambda x: x["w"]).alias("values")))
    vec = F.from_json(F.concat(F.lit('{"v":'), js, F.lit("}")), _VECTOR_SCHEMA)["v"]
    return joined.select("id", *keep, vec.alias("features"))
