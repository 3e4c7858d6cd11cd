"""Choosing documents that read like a target set, by importance resampling.

Two bags of hashed words and word pairs, one counted over target texts and one over all,
are generative models of text.  The logarithm of their ratio is a document's weight.
Adding Gumbel noise to it and taking the highest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.words import Words, mix, word_slices
from newsflow.operators.ranking import dense_index

# Features that words and word pairs are hashed into.
BUCKETS = 10_000

# Labelled documents that the target model is counted over at most: those whose hashed ids are smallest.
TARGET_ROWS = 20_000

# Part of all documents that is drawn.
SHARE = 0.5


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every word and word pair, and the text it stands in."""
    pairs = words.run_starts(2)
    hashes = np.concatenate([words.hashes, words.runs(2)[pairs]])
    text = words.text_of_word
    return (mix(hashes) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[pairs]])


def feature_counts(docs: DataFrame) -> np.ndarray:
    """How often each feature occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for words in word_slices(batch.column(0), lower=True):
                total += np.bincount(_buckets(words)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each feature at most
        total[row["bucket"]] = row["n"]
    return total


def log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, log_weight)``: how much likelier the target model makes each text than the model of all.

    NULL and empty texts weigh 0: both models make them equally likely.
    """
    wanted, all_ = (np.log((n + 1) / (n.sum() + BUCKETS)) for n in (feature_counts(target), feature_counts(docs)))
    ratio = wanted - all_

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.zeros(0)]
            for words in word_slices(batch.column(1), lower=True):
                bucket, text = _buckets(words)
                weights.append(np.bincount(text, weights=ratio[bucket], minlength=len(words.counts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(weights))],
                                             names=["doc_id", "log_weight"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(weigh, f"doc_id {id_type}, log_weight double")


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """``(doc_id, log_weight, score)`` of the ``share`` of all rows that score highest.

    The noise depends on the seed and the id alone, so reruns agree; equal scores go by id.
    """
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = log_weights(docs, target).withColumn("score", F.col("log_weight") - F.log(-F.log(unit)))
    ranked, n = dense_index(scored.withColumn("order", -F.col("score")), ["order", "doc_id"], "rank")
    return ranked.where(F.col("rank") < round(n * share)).select("doc_id", "log_weight", "score")


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of all documents, drawn by how much they read like those labelled good."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    good = (labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(TARGET_ROWS))
    return resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))
