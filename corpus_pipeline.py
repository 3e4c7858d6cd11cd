"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is what the stage before it
kept and ``base_dir`` holds the tables it compares with, and returns a DataFrame.  All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.decontaminate import drop_contaminated
from newsflow.llm.mixing import mix_sources
from newsflow.llm.ngram_join import one_of_each
from newsflow.llm.substring_dedup import dedup_substrings
from newsflow.llm.toxicity import drop_toxic, fit_toxicity
from newsflow.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; ``n_chars`` follows the text."""
    cut = dedup_substrings(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw the documents of the mix; ``copies`` says how often each is taken."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("mixing", mixed_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each result is written and read again before the next."""
    docs, folder = read_table(spark, base_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
