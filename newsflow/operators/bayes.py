"""A naive Bayes category model that follows its articles by adding up counts.

The store is a ledger: one folder of rows that each arrival of articles adds to in a single
write.  It holds the versions of the articles, as the article store does, and what each
arrival changed in the model's counts: the terms of a replaced article are taken off, those
of its new version added.  Summing the counts gives the model that training on all present
articles would, whatever the arrivals were, and an arrival that is merged again changes no
article and so no count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.operators.cleanse import ARTICLE_COLUMNS, cleansed_from_latest, latest_versions
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import join_by_id

# Totals this close to the greatest, relative to it, are ties.
TIE = 1e-9

_LEDGER = ", ".join(f"{c} string" for c in ARTICLE_COLUMNS) + ", term string, n long, part string"
_VERSION, _TERM, _ARTICLE = "version", "term", "article"


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start a model without articles at ``path``."""
    spark.createDataFrame([], _LEDGER).write.partitionBy("part").parquet(path)


def _read(spark: SparkSession, path: str, part: str) -> DataFrame:
    return spark.read.schema(_LEDGER).parquet(path).where(F.col("part") == part)


def _counts(versions: DataFrame, terms: Callable[[Column], Column], sign: int) -> DataFrame:
    """``(category, term, n)`` of the cleansed articles among ``versions``; rows without a term count the articles."""
    listed = cleansed_from_latest(versions).select("category", F.coalesce(terms(F.col("text")), F.array()).alias("terms"))
    # a NULL beside the terms stands for the article itself
    each = listed.select("category", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("terms"))).alias("term"))
    return each.groupBy("category", "term").agg((sign * F.count("*")).alias("n"))


def merge_arrival(candidates: DataFrame, path: str, terms: Callable[[Column], Column]) -> None:
    """Merge an arrival of article versions into the ledger; ``terms`` gives the terms of a text."""
    spark = candidates.sparkSession
    arrived = materialize(latest_versions(candidates).select(*ARTICLE_COLUMNS))
    stored = join_by_id(_read(spark, path, _VERSION).select(*ARTICLE_COLUMNS), arrived.select("id"), "left_semi")
    before = materialize(latest_versions(stored))
    winners = latest_versions(before.union(arrived))
    after = materialize(winners.exceptAll(before))  # new and replaced articles
    replaced = join_by_id(before, after.select("id"), "left_semi")
    changes = _counts(after, terms, 1).union(_counts(replaced, terms, -1)).groupBy("category", "term").agg(F.sum("n").alias("n"))
    part = F.when(F.col("term").isNull(), _ARTICLE).otherwise(_TERM).alias("part")
    rows = after.withColumn("part", F.lit(_VERSION)).unionByName(
        changes.where(F.col("n") != 0).select("category", "term", "n", part), allowMissingColumns=True)
    rows.write.mode("append").partitionBy("part").parquet(path)


def classify(texts: DataFrame, path: str, terms: Callable[[Column], Column]) -> DataFrame:
    """``(id, category)`` of each row of ``texts`` (``id, text``) by the ledger's model; NULL if it has no articles.

    A term weighs ln((its occurrences + 1) / (all of the category + different terms)), so a
    category starts from its prior and the weight of unseen terms, and only terms that it
    has seen are joined.
    """
    spark = texts.sparkSession
    seen = materialize(_read(spark, path, _TERM).groupBy("category", "term").agg(F.sum("n").alias("n")).where(F.col("n") > 0))
    vocabulary = seen.select("term").distinct()
    different = vocabulary.count()
    articles = _read(spark, path, _ARTICLE).groupBy("category").agg(F.sum("n").alias("articles")).where(F.col("articles") > 0)
    sizes = articles.join(seen.groupBy("category").agg(F.sum("n").alias("occurrences")), "category", "left").fillna(0, ["occurrences"])
    every = sizes.agg(F.sum("articles").alias("total"), F.count("*").alias("k"), F.collect_list(F.struct("category", "articles", "occurrences")).alias("c"))
    model = every.select(F.transform("c", lambda c: F.struct(  # one row, with a struct for each category
        c["category"].alias("category"), F.log((c["articles"] + 1) / (F.col("total") + F.col("k"))).alias("prior"),
        F.log(c["occurrences"] + F.lit(different)).alias("unseen"))).alias("categories"))
    counted = texts.select("id", F.explode_outer(terms(F.col("text"))).alias("term")).groupBy("id", "term").agg(F.count("term").alias("times"))
    known = materialize(counted.join(vocabulary, "term", "left_semi"))
    lifts = known.join(seen, "term").groupBy("id", "category").agg(F.sum(F.col("times") * F.log(F.col("n") + 1)).alias("lift"))
    by_text = lifts.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("category", "lift"))).alias("lifts"))
    lengths = known.groupBy("id").agg(F.sum("times").alias("length"))
    scored = texts.select("id").join(lengths, "id", "left").join(by_text, "id", "left").join(F.broadcast(model))
    totals = F.transform("categories", lambda c: F.struct(c["category"].alias("category"), (
        c["prior"] - F.coalesce("length", F.lit(0)) * F.coalesce(F.when(F.col("length") > 0, c["unseen"]), F.lit(0.0))
        + F.coalesce(F.element_at("lifts", c["category"]), F.lit(0.0))).alias("total")))
    best = F.array_max(F.transform("totals", lambda t: t["total"]))
    near = F.filter("totals", lambda t: t["total"] >= F.col("best") - TIE * F.abs("best"))
    return scored.select("id", totals.alias("totals")).withColumn("best", best).select(
        "id", F.array_min(F.transform(near, lambda t: t["category"])).alias("category"))
