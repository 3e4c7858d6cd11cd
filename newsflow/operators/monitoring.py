"""Counts and integrity checks over landed and cleansed articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.ids import article_id
from newsflow.functions.strings import canonical_key
from newsflow.operators.lookup import broadcast_if_small

ARTICLE_FIELDS = ("id", "title", "published_time", "summary", "source", "category")


def verify_article_ids(raw: DataFrame) -> DataFrame:
    """Distinct landed rows whose id is not the content hash of their own fields."""
    expected = article_id(*[F.col(c) for c in ARTICLE_FIELDS[1:]])
    bad = raw.where(F.col("id").isNotNull()).withColumn("expected_id", expected).where(
        F.col("id") != F.col("expected_id"))
    return bad.groupBy(*ARTICLE_FIELDS, "expected_id").agg(F.count(F.lit(1)).alias("n"))


def unmapped_categories(raw: DataFrame, archive: DataFrame, category_map: DataFrame) -> DataFrame:
    """Upper-cased, trimmed labels of feeds and archive that the taxonomy does not map."""
    feed = raw.select(canonical_key(F.col("category")).alias("label"), F.lit(1).alias("f"), F.lit(0).alias("a"))
    arch = archive.select(canonical_key(F.col("topic")).alias("label"), F.lit(0).alias("f"), F.lit(1).alias("a"))
    counts = (feed.unionByName(arch).where(F.col("label").isNotNull()).groupBy("label")
              .agg(F.sum("f").cast("bigint").alias("n_feed"), F.sum("a").cast("bigint").alias("n_archive")))
    known = broadcast_if_small(category_map.select(F.col("raw").alias("label")))
    return counts.join(known, "label", "left_anti")


def source_category_counts(cleansed: DataFrame) -> DataFrame:
    """Cleansed rows per source and category."""
    return cleansed.groupBy("source", "category").agg(F.count(F.lit(1)).alias("n"))


def publication_day(published_time) -> F.Column:
    """yyyyMMdd of a 14-digit padded time; NULL for unpadded or other strings."""
    return F.when(published_time.rlike(r"^[0-9]{14}$"), F.substring(published_time, 1, 8))


def daily_category_counts(cleansed: DataFrame) -> DataFrame:
    """Cleansed rows per publication day and category."""
    return (cleansed.groupBy(publication_day(F.col("published_time")).alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("n")))


def repeat_poll_stats(raw: DataFrame) -> DataFrame:
    """Landed rows against distinct ids per source: how much each feed is re-polled."""
    stats = (raw.where(F.col("id").isNotNull()).groupBy("source")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids")))
    return stats.withColumn("repeat_share", (F.col("rows") - F.col("ids")) / F.col("rows"))
