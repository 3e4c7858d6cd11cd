"""Conforming the news archive to the article layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.strings import cut_at_image, strip_archive_chars
from newsflow.functions.times import archive_date
from newsflow.operators.support import keep_supported_labels

ARCHIVE_COLUMNS = ("_id", "title", "author", "published_date", "clean_url", "summary", "topic",
                   "language", "rank")
ARTICLE_COLUMNS = ("id", "title", "published_time", "summary", "source", "category")

# Filler for a missing archive title or summary.
ARCHIVE_TEXT_FILL = " "
# A label needs more than this many rows with an id to be kept.
MIN_CATEGORY_SUPPORT = 20


def min_category_support(archive: DataFrame, threshold: int = MIN_CATEGORY_SUPPORT,
                         label: str = "topic", id_col: str = "_id") -> DataFrame:
    """Archive rows whose exact label has more than ``threshold`` rows with an id."""
    return keep_supported_labels(archive, label, id_col, threshold)


def archive_dates(archive: DataFrame) -> DataFrame:
    """Each distinct ``published_date`` with its compact midnight time and row count."""
    return (archive.groupBy("published_date").agg(F.count(F.lit(1)).alias("n"))
            .select("published_date", archive_date(F.col("published_date")).alias("published_time"), "n"))


def conform_archive(archive: DataFrame, strict: bool = False) -> DataFrame:
    """Archive rows as articles, before the support filter.

    Drops undated rows and rows whose date is not a real ``yyyy-MM-dd``; scrubs title and
    summary; cuts the summary before ``<img``; fills missing text with one space; renames
    ``_id``, ``clean_url`` and ``topic``; drops rows with no label.
    """
    dated = archive.where(F.col("published_date").isNotNull()).withColumn(
        "_published_time", archive_date(F.col("published_date"))).where(F.col("_published_time").isNotNull())
    title = F.coalesce(strip_archive_chars(F.col("title"), strict), F.lit(ARCHIVE_TEXT_FILL))
    summary = F.coalesce(cut_at_image(strip_archive_chars(F.col("summary"), strict)), F.lit(ARCHIVE_TEXT_FILL))
    return dated.select(
        F.col("_id").alias("id"), title.alias("title"), F.col("_published_time").alias("published_time"),
        summary.alias("summary"), F.col("clean_url").alias("source"), F.col("topic").alias("category"),
    ).where(F.col("category").isNotNull())


def import_archive(archive: DataFrame, threshold: int = MIN_CATEGORY_SUPPORT, strict: bool = False) -> DataFrame:
    """The archive conformed to articles, keeping only well supported labels."""
    return keep_supported_labels(conform_archive(archive, strict), "category", "id", threshold)
