"""Merging feed and archive articles into the cleansed article table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.strings import blank_to_null, build_text, cut_at_image, strip_quotes
from newsflow.operators.dedup import dedup_latest
from newsflow.operators.taxonomy import remap_category

ARTICLE_COLUMNS = ("id", "title", "published_time", "summary", "source", "category")
CLEANSED_COLUMNS = ("id", "published_time", "title", "summary", "source", "category", "text")

# Filler for a missing title or summary, and for a missing category.
TEXT_FILL = "-"
CATEGORY_FILL = "others"
# Texts that mark an empty article; such rows are dropped.
PLACEHOLDERS = ("--",)


def blanks_to_null(df: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS) -> DataFrame:
    """Empty or all-space strings become NULL in the given columns."""
    return df.select(*[blank_to_null(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def drop_undated(df: DataFrame, column: str = "published_time") -> DataFrame:
    """Rows whose date is present (blank dates are NULL by then)."""
    return df.where(F.col(column).isNotNull())


def drop_unlabelled(df: DataFrame, column: str = "category") -> DataFrame:
    """Rows that carry a category."""
    return df.where(F.col(column).isNotNull())


def drop_placeholder(df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Rows whose ``text`` is not one of the empty-article placeholders."""
    return df.where(~F.col("text").isin(*placeholders))


def fill_defaults(df: DataFrame, text_fill: str = TEXT_FILL, category_fill: str | None = CATEGORY_FILL) -> DataFrame:
    """NULL title and summary become ``text_fill``; NULL category becomes ``category_fill``."""
    cols = []
    for c in df.columns:
        if c in ("title", "summary"):
            cols.append(F.coalesce(F.col(c), F.lit(text_fill)).alias(c))
        elif c == "category" and category_fill is not None:
            cols.append(F.coalesce(F.col(c), F.lit(category_fill)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def labelled_text(cleansed: DataFrame) -> DataFrame:
    """``(id, category, text)`` of the rows that have text."""
    return cleansed.where(F.col("text").isNotNull()).select("id", "category", "text")


def scrub_articles(df: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Scrub title and summary, fill defaults, build ``text`` and drop empty articles."""
    scrubbed = df.select("id", "published_time", strip_quotes(F.col("title")).alias("title"),
                         cut_at_image(strip_quotes(F.col("summary"))).alias("summary"), "source", "category")
    filled = fill_defaults(scrubbed)
    with_text = filled.withColumn("text", build_text(F.col("title"), F.col("summary")))
    return drop_placeholder(with_text, placeholders)


def prepare_articles(feed_articles: DataFrame, archive_articles: DataFrame | None,
                     category_map: DataFrame) -> DataFrame:
    """Candidate versions: blanks to NULL, union by name, canonical category, dated rows only."""
    feed = blanks_to_null(feed_articles.select(*ARTICLE_COLUMNS))
    merged = feed
    if archive_articles is not None:
        merged = merged.unionByName(blanks_to_null(archive_articles.select(*ARTICLE_COLUMNS)))
    return drop_undated(remap_category(merged, category_map))


def latest_versions(candidates: DataFrame) -> DataFrame:
    """The winning version of each id among candidate versions (see :func:`dedup_latest`)."""
    return dedup_latest(candidates, key="id")


def cleansed_from_latest(latest: DataFrame, placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """The cleansed table from the winning versions: scrubbed, filled, with ``text``."""
    return scrub_articles(latest.select(*ARTICLE_COLUMNS), placeholders).select(*CLEANSED_COLUMNS)


def cleanse_articles(feed_articles: DataFrame, archive_articles: DataFrame, category_map: DataFrame,
                     placeholders: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """One cleansed row per article id from feed and (conformed) archive articles.

    Blank strings become NULL first; the two inputs are unioned by name; categories are
    mapped to the taxonomy; undated rows are dropped; each id keeps its latest version
    (see :func:`dedup_latest`); text is scrubbed and empty articles dropped.  Dropping
    undated rows before the dedup gives the same result as after it, because a NULL time
    ranks below every time, and it shrinks the one shuffle of the job.
    """
    candidates = prepare_articles(feed_articles, archive_articles, category_map)
    return cleansed_from_latest(latest_versions(candidates), placeholders)


def category_counts(cleansed: DataFrame) -> DataFrame:
    """Rows per category of the cleansed table."""
    return cleansed.groupBy("category").agg(F.count(F.lit(1)).alias("n"))


def class_balance(cleansed: DataFrame) -> DataFrame:
    """``(category, n, share, weight)``: articles per category, their part of all, and the weight that evens classes out."""
    counts = cleansed.groupBy("category").agg(F.count("text").alias("n"))
    total = counts.agg(F.sum("n").alias("_total"), F.count("*").alias("_classes"))
    return counts.join(F.broadcast(total)).select(  # a single row
        "category", "n", (F.col("n") / F.col("_total")).alias("share"),
        (F.col("_total") / (F.col("_classes") * F.col("n"))).alias("weight"))
