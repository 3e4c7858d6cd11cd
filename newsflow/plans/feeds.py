"""Jobs over fetched feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.catalog import read_table
from newsflow.operators import feeds as feed_ops


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.feed_parse(read_table(spark, base_dir, "feed_docs"), read_table(spark, base_dir, "feed_registry"))


def feed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return _entries(spark, base_dir).select(*feed_ops.FEED_PARSE_COLUMNS)


def feed_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.feed_times(_entries(spark, base_dir))


def broken_feed_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.broken_feed_docs(read_table(spark, base_dir, "feed_docs"))


def distinct_feed_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.distinct_feed_articles(_entries(spark, base_dir))


def feed_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_ops.feed_health(read_table(spark, base_dir, "feed_registry"), read_table(spark, base_dir, "feed_docs"))


def feed_entry_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed source: lag between an entry's stated time and the first fetch that saw it."""
    return feed_ops.entry_latency(feed_ops.distinct_feed_articles(_entries(spark, base_dir)))
