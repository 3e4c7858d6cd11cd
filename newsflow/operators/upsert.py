"""Keeping the cleansed article table current by upserting new arrivals.

The store is a Parquet folder of article *versions* (before scrubbing).  An arrival
appends its own winning version of each id, so merging writes no more than the arrival;
readers pick the winner of each id among all versions.  Because the pick is a maximum,
merging is associative and idempotent: any split of the input into arrivals gives the
table a single full recompute gives, and merging an arrival twice changes nothing.
:func:`compact_store` writes the winners alone into a new folder, now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators.cleanse import ARTICLE_COLUMNS, cleansed_from_latest, latest_versions


def write_store(latest: DataFrame, path: str) -> None:
    """Create the store at ``path`` from winning versions."""
    latest.select(*ARTICLE_COLUMNS).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The winning version of each id."""
    return latest_versions(spark.read.parquet(path))


def merge_into_store(candidates: DataFrame, path: str) -> None:
    """Upsert candidate versions into the store."""
    latest_versions(candidates).select(*ARTICLE_COLUMNS).write.mode("append").parquet(path)


def compact_store(spark: SparkSession, path: str, target: str) -> None:
    """Write the store at ``path`` to the new folder ``target`` with one version of each id."""
    write_store(read_store(spark, path), target)


def cleansed_store(spark: SparkSession, path: str) -> DataFrame:
    """The cleansed article table of the store."""
    return cleansed_from_latest(read_store(spark, path))
