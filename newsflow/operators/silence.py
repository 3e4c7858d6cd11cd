"""Feeds that fail or fall silent, told from slim tables of what each poll and message brought."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.asof import latest_before

# How long a feed may bring nothing new before it counts as silent.
SILENCE_LIMIT = timedelta(days=30)


def feed_outages(fetches: DataFrame) -> DataFrame:
    """``(feed_id, first_fetch_id, started_at, last_failed_at, failures, ended_at)``: each unbroken run of failed fetches.

    ``fetches`` has ``fetch_id, feed_id, fetched_at, failed``.  An outage ends with the
    feed's next fetch that works; ``ended_at`` is NULL while there is none.
    """
    moment, failed = F.struct("fetched_at", "fetch_id"), F.col("failed")
    # an outage's fetches and the one that ends it share the last working fetch before them
    rows = latest_before(fetches, ["feed_id"], ["fetched_at", "fetch_id"], F.when(~failed, moment), "worked")
    runs = rows.groupBy("feed_id", "worked").agg(
        F.min(F.when(failed, moment)).alias("first"), F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
        F.count_if(failed).alias("failures"), F.max(F.when(~failed, F.col("fetched_at"))).alias("ended_at"))
    return runs.where(F.col("failures") > 0).select(
        "feed_id", F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("started_at"),
        "last_failed_at", "failures", "ended_at")


def silent_feeds(messages: DataFrame, limit: timedelta = SILENCE_LIMIT) -> DataFrame:
    """``(source, last_article_at, alert_at, resumed_at)``: each time a source brought no new article for longer than ``limit``.

    ``messages`` has ``source, id, timestamp``; the latest timestamp of any message is the
    present, so a source alerts although it sends nothing more.  An article is new when it
    is first sent.  ``resumed_at`` is NULL while the silence lasts.
    """
    limit = F.make_dt_interval(secs=F.lit(limit.total_seconds()))
    first = messages.dropna(subset=["source", "id"]).groupBy("source", "id").agg(F.min("timestamp").alias("at"))
    times = first.select("source", "at").distinct()
    gaps = latest_before(times, ["source"], ["at"], F.col("at"), "last_article_at").where(F.col("at") > F.col("last_article_at") + limit)
    now = messages.agg(F.max("timestamp").alias("now"))
    lasting = times.groupBy("source").agg(F.max("at").alias("last_article_at")).join(F.broadcast(now)).where(  # one row
        F.col("now") > F.col("last_article_at") + limit)
    silences = gaps.select("source", "last_article_at", F.col("at").alias("resumed_at")).union(
        lasting.select("source", "last_article_at", F.lit(None)))
    return silences.select("source", "last_article_at", (F.col("last_article_at") + limit).alias("alert_at"), "resumed_at")
