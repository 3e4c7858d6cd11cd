"""Fetching feeds as polls are scheduled, and sending their articles to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators.feeds import feed_parse
from newsflow.operators.messages import article_messages
from newsflow.streaming import DEFAULT_TRIGGER


def feed_messages(fetches: DataFrame, registry: DataFrame) -> DataFrame:
    """Keyless JSON messages, one per entry of every fetched RSS or Atom document."""
    return article_messages(feed_parse(fetches, registry))


def start_poll_to_topic(fetches: DataFrame, registry: DataFrame, topic_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the messages of each micro-batch of fetches to an offline topic folder."""
    return (feed_messages(fetches, registry).writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or DEFAULT_TRIGGER))
            .start(topic_dir))


def start_fetch(polls: DataFrame, docs_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the documents that a ``feed_polls`` stream fetches to a Parquet folder."""
    return (polls.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start(docs_dir))
