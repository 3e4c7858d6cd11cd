"""Streams that note what each fetch and each message brought, for reports on feeds.

They parse a document or message once, when it arrives, and keep a few fields of it.  The
reports read those, so an arrival that comes late changes them as if it had been on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.functions.messages import decode_article
from newsflow.operators.feeds import fetch_results
from newsflow.streaming import DEFAULT_TRIGGER


def start_append(rows: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet folder."""
    return (rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or DEFAULT_TRIGGER)).start(output_dir))


def start_fetch_results(fetches: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``(fetch_id, feed_id, fetched_at, failed)`` of each fetch to a Parquet folder."""
    return start_append(fetch_results(fetches), output_dir, checkpoint_dir, trigger)


def start_message_sources(messages: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ``(source, id, timestamp)`` of each message to a Parquet folder; invalid ones have neither source nor id."""
    article = messages.select(decode_article(F.col("value")).alias("article"), "timestamp")
    return start_append(article.select("article.source", "article.id", "timestamp"), output_dir, checkpoint_dir, trigger)
