"""How long messages wait until the landing stream lands them.

A stream keeps the time of every message.  The landing log says which offsets each
micro-batch took, and is joined with those times when the report is made, so the report
does not depend on how far the log was written when a message passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small
from newsflow.operators.ranking import rank_within
from newsflow.streaming import DEFAULT_TRIGGER
from newsflow.streaming.ingest import MESSAGE_KEY

# Offsets that share a join key: a batch is looked up once for each such stretch it touches.
STRETCH = 64


def start_message_times(messages: DataFrame, times_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the key and timestamp of each message to a Parquet folder."""
    return (messages.select(*MESSAGE_KEY, "timestamp").writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or DEFAULT_TRIGGER)).start(times_dir))


def _stretch(offset: Column) -> Column:
    return F.floor(offset / STRETCH)


def _taken(batches: DataFrame) -> DataFrame:
    """The landing log's batches that took offsets, once for each stretch that they touch."""
    return batches.distinct().where(F.col("end_offset") > F.col("start_offset")).withColumn(
        "stretch", F.explode(F.sequence(_stretch(F.col("start_offset")), _stretch(F.col("end_offset") - 1))))


def landing_gaps(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """``(topic, partition, first_offset, last_offset, messages, times_landed)``: runs of messages that landed never or repeatedly.

    A run holds neighbouring messages that landed equally often; offsets without a message
    don't interrupt it.  Copies of a message or of a log row count once.
    """
    sent = messages.select(*MESSAGE_KEY).distinct().withColumn("stretch", _stretch(F.col("offset")))
    inside = (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    landed = sent.join(_taken(batches), ["topic", "partition", "stretch"]).where(inside).groupBy(*MESSAGE_KEY).agg(F.count("*").alias("times_landed"))
    times = sent.drop("stretch").join(landed, list(MESSAGE_KEY), "left").fillna(0, ["times_landed"])
    # within a run, a message's place among all and its place among those that landed as often grow alike
    placed = rank_within(times, ["topic", "partition"], ["offset"], "place")
    placed = rank_within(placed, ["topic", "partition", "times_landed"], ["offset"], "own_place")
    runs = placed.groupBy("topic", "partition", "times_landed", (F.col("place") - F.col("own_place")).alias("run")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count("*").alias("messages"))
    return runs.where(F.col("times_landed") != 1).select("topic", "partition", "first_offset", "last_offset", "messages", "times_landed")


def batch_lags(times: DataFrame, batches: DataFrame) -> DataFrame:
    """``(batch_id, messages, median_lag, p90_lag, max_lag)`` of every batch that landed a message.

    Lags are in seconds.  Copies of a message or of a log row count once; a message that
    several batches landed counts in each.  Batches whose landing time is unknown have
    NULL lags.
    """
    sent = times.groupBy(*MESSAGE_KEY).agg(F.min("timestamp").alias("timestamp")).withColumn("stretch", _stretch(F.col("offset")))
    landed = sent.join(_taken(batches), ["topic", "partition", "stretch"]).where(
        (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
    lags = materialize(landed.select("batch_id", (F.unix_micros("landed_at") - F.unix_micros("timestamp")).alias("lag")))
    sizes = materialize(lags.groupBy("batch_id").agg(
        F.count("*").alias("messages"), F.count("lag").alias("timed"), F.max("lag").alias("longest")))
    # places spread a large batch over many tasks, which a percentile of each group would not
    placed = rank_within(lags, ["batch_id"], ["lag"], "place").join(broadcast_if_small(sizes), "batch_id")

    def quantile(p: float) -> Column:
        at = F.lit(p) * (F.col("timed") - 1)
        below, above = (F.max(F.when(F.col("place") == place, F.col("lag"))) for place in (F.floor(at), F.ceil(at)))
        return (below + (above - below) * F.max(at - F.floor(at))) / 1e6

    return placed.groupBy("batch_id").agg(
        F.max("messages").alias("messages"), quantile(0.5).alias("median_lag"), quantile(0.9).alias("p90_lag"),
        (F.max("longest") / 1e6).alias("max_lag"))
