"""Topics: a Kafka topic, or offline a folder of files with the same columns.

A topic is any table with a binary ``value`` column.  Read side, the columns are
those a Kafka source hands over (``key, value, topic, partition, offset, timestamp,
timestampType``); write side, a producer sends ``key`` and ``value``.  Offline a
topic is a Parquet folder (one file per produced batch), or a JSON-lines folder of
decoded values for interchange.  The Kafka forms need Spark's Kafka connector on the
classpath; they are built from its documented options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

DEFAULT_TOPIC = "newsfeeds"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All messages of an offline topic folder, as a batch."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .load()
            .withColumnRenamed("timestampType", "timestamp_type"))


def write_topic(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC) -> str:
    """Append keyless messages (``key``, ``value``) to an offline topic folder."""
    (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))
     .write.mode("append").parquet(path))
    return path


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_topic_values(spark: SparkSession, path: str) -> DataFrame:
    """The ``value`` column of an offline topic folder written by :func:`write_topic`."""
    return spark.read.parquet(path).select("value")
