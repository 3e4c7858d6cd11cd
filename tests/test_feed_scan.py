import pytest
from pyspark.sql import functions as F

from newsflow.sources.feeds import FeedPolls, schedule_polls
from newsflow.streaming import AVAILABLE_NOW
from newsflow.streaming.feeds import start_fetch

# Made-up documents: a byte-order mark, another encoding's name, blanks around, an empty file, a missing one.
BODIES = {1: "﻿<rss/>\r\n", 2: '<?xml version="1.0" encoding="latin-1"?><rss>é 世界</rss>', 3: "  \n<html>\n ", 4: "", 5: None,
          **{i: f"<rss>{i}</rss>" for i in range(6, 200)}}


@pytest.fixture
def feeds(spark, tmp_path):
    """Addresses of the documents above and a registry that lacks feed 9."""
    for i, body in BODIES.items():
        if body is not None:
            (tmp_path / f"doc {i}.xml").write_bytes(body.encode())
    rows = [(i, i % 10, f"file://{tmp_path}/doc%20{i}.xml") for i in BODIES]
    rows += [(900, 1, "file:///no/such/folder"), (901, 1, "nonsense"), (902, 1, None)]
    registry = spark.createDataFrame([(i, f" Label {i}", i % 2 == 0) for i in range(9)], "feed_id long, category string, active boolean")
    spark.dataSource.register(FeedPolls)
    return spark.createDataFrame(rows, "fetch_id long, feed_id long, url string"), registry, f"{tmp_path}/polls"


def rows_of(df) -> list[tuple]:
    return sorted((r.fetch_id, r.feed_id, r.category, r.body) for r in df.collect())


WANTED = sorted([(i, i % 10, f" Label {i % 10}", body) for i, body in BODIES.items() if i % 10 != 9]
                + [(i, 1, " Label 1", None) for i in (900, 901, 902)])


def test_batch_fetches_every_registered_feed_over_many_tasks(spark, feeds):
    addresses, registry, polls = feeds
    schedule_polls(addresses.coalesce(1), registry, polls)
    fetched = spark.read.format("feed_polls").option("polls_per_task", 20).load(polls)
    assert rows_of(fetched) == WANTED
    assert fetched.select(F.spark_partition_id()).distinct().count() == -(-len(WANTED) // 20)


def test_stream_goes_on_where_it_stopped(spark, feeds, tmp_path):
    addresses, registry, polls = feeds
    docs, checkpoint = f"{tmp_path}/docs", f"{tmp_path}/checkpoint"
    for part in range(3):
        schedule_polls(addresses.where(F.col("fetch_id") % 3 == part), registry, polls)
        (tmp_path / "polls" / "polls-000000000009").mkdir(exist_ok=True)  # a list that is still being written
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.format("feed_polls").load(polls)
            start_fetch(stream, docs, checkpoint, AVAILABLE_NOW).awaitTermination()
    assert rows_of(spark.read.parquet(docs)) == WANTED
