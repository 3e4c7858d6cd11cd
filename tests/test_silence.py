import random
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.operators.feeds import broken_feed_docs
from newsflow.operators.silence import feed_outages, silent_feeds
from newsflow.streaming import AVAILABLE_NOW
from newsflow.streaming.watch import start_fetch_results

START = datetime(2024, 1, 1)


def outages(fetches: list[tuple]) -> set[tuple]:
    """Runs of failures found by walking each feed's fetches in order."""
    out = set()
    for feed, own in groupby(sorted(fetches, key=lambda f: (f[1], f[2], f[0])), key=lambda f: f[1]):
        runs = [(failed, list(run)) for failed, run in groupby(own, key=lambda f: f[3])]
        for (failed, run), after in zip(runs, [*runs[1:], None]):
            if failed:
                out.add((feed, run[0][0], run[0][2], run[-1][2], len(run), after[1][0][2] if after else None))
    return out


def test_outages_equal_those_of_a_walk_through_each_feed(spark):
    rng = random.Random(2)
    # many fetches of a feed fall on the same hour, and long runs span several days
    fetches = [(i, rng.choice([1, 1, 1, 2, 3]), START + timedelta(hours=rng.randrange(600)), i // 40 % 3 > 0 and rng.random() < 0.9)
               for i in range(900)] + [(1000, 4, START, True), (1001, 5, START, False)]
    rng.shuffle(fetches)
    table = spark.createDataFrame(fetches, "fetch_id long, feed_id long, fetched_at timestamp, failed boolean")
    assert set(map(tuple, feed_outages(table).collect())) == outages(fetches)
    assert feed_outages(table.limit(0)).collect() == []


def test_outages_follow_a_stream_that_stops_and_late_fetches(spark, sf01, tmp_path):
    docs = read_table(spark, sf01, "feed_docs")
    for part in range(3):  # every third fetch, so most arrive late
        docs.where(F.col("fetch_id") % 3 == part).write.parquet(f"{tmp_path}/docs/{part}")
        stream = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/docs/*")
        start_fetch_results(stream, f"{tmp_path}/fetches", f"{tmp_path}/checkpoint", AVAILABLE_NOW).awaitTermination()
    broken = {r.fetch_id for r in broken_feed_docs(docs).collect()}
    want = outages([(r.fetch_id, r.feed_id, r.fetched_at, r.fetch_id in broken) for r in docs.collect()])
    got = feed_outages(spark.read.parquet(f"{tmp_path}/fetches")).collect()
    assert set(map(tuple, got)) == want and sum(r.failures for r in got) == len(broken)


def test_each_silence_alerts_once(spark):
    day = [START + timedelta(days=d) for d in range(200)]
    rows = [("a", "1", day[0]), ("a", "1", day[25]), ("a", "2", day[40]), ("a", "3", day[70]), ("a", "3", day[60]),  # 3 was new on day 60
            ("b", "1", day[0]), ("c", "1", day[90]), (None, None, day[120]), ("d", None, day[5])]
    table = spark.createDataFrame(rows, "source string, id string, timestamp timestamp")
    month = timedelta(days=30)
    assert set(map(tuple, silent_feeds(table).collect())) == {
        ("a", day[0], day[30], day[40]), ("a", day[60], day[90], None), ("b", day[0], day[30], None)}  # c's limit has not quite passed
    assert {r.source for r in silent_feeds(table, month - timedelta(seconds=1)).collect()} == {"a", "b", "c"}
    assert silent_feeds(table.limit(0)).collect() == []
