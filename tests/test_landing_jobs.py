import tempfile
from datetime import datetime, timedelta

import pytest

from newsflow.catalog import read_table
from newsflow.operators.category_model import label_unknown
from newsflow.operators.text import TextCleaner
from newsflow.streaming.lag import batch_lags

COLUMNS = ("id", "title")


def test_lags_of_overlapping_empty_and_untimed_batches(spark):
    start = datetime(2024, 1, 1)
    times = [("t", 0, i, start + timedelta(seconds=i)) for i in range(300)] + [("t", 0, 5, start + timedelta(seconds=5))]
    landed = start + timedelta(seconds=200)
    log = [(1, "t", 0, 0, 150, landed), (1, "t", 0, 0, 150, landed), (2, "t", 0, 100, 300, landed), (3, "t", 0, 7, 7, landed),
           (4, "t", 0, 10, 12, None), (5, "t", 1, 0, 10, landed)]
    got = batch_lags(spark.createDataFrame(times, "topic string, partition int, offset long, timestamp timestamp"),
                     spark.createDataFrame(log, "batch_id long, topic string, partition int, start_offset long, "
                                                "end_offset long, landed_at timestamp"))
    rows = {r.batch_id: tuple(r)[1:] for r in got.collect()}
    assert rows[1] == pytest.approx((150, 125.5, 185.1, 200.0))
    assert rows[2] == pytest.approx((200, 0.5, 80.1, 100.0))  # messages sent after the landing time have negative lags
    assert rows[4] == (2, None, None, None) and set(rows) == {1, 2, 4}


def test_articles_outside_the_taxonomy_get_a_category(spark):
    words = {"SPORT": "goal match league", "WORLD": "summit treaty border"}
    rows = [(f"{c}{i}", c, f"{text} item{i}") for c, text in words.items() for i in range(20)]
    unknown = [(None, "others", "late goal league"), ("x", "FINANCE", "border treaty"), ("y", "others", ""), ("z", "others", "border treaty")]
    categories = spark.createDataFrame([("SPORT",), ("WORLD",), ("WORLD",), ("UNUSED",)], "category string")

    def label(articles):
        docs = spark.createDataFrame(articles, "id string, category string, text string")
        return {r.id: (r.category, r.predicted) for r in label_unknown(docs, categories, TextCleaner(stop_words=(), bases=()), []).collect()}

    got = label(rows + unknown)
    assert set(got) == {None, "x", "y", "z"} and got["y"][1] in words
    assert got[None] == ("others", "SPORT") and got["x"] == ("FINANCE", "WORLD") and got["z"] == ("others", "WORLD")
    assert {p for _, p in label(rows[:20] + unknown).values()} == {"SPORT"}
    assert {p for _, p in label(unknown).values()} == {None}
