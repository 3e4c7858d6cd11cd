import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.sources.csv import table_csv_scan, write_csv_snapshot


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_is_idempotent_and_order_free(spark, sf01):
    from newsflow.operators.dedup import dedup_latest
    raw = read_table(spark, sf01, "raw_articles")
    once = dedup_latest(raw)
    assert _rows(dedup_latest(once)) == _rows(once)
    assert _rows(dedup_latest(raw.repartition(7).orderBy(F.rand(3)))) == _rows(once)


def test_csv_snapshot_round_trip(spark):
    # Made-up values covering quotes, backslashes, line breaks, spaces and empty versus NULL.
    rows = [("a\\", ' sp ', 'q"x'), ("", None, "l1\nl2\r\nz"), ('b\\"s', "\r", "end\\"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = tempfile.mkdtemp(prefix="csv-test-") + "/t"
    write_csv_snapshot(df, path)
    assert _rows(table_csv_scan(spark, path)) == Counter(rows)
