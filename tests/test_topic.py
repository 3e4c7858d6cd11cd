import pytest

from newsflow.catalog import read_table
from newsflow.operators.ordering import max_before


def test_max_before_across_blocks(spark):
    rows = [("t", 0, o, ts) for o, ts in enumerate([5, 3, 9, 1, 2, 10, 4])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts long")
    for block in (1, 2, 3, 100):
        got = {r.offset: r.prev for r in max_before(df, ["topic", "partition"], "offset", "ts", "prev", block).collect()}
        assert got == {0: None, 1: 5, 2: 5, 3: 9, 4: 9, 5: 9, 6: 10}, block
