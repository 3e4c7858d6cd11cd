import random

import pytest

from newsflow.catalog import read_table
from newsflow.operators.ordering import sum_before


def test_sums_before_equal_a_plain_running_sum(spark):
    rng = random.Random(1)
    rows = [(g, i, rng.randrange(9)) for g in "aaab" for i in rng.sample(range(10_000), 300)]
    rows = list({(g, i): (g, i, v) for g, i, v in rows}.values())
    got = {(r.g, r.i): r.before for r in sum_before(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], "i", "v", "before").collect()}
    assert got == {(g, i): sum(w for h, j, w in rows if h == g and j < i) for g, i, _ in rows}
