"""Keeping the latest version of each article."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("published_time", "title", "summary", "source", "category")


def dedup_latest(df: DataFrame, key: str = "id", order: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per ``key``: the greatest ``order`` tuple, NULL below every value.

    Rows with a NULL key form one group.  The pick is a ``max`` over a struct, so it is a
    partial (map-side) aggregate: a key that holds a large share of the rows is reduced on
    every partition before the shuffle, and no group is ever gathered into one task.
    Struct ordering compares fields left to right with NULL lowest, which is exactly the
    tie-break.  Columns not named in ``order`` are carried along and follow the pick.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
