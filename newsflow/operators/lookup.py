"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows.  A larger table is returned as it
    is, and the join falls back to a shuffled join that AQE can still split on skew.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_by_id(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``id``, where NULL equals NULL: an article without an id counts like any other."""
    right = right.withColumnRenamed("id", "_right_id")
    return left.join(right, F.col("id").eqNullSafe(F.col("_right_id")), how).drop("_right_id")
