"""Keeping rows whose label is carried by enough rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.lookup import BROADCAST_MAX_ROWS


def keep_supported_labels(df: DataFrame, label: str, id_col: str, threshold: int = 20,
                          max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ``label``, compared exactly, has more than ``threshold`` non-NULL ids.

    Labels are counted with a partial aggregate (a hot label costs one row per
    partition in the shuffle).  The qualifying labels are fetched with a size check and
    broadcast to a semi-join; past ``max_broadcast`` labels a shuffled semi-join, which
    AQE can split on skew, is used instead.  Rows with a NULL label never match.
    """
    counts = (df.groupBy(label).agg(F.count(id_col).alias("_n"))
              .where(F.col("_n") > F.lit(threshold)).select(label))
    kept = counts.limit(max_broadcast + 1).collect()
    if len(kept) <= max_broadcast:
        small = df.sparkSession.createDataFrame(kept, counts.schema)
        return df.join(F.broadcast(small), label, "left_semi").select(*df.columns)
    return df.join(counts, label, "left_semi").select(*df.columns)
