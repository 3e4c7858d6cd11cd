"""Cutting lineage: materialising an intermediate result in the checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from newsflow.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return it read from there.

    The rows are cached while the checkpoint is written, so the plan runs once rather
    than once for the count and once more for the checkpoint files; the cache is
    released afterwards.  Later failures recompute from the checkpoint, not from the
    sources.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    checkpointed = cached.checkpoint(eager=True)
    cached.unpersist()
    return checkpointed
