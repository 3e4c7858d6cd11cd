"""Order-dependent measures computed without gathering a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

# Offsets per block when a running maximum is split into blocks.
DEFAULT_BLOCK = 100_000


def max_before(df: DataFrame, groups: Sequence[str], order: str, value: str, output: str,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``output``: the greatest ``value`` among rows of the same group with a smaller ``order``.

    A plain window over each group would put a whole group (say, one busy topic
    partition) in one task.  Instead ``order`` (a non-negative integer) is cut into
    blocks of ``block`` values: the maximum of each block is an aggregate, the maximum of
    all earlier blocks is a window over the small table of block maxima, and only the
    rows of one block share a window partition.  ``order`` should be unique per group.
    """
    keyed = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    block_max = keyed.groupBy(*groups, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*groups, "_blk", F.max("_bmax").over(earlier).alias("_prev_blocks"))
    within = Window.partitionBy(*groups, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_prev_rows", F.max(value).over(within))
    joined = local.join(prefix, [*groups, "_blk"], "left")
    result = F.greatest(F.col("_prev_rows"), F.col("_prev_blocks"))
    return joined.withColumn(output, result).drop("_blk", "_prev_rows", "_prev_blocks")


def sum_before(df: DataFrame, groups: Sequence[str], order: str, value: str, output: str) -> DataFrame:
    """Add ``output``: the sum of ``value`` over the rows of the same group with a smaller ``order``.

    Rows are range-partitioned by group and ``order``, so a large group spreads over many
    tasks.  The sums of whole partitions are a table no larger than partitions plus groups.
    ``order`` should be unique per group.
    """
    ranged = materialize(df.repartitionByRange(*groups, order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*groups, "_part").agg(F.sum(value).alias("_sum"))
    parts = parts.select(*groups, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_parts_before"))
    within = Window.partitionBy(*groups, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rows_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = local.join(broadcast_if_small(parts), [*groups, "_part"])
    return joined.withColumn(output, F.col("_parts_before") + F.col("_rows_before")).drop("_part", "_parts_before", "_rows_before")
