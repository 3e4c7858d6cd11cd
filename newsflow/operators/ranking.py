"""Exact, dense ranks over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small


def dense_index(df: DataFrame, order: str | Sequence[str], output: str,
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows 0..n-1 in ``order`` (which should be unique); returns (table, n).

    The rows are range-partitioned on ``order`` and sorted within each partition; a
    row's number is the count of rows in earlier partitions (a table with one row per
    partition, fetched to the driver) plus its position in its own partition.  The
    ordered table is checkpointed first, so both passes see the same partitions.  The
    offsets table has one row per partition, so broadcasting it is bounded by the
    partition count, not by the data.
    """
    order = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in order]
    ranged = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = ranged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = total
        total += row["_n"]
    if not offsets:
        return ranged.drop("_mid").withColumn(output, F.lit(None).cast("long")), 0
    table = spark.createDataFrame(sorted(offsets.items()), "_pid long, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    indexed = (ranged.withColumn("_pid", pid).join(F.broadcast(table), "_pid")
               .withColumn(output, (F.col("_off") + local).cast("long")).drop("_mid", "_pid", "_off"))
    return indexed, total


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], output: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``output``: the 0-based position of each row within its group in ``order``.

    A window per group would gather a whole group, however large, into one task.
    Here the rows are range-partitioned on ``(groups, order)``, so a big group spreads
    over many partitions; each partition is sorted, and a row's rank is the number of
    rows of its group in earlier partitions plus its position among them in its own.
    The per-(partition, group) counts form a table no larger than partitions plus
    groups; its running sums are a window over that small table.  ``order`` should make
    rows unique within a group; NULL sorts after every value; NULL group values are not
    supported.
    """
    groups, order = list(groups), list(order)
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in groups + order]
    ranged = (df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = materialize(ranged).withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    pieces = ranged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = ranged.join(broadcast_if_small(pieces), ["_pid", *groups])
    rank = F.col("_off") + F.col("_mid") - F.col("_first")
    return joined.withColumn(output, rank.cast("long")).drop("_mid", "_pid", "_off", "_first")

