"""Label codes, splits and folds that are exact, seeded and independent of partitioning."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small
from newsflow.operators.ranking import dense_index, rank_within

TRAIN, TEST = "train", "test"


def label_encode(df: DataFrame, label: str = "category") -> DataFrame:
    """``(category, label)``: codes 0..K-1 in ascending code-point order of the category."""
    distinct = df.select(F.col(label).alias("category")).where(F.col("category").isNotNull()).distinct()
    table, _ = dense_index(distinct, "category", "label")
    return table.select("category", F.col("label").cast("int").alias("label"))


def label_factorize(df: DataFrame, order_key: str = "id", label: str = "category") -> DataFrame:
    """``(category, label)``: codes in order of first appearance along ``order_key``."""
    firsts = df.groupBy(F.col(label).alias("category")).agg(F.min(order_key).alias("_first"))
    table, _ = dense_index(firsts, ["_first", "category"], "label")
    return table.select("category", F.col("label").cast("int").alias("label"))


def hash_rank_key(key: Column, seed: int) -> Column:
    """Lower-case hex MD5 of ``seed:key``, the seeded order used for sampling."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def _ceil_share(n: int, share: float) -> int:
    frac = Fraction(str(share))
    return math.ceil(frac * n)


def quotas(class_sizes: DataFrame, test_rows: int) -> DataFrame:
    """``(_stratum, _quota)``: test rows per class of ``(_stratum, _n)``.

    They are shared by largest remainder, ties to the larger class, then the smaller name.
    """
    total = F.lit(class_sizes.agg(F.sum("_n")).first()[0] or 1).cast("decimal(19,0)")
    product = F.col("_n").cast("decimal(19,0)") * F.lit(test_rows).cast("decimal(19,0)")
    shares = materialize(class_sizes.select(
        "_stratum", (-F.col("_n")).alias("_smaller"), (-(product % total)).alias("_lacking"),
        ((product - product % total) / total).cast("long").alias("_whole")))
    left = test_rows - (shares.agg(F.sum("_whole")).first()[0] or 0)
    ranked, _ = dense_index(shares, ["_lacking", "_smaller", "_stratum"], "_place")
    return ranked.select("_stratum", (F.col("_whole") + (F.col("_place") < left).cast("long")).alias("_quota"))


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 0, label: str = "category",
                     key: str = "id", stratify: bool = True) -> DataFrame:
    """Add ``split`` (``train``/``test``): a seeded split keeping each class's share.

    The test size is ``ceil(test_share * N)``; with ``stratify`` it is shared between
    classes by largest remainder.  Within a class, rows rank by :func:`hash_rank_key`
    then by key, and the first quota rows are the test part.
    """
    stratum = F.col(label) if stratify else F.lit("")
    staged = df.withColumn("_stratum", stratum).withColumn("_h", hash_rank_key(F.col(key), seed))
    sizes = materialize(staged.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_n")))
    n = sizes.agg(F.sum("_n")).first()[0] or 0
    quota_df = broadcast_if_small(quotas(sizes, _ceil_share(n, test_share)))
    ranked = rank_within(staged, ["_stratum"], ["_h", key], "_rank")
    out = ranked.join(quota_df, "_stratum")
    split = F.when(F.col("_rank") < F.col("_quota"), F.lit(TEST)).otherwise(F.lit(TRAIN))
    return out.withColumn("split", split).drop("_stratum", "_h", "_rank", "_quota")


def stratified_kfold(df: DataFrame, k: int = 5, label: str = "category", key: str = "id") -> DataFrame:
    """Add ``fold_idx``: contiguous folds in key order within each class, larger folds first."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(df, [label], [key], "_rank").join(broadcast_if_small(sizes), label)
    q = F.floor(F.col("_n") / F.lit(k))
    m = F.col("_n") - q * F.lit(k)
    big = m * (q + F.lit(1))
    fold = F.when(F.col("_rank") < big, F.floor(F.col("_rank") / (q + F.lit(1)))).otherwise(
        m + F.floor((F.col("_rank") - big) / q))
    return ranked.withColumn("fold_idx", fold.cast("int")).drop("_rank", "_n")


def head_sample(df: DataFrame, n: int, order: str = "id") -> DataFrame:
    """The first ``n`` rows in ``order`` (NULL last): a fixed, reproducible sample."""
    return df.orderBy(F.col(order).asc_nulls_last()).limit(n)
