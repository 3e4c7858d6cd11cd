"""Mapping raw category labels onto the canonical taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.strings import canonical_key
from newsflow.operators.lookup import broadcast_if_small


def taxonomy_lookup(category_map: DataFrame) -> DataFrame:
    """The taxonomy as a small ``(_tax_key, _tax_canonical)`` table, broadcast when small."""
    return broadcast_if_small(
        category_map.select(F.col("raw").alias("_tax_key"), F.col("canonical").alias("_tax_canonical")))


def remap_category(df: DataFrame, category_map: DataFrame, column: str = "category",
                   output: str | None = None, lookup: DataFrame | None = None) -> DataFrame:
    """Replace a raw label by its canonical category.

    The key is ``upper(trim(label))`` (spaces only, full Unicode case mapping).  A key
    that equals a taxonomy ``raw`` value exactly takes its ``canonical``; any other key
    is kept as the category; NULL stays NULL.  The column keeps its position.
    """
    output = output or column
    lk = lookup if lookup is not None else taxonomy_lookup(category_map)
    keyed = df.withColumn("_tax_key", canonical_key(F.col(column)))
    joined = keyed.join(lk, "_tax_key", "left")
    mapped = F.coalesce(F.col("_tax_canonical"), F.col("_tax_key"))
    cols = [mapped.alias(output) if c == output else F.col(c) for c in df.columns]
    if output not in df.columns:
        cols.append(mapped.alias(output))
    return joined.select(*cols)


def category_remap_table(raw_articles: DataFrame, category_map: DataFrame) -> DataFrame:
    """Every distinct raw label of a table with its canonical category and row count."""
    labels = raw_articles.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("n"))
    mapped = remap_category(labels.withColumn("category", F.col("raw_category")), category_map)
    return mapped.select("raw_category", "category", "n")
