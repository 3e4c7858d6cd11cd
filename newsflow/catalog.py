"""Access to the input tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of the folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_stream_path(base_dir: str, name: str) -> str:
    """A path for ``readStream`` that matches the table whether it is one file or a folder.

    A file stream source needs a folder or a glob; the one-character class turns the
    table's own path into a glob that matches just that path.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def table_schema(spark: SparkSession, base_dir: str, name: str):
    return read_table(spark, base_dir, name).schema
