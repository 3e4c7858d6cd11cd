"""CSV tables: the archive export, the landing table and cleansed snapshots.

Spark's CSV reader maps both an unquoted empty field and a quoted empty field to
NULL by default.  The readers here keep them apart: a quoted empty field is read
through a sentinel and turned back into the empty string, an unquoted one is NULL.
Leading and trailing spaces are always kept.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.operators.archive import ARCHIVE_COLUMNS
from newsflow.operators.lineage import materialize

# Stands for a quoted empty field while parsing; it cannot occur in text read as UTF-8.
_EMPTY_SENTINEL = "\u0000\u0001empty\u0001\u0000"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The archive export: double quotes, backslash escapes (``\"`` and ``\\``).
ARCHIVE_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": "\\", "multiLine": "true", **_KEEP_SPACES}

# Tables written by this package: RFC 4180 quoting, a quote inside a field is doubled.
TABLE_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', **_KEEP_SPACES}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f"`{c}`") == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
                       if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes])


def read_csv_by_header(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None,
                       options: dict[str, str]) -> DataFrame:
    """Read CSV files naming columns from their header, every column a string.

    No schema is imposed, because a schema would be applied by position and ignore the
    header; the wanted ``columns`` are then picked by name.  ``multiLine`` keeps records
    whose quoted values span lines.  A directory written by a streaming file sink is read
    through the sink's log, so files it never committed are ignored.
    """
    reader = spark.read.options(**options).option("multiLine", "true").option("emptyValue", _EMPTY_SENTINEL)
    df = _restore_empty(reader.csv(path))
    if columns is None:
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])


# Files whose first lines are read at once.
HEADER_THREADS = 32


def _first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file, compressed or not; nothing after it is fetched but the rest of a buffer."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def files_by_header(spark: SparkSession, path: str | Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, grouped by the column names in their first line.

    First lines are read through the file system, as folders are listed, so that no Spark job
    is needed for a file.
    """
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]

    def header(file: str) -> tuple[str, ...]:
        line = _first_line(spark, file)
        return tuple(next(csv.reader([line.removeprefix("\ufeff")]))) if line else ()

    groups: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for file, names in zip(files, pool.map(header, files)):
            groups.setdefault(names, []).append(file)
    groups.pop((), None)
    return groups


def _picked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string").alias(c) for c in columns])


def _strings(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in names])


def archive_csv_scan(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = ARCHIVE_COLUMNS) -> DataFrame:
    """The news archive export: double-quote quoting, backslash escapes, columns by each file's own header."""
    reader = spark.read.options(**ARCHIVE_CSV_OPTIONS).option("emptyValue", _EMPTY_SENTINEL)
    parts = [_picked(_restore_empty(reader.schema(_strings(names)).csv(files)), columns)
             for names, files in files_by_header(spark, path).items()]
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], _strings(columns)))


def table_csv_scan(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """A CSV table written by :func:`write_csv_snapshot` or by the landing stream."""
    return read_csv_by_header(spark, path, columns, TABLE_CSV_OPTIONS)


def write_csv_snapshot(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header and no ``_SUCCESS`` marker.

    ``single_file`` gathers the rows into one file through ``repartition(1)``, which
    keeps the work before it parallel (``coalesce(1)`` would run the whole plan in one
    task).  At scale leave it off: many files are written in parallel.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").options(**TABLE_CSV_OPTIONS)
     .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .csv(path))
    return path


def tolerant_csv_scan(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``columns`` of all CSV files of a folder, by each file's own header, skipping over-long rows.

    A row with more fields than the header is dropped; a row with fewer keeps its fields
    and gets NULL for the missing ones.  Empty fields are NULL.  Spark flags both kinds of
    row, so they are told apart by the separators outside quotes.  The result is
    checkpointed with all its columns, because a later projection of fewer columns would
    let the parser accept the bad rows again.
    """
    corrupt = "_corrupt_record"
    outside_quotes = F.regexp_replace(F.col(corrupt), r'"[^"]*"', "")
    parts = []
    for names, files in files_by_header(spark, path).items():
        df = (spark.read.schema(_strings([*names, corrupt])).options(**TABLE_CSV_OPTIONS)
              .options(multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=corrupt).csv(files))
        too_long = F.col(corrupt).isNotNull() & (F.size(F.split(outside_quotes, ",", -1)) > len(names))
        parts.append(_picked(materialize(df.where(~too_long).drop(corrupt)), columns))
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], _strings(columns)))
