"""Carrying whole input rows through a step that only looks at some of their columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows whose texts a Python worker holds as strings at a time.
SLICE_ROWS = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what is made of each stays small however long the texts are."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def packed(df: DataFrame, *keep: str) -> Column:
    """Every column of ``df`` but ``keep`` in one struct, so that no name can clash with a step's own."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns if c not in keep])


def unpacked(struct: str, columns: list[str], **replaced: Column) -> list[Column]:
    """The columns back in their order; those in ``replaced`` get a new value."""
    return [replaced[c].alias(c) if c in replaced else F.col(f"{struct}.{quoted(c)}").alias(c) for c in columns]
