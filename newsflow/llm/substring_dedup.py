"""Removing passages that an earlier document already has, word for word.

A window is 50 consecutive words.  Every word that lies in a window which also starts in
a document with a smaller ``doc_id`` goes, so each repeated passage stays once.

Grouping every window of a corpus would shuffle many times its size, so a count-min
sketch is taken first.  Each window is counted under its anchor, the smallest hash of
the short word runs inside it; equal windows have equal anchors, and neighbouring
windows mostly share one.  Partitions count their anchors, the counts are summed cell by
cell, and cells that two documents reach are marked.  A cell never holds less than a
window's true count, so the second pass, which groups only windows in marked cells by
their hash, misses none.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.catalog import read_table
from newsflow.llm.rows import packed, unpacked
from newsflow.llm.words import Words, mix, sliding_min, word_slices

WINDOW = 50

# Words in the runs that anchors are chosen from.
ANCHOR_RUN = 24

# Cells in each of the sketch's two lines.  The marks take 2 * CELLS / 8 bytes, 32 MB, in
# every task, however large the corpus is.  A fuller sketch marks more windows than
# needed, which costs time but changes no result.
CELLS = 1 << 27

# Bits in one block of marks, as built by bitmap_construct_agg.
BLOCK_BITS = 32_768

# Anchors that a task gathers before it sums them.
GATHERED = 1_000_000


def _anchors(words: Words, window: int) -> np.ndarray:
    """The anchor of the window that starts at each word."""
    run = min(ANCHOR_RUN, window)
    return sliding_min(words.runs(run), window - run + 1)


def _cells(anchors: np.ndarray, cells: int) -> np.ndarray:
    """The anchors' cells in both lines, the second line's numbered after the first's."""
    first = anchors & np.uint64(cells - 1)
    second = (mix(anchors) & np.uint64(cells - 1)) + np.uint64(cells)
    return np.stack([first, second]).astype(np.int64)


def repeated_cells(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> np.ndarray:
    """The marks of the merged sketch, one bit for each cell that at least two documents reach."""

    def summed(gathered: list[np.ndarray]) -> pa.RecordBatch:
        cell, count = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(np.minimum(count, 2).astype(np.int32))],
                                          names=["cell", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for words in word_slices(batch.column(0)):
                at = words.run_starts(window)
                # once for each document: its number sets equal anchors of two documents apart
                own = words.text_of_word[at].astype(np.uint64)
                anchors = _anchors(words, window)[at] if len(at) else np.zeros(0, dtype=np.uint64)
                _, first = np.unique(anchors ^ mix(own + np.uint64(1)), return_index=True)
                gathered.append(_cells(anchors[first], cells).ravel())
                size += gathered[-1].size
            if size > GATHERED:
                yield summed(gathered)
                gathered, size = [], 0
        if size:
            yield summed(gathered)

    marked = (docs.select("text").mapInArrow(count, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))
              .where(F.col("n") > 1))
    blocks = marked.groupBy(F.floor(F.col("cell") / BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.col("cell") % BLOCK_BITS).alias("bits"))
    marks = np.zeros(2 * max(cells, BLOCK_BITS) // 8, dtype=np.uint8)
    for row in blocks.collect():  # never more than the marks take
        start = row["block"] * BLOCK_BITS // 8
        marks[start:start + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return marks


def _marked(marks: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (marks[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def _tag(text: bytes) -> int:
    """Tells texts apart that share an id."""
    return zlib.crc32(text) >> 1


_WINDOWS = "doc_id long, place long, h long, check int"


def candidate_windows(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``(doc_id, place, h, check)`` of every window whose anchor two documents may share.

    ``h`` and ``check`` are 96 bits of hash over its words; ``place`` is the number of its
    first word, below a tag of the text.
    """
    marks = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cells))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for words in word_slices(batch.column(1)):
                at = words.run_starts(window)
                if not len(at):
                    continue
                # neighbours mostly share their anchor, so each run of equal ones is looked up once
                anchors = _anchors(words, window)[at]
                change = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                looked_up = _marked(marks.value, _cells(anchors[change], cells)).all(axis=0)
                at = at[np.repeat(looked_up, np.diff(np.append(change, len(at))))]
                if not len(at):
                    continue
                text = words.text_of_word[at]
                tags = np.zeros(len(words.counts), dtype=np.int64)
                for i in np.unique(text):
                    tags[i] = _tag(words.buf[words.offsets[i]:words.offsets[i + 1]])
                place = (tags[text] << 32) | (at - words.bounds[text])
                h = words.runs(window)[at].view(np.int64)
                check = (words.runs(window, 0xC2B2AE3D27D4EB4F)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[words.first_text + text]), pa.array(place), pa.array(h), pa.array(check)],
                    names=["doc_id", "place", "h", "check"])

    return (docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(find, _WINDOWS))


def repeated_places(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``(doc_id, places)``: the windows that also start in a document with a smaller id."""
    windows = candidate_windows(docs, window, cells)
    firsts = (windows.groupBy("h", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where(F.col("first") < F.col("last")).drop("last"))
    later = windows.join(firsts, ["h", "check"]).where(F.col("doc_id") > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def without_repeats(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``(row, text, n_words, n_removed)``: the other columns packed, the text without its repeated words."""
    places = repeated_places(docs, window, cells).withColumnRenamed("doc_id", "repeated_id")
    row = packed(docs, "text")
    joined = (docs.select(row.alias("row"), F.col("text").cast("string").alias("text"), F.col("doc_id").alias("id"))
              .join(places, F.col("id") == F.col("repeated_id"), "left").select("row", "text", "places"))
    schema = T.StructType([*joined.schema.fields[:2], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column(1), batch.column(2)
            kept, counts, removed = texts.to_pylist(), [], np.zeros(len(texts), dtype=np.int64)
            for words in word_slices(texts, hashed=False):
                counts.append(words.counts)
                for i in np.flatnonzero(places.slice(words.first_text, len(words.counts)).is_valid()):
                    text = words.buf[words.offsets[i]:words.offsets[i + 1]].tobytes()
                    found = np.asarray(places[words.first_text + int(i)].values)
                    found = found[found >> 32 == _tag(text)] & 0xFFFFFFFF
                    span = slice(words.bounds[i], words.bounds[i + 1])
                    starts = words.starts[span] - words.offsets[i]
                    kept[words.first_text + i], removed[words.first_text + i] = _cut(text, starts, found, window)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, type=pa.string()), pa.array(np.concatenate(counts)),
                 pa.array(removed)], names=["row", "text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, schema)


def _cut(text: bytes, starts: np.ndarray, found: np.ndarray, window: int) -> tuple[str, int]:
    """``text`` without the words that the windows from the words ``found`` on cover, and their number."""
    steps = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(steps, found, 1)
    np.add.at(steps, found + window, -1)
    gone = np.cumsum(steps[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    parts, end = [], 0
    for first, last in edges.reshape(-1, 2):
        parts.append(text[end:starts[first]])
        end = starts[last] if last < len(starts) else len(text)
    return (b"".join(parts) + text[end:]).decode(), int(gone.sum())


def dedup_substrings(docs: DataFrame, window: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """``docs`` with every word removed that lies in a window of an earlier document.

    All rows and columns stay.  White space around removed words goes with them.  Texts
    shorter than a window, empty texts and NULL stay as they are, as do rows without a
    ``doc_id``, whose windows count for no other row.  Rows that share an id are not
    earlier than each other.
    """
    return without_repeats(docs, window, cells).select(*unpacked("row", docs.columns, text=F.col("text")))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a passage of an earlier one, and a digest of the rest."""
    cleaned = without_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("row.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
