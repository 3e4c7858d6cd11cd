"""Finding benchmark passages in training documents by winnowing.

Words are runs of ASCII letters, digits and other characters, with A-Z compared as a-z.
A window is 10 consecutive words of a benchmark item; an item of fewer words is one
window.  The smallest hash of the 5-word runs inside a window is its fingerprint, so
any 10 words that a document shares with an item share a fingerprint: none is missed.

A bitmap of the benchmark's fingerprints, of fixed size, goes to every task.  A document's
windows with a marked fingerprint, few for clean text, are then joined with the
benchmark's windows on a hash of all their words, and hits that touch or overlap extend
each other to the whole passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.rows import packed, unpacked
from newsflow.llm.words import ALPHANUMERIC, Words, sliding_min, word_slices
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

WINDOW = 10

# Words in the runs whose smallest hash is a window's fingerprint.
RUN = 5

# Bits of the fingerprint bitmap: 8 MB in every task, whatever the benchmark's size.
# When many are set, more windows than needed are joined; results do not change.
MARK_BITS = 1 << 26

_WINDOW_TYPE = "struct<at:int,size:int,h:long,check:int>"


def _fingerprints(words: Words, size: int) -> np.ndarray:
    """The fingerprint of the ``size``-word window that starts at each word."""
    run = min(RUN, size)
    return sliding_min(words.runs(run), size - run + 1) if len(words.hashes) >= size else words.hashes[:0]


def _window_hashes(words: Words, size: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    check = words.runs(size, 0xC2B2AE3D27D4EB4F)[at] >> np.uint64(32)
    return words.runs(size)[at].view(np.int64), check.astype(np.uint32).view(np.int32)


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, size, h, check, mark)``: the distinct windows of every item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), ALPHANUMERIC, lower=True):
                for size in range(1, window + 1):
                    at = words.run_starts(size)
                    text = words.text_of_word[at]
                    own = words.counts[text] == size if size < window else np.ones(len(at), dtype=bool)
                    at, text = at[own], text[own]
                    if len(at):
                        h, check = _window_hashes(words, size, at)
                        mark = (_fingerprints(words, size)[at] & np.uint64(MARK_BITS - 1)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(words.first_text + text)),
                             pa.array(np.full(len(at), size, dtype=np.int32)), pa.array(h), pa.array(check),
                             pa.array(mark)], names=["item_id", "size", "h", "check", "mark"])

    return (items.select(F.col("item_id").cast("string"), "text")
            .mapInArrow(split, "item_id string, size int, h long, check int, mark long").distinct())


def _marks(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The bitmap of fingerprints, and the window sizes that occur."""
    block = 32_768
    blocks = windows.groupBy(F.floor(F.col("mark") / block).alias("block")).agg(
        F.bitmap_construct_agg(F.col("mark") % block).alias("bits"))
    marks = np.zeros(MARK_BITS // 8, dtype=np.uint8)
    for row in blocks.collect():  # never more than the bitmap takes
        start = row["block"] * block // 8
        marks[start:start + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return marks, sorted(r["size"] for r in windows.select("size").distinct().collect())


def _scanned(docs: DataFrame, marks: np.ndarray, sizes: list[int]) -> DataFrame:
    """``(doc_id, key, n_words, windows)`` per row: its words and the windows worth a look."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(2), ALPHANUMERIC, lower=True):
                found = []
                for size in sizes:
                    at = words.run_starts(size)
                    mark = (_fingerprints(words, size)[at] & np.uint64(MARK_BITS - 1)).astype(np.int64)
                    at = at[(shared.value[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1]
                    if len(at):
                        found.append((at, np.full(len(at), size), *_window_hashes(words, size, at)))
                at, size, h, check = map(np.concatenate, zip(*found)) if found else [np.zeros(0, dtype=np.int64)] * 4
                text = words.text_of_word[at]
                order = np.argsort(text, kind="stable")
                ends = np.searchsorted(text[order], np.arange(len(words.counts) + 1))
                fields = [pa.array((at - words.bounds[text])[order].astype(np.int32)),
                          pa.array(size[order].astype(np.int32)), pa.array(h[order].astype(np.int64)),
                          pa.array(check[order].astype(np.int32))]
                windows = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                   pa.StructArray.from_arrays(fields, ["at", "size", "h", "check"]))
                rows = batch.slice(words.first_text, len(words.counts))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(words.counts), windows],
                                                 names=["doc_id", "key", "n_words", "windows"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), F.col("text").cast("string"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(scan, f"doc_id {id_type}, key long, n_words long, windows array<{_WINDOW_TYPE}>")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, key, n_words, n_hit, item_ids)``: the words of each row that lie in benchmark windows, and whose.

    ``key`` is a hash of the text, which tells rows apart that share an id.  NULL and empty
    texts have no words; items without words match nothing.  ``item_ids`` are strings,
    sorted, each once.
    """
    known = materialize(benchmark_windows(items, window))
    marks, sizes = _marks(known)
    rows = materialize(_scanned(docs, marks, sizes))
    row, same = ["doc_id", "key"], ["size", "h", "check"]
    looked_at = rows.where(F.size("windows") > 0).distinct().select(*row, F.explode("windows").alias("w")).select(*row, "w.*")
    hits = looked_at.join(broadcast_if_small(known.select(*same).distinct()), same, "left_semi")
    # each window covers its words; the distinct ones are counted
    covered = F.flatten(F.transform(F.collect_list(F.struct("at", "size")),
                                    lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1)))
    words = hits.groupBy(*row).agg(F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    owners = (hits.select(*row, *same).distinct().join(broadcast_if_small(known.select(*same, "item_id")), same)
              .groupBy(*row).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    found = words.alias("w").join(owners.alias("o"), _same_row("w", "o"), "left").select("w.*", "item_ids")
    return rows.alias("r").join(found.alias("f"), _same_row("r", "f"), "left").select(
        "r.doc_id", "r.key", "r.n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _same_row(a: str, b: str):
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.key") == F.col(f"{b}.key"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold any benchmark window; all other rows and columns stay."""
    found = contamination(docs, items, window).where(F.col("n_hit") > 0).select("doc_id", "key").distinct()
    keyed = docs.select(packed(docs).alias("row"), "doc_id", F.xxhash64("text").alias("key"))
    return (keyed.alias("d").join(broadcast_if_small(found).alias("f"), _same_row("d", "f"), "left_anti")
            .select(*unpacked("row", docs.columns)))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, the items they come from, and a verdict."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
