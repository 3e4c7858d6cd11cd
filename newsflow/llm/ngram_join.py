"""Linking documents whose sets of word n-grams overlap, by Jaccard similarity.

A document's set holds its distinct 3-word shingles, as 64-bit hashes.  The join
runs in three steps:

1. Documents with equal sets are one node from here on, however many they are.
2. Candidates.  The shingles are hashed into groups, so few that each holds many shingles,
   but enough that two similar sets have a fifth or more of their groups equal.  Sets that
   share any of 64 groups are in one neighbourhood, whatever other sets share it.  The
   chance that a link's two sets share none is about one in a million at the least
   similarity, and falls fast above it.  Sets with only a passage in common rarely share any.
3. Verification.  Within a neighbourhood, each set's group counts are a point, and an
   R-tree holds the points.  The sum over all groups of the smaller count is the most
   that two sets can have in common, and with a box's upper corner, the most that a set
   shares with anything in the box.  The tree is only asked about sets that share a group with
   each other, since a large neighbourhood is mostly a chain of sets that do not.  Pairs
   within the bound are compared in full, unless they are already connected, so a large
   group of near copies costs little more than one comparison for each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.components import connected_components
from newsflow.llm.rows import packed, unpacked
from newsflow.llm.words import mix, word_slices
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

# Sizes of sets that are grouped alike differ by this factor at most.
SIZE_STEP = 1.5

# Groups that are compared; candidates share at least one.
GROUPS = 64

# Coordinates of the count vectors, and points in one box of the tree.
DIMENSIONS = 256
BOX = 32

# Shingles that one task compares at most; larger neighbourhoods are split into blocks,
# and every two blocks meet in a task.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted; a text of fewer words is one shingle, without words none."""
    for words in word_slices(texts, lower=True):
        runs = [words.runs(k) for k in range(1, size + 1)]
        for first, last in zip(words.bounds[:-1], words.bounds[1:]):
            k = min(size, last - first)
            yield np.unique(runs[k - 1][first:last - k + 1]) if k else np.zeros(0, dtype=np.uint64)


def _node(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _text_hash() -> Column:
    """Tells texts apart that share an id."""
    return F.xxhash64(F.col("text").cast("string"))


def shingled(docs: DataFrame, size: int = 3) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, node)``: the size and a digest of each row's set; no words, no node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _node(s)) for s in shingle_sets(batch.column(1), size)]
            counts, nodes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64()),
                                              pa.array(nodes, pa.int64())], names=["doc_id", "text_hash", "n_shingles", "node"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash().alias("text_hash")).mapInArrow(
        digest, "doc_id long, text_hash long, n_shingles long, node long")


def _size_class(n: int) -> int:
    return math.floor(math.log(n) / math.log(SIZE_STEP) + 1e-9)


def group_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the shingles in each of :data:`GROUPS` groups, for sorted ``shingles``.

    A set is grouped once for its own size class and once for that of its smallest partners.
    """
    n, out = len(shingles), []
    for size_class in {_size_class(math.ceil(n * percent / 100)), _size_class(n)} if n else ():
        # the most shingles by which a set of this class and a larger similar one differ
        differ = math.ceil(SIZE_STEP ** (size_class + 1)) * (100 - percent) // percent
        if not differ:
            continue  # only equal sets are similar enough
        cut = differ * 5 // 8 + 2  # with so many groups, a fifth or more are equal
        group = ((shingles >> np.uint64(32)) * np.uint64(cut)) >> np.uint64(32)
        part = shingles[:np.searchsorted(group, GROUPS)]
        for deal in range(-(-GROUPS // cut)):
            dealt = mix(part + np.uint64(deal))
            group = ((mix(dealt) if deal else part) >> np.uint64(32)) * np.uint64(cut) >> np.uint64(32)
            sums = np.zeros(min(cut, GROUPS), dtype=np.uint64)
            np.add.at(sums, group.astype(np.int64), dealt)
            label = np.arange(len(sums), dtype=np.uint64) + np.uint64((size_class << 40) + (deal << 20) + 1)
            out.append(mix(sums ^ mix(label))[sums > 0])
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def candidate_edges(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, hub)``: nodes that share a group's shingles with the smallest node that has them."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, nodes = [], []
            for shingles in shingle_sets(batch.column(0), size):
                signs.append(group_signatures(shingles, percent))
                nodes.append(np.full(len(signs[-1]), _node(shingles) or 0, dtype=np.int64))
            if signs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signs).view(np.int64)),
                                                  pa.array(np.concatenate(nodes))], names=["sign", "node"])

    # rows of equal sets are summed before they are shuffled
    signed = docs.select(F.col("text").cast("string")).mapInArrow(sign, "sign long, node long")
    shared = (signed.groupBy("sign").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
              .where(F.col("hub") < F.col("last")).drop("last"))
    return signed.join(shared, "sign").where(F.col("node") > F.col("hub")).select("node", "hub").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """``(doc_id, node, root, one, other)``: the tasks in which each member of a neighbourhood is compared."""
    sizes = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = members.join(broadcast_if_small(sizes), "root").select("*", block.alias("block")).select("*", partner.alias("with"))
    return (dealt.where((F.col("blocks") == 1) | (F.col("block") != F.col("with")))
            .select("doc_id", "node", "root", F.least("block", "with").alias("one"),
                    F.greatest("block", "with").alias("other")))


class CountTree:
    """An R-tree, packed one level deep, over the group counts of shingle sets."""

    def __init__(self, sets: list[np.ndarray]):
        dims = int(math.log2(DIMENSIONS))
        self.points = np.stack([np.bincount((s >> np.uint64(64 - dims)).astype(np.int64), minlength=DIMENSIONS)
                                for s in sets]).astype(np.int32)
        # neighbours in size, then along the first coordinates, share a box
        self.sizes = self.points.sum(axis=1)
        order = np.lexsort((*self.points[:, :2].T, self.points[:, : DIMENSIONS // 2].sum(axis=1), self.sizes))
        starts = np.arange(0, len(sets), BOX)
        self.corner = np.maximum.reduceat(self.points[order], starts, axis=0)
        self.least = np.minimum.reduceat(self.sizes[order], starts)
        self.box = np.empty_like(order)
        self.box[order] = np.arange(len(sets)) // BOX

    def within_bound(self, i: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Those of the sets ``wanted`` that may be similar to set ``i`` by their counts."""
        point, size = self.points[i], self.sizes[i]

        def near(corners: np.ndarray, least: np.ndarray) -> np.ndarray:
            return np.minimum(corners, point).sum(axis=1) * (100 + percent) >= percent * (size + least)

        boxes, inside = np.unique(self.box[wanted], return_inverse=True)
        found = wanted[near(self.corner[boxes], self.least[boxes])[inside]]
        return found[near(self.points[found], self.sizes[found])]


class SharedGroups:
    """Tells which sets have a group of shingles in common (see :func:`group_signatures`)."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        signs = [group_signatures(s, percent) for s in sets]
        self.bounds = np.cumsum([0, *map(len, signs)])
        signs = np.concatenate(signs)
        order = np.argsort(signs, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), np.diff(self.bounds))[order]
        self.after = np.empty_like(order)
        self.after[order] = np.arange(1, len(order) + 1)
        self.ends = np.searchsorted(signs[order], signs, side="right")

    def later(self, i: int) -> np.ndarray:
        """The sets after set ``i`` that share a group with it."""
        own = slice(self.bounds[i], self.bounds[i + 1])
        shared = [self.owners[after:end] for after, end in zip(self.after[own], self.ends[own]) if after < end]
        return np.unique(np.concatenate(shared)) if shared else np.zeros(0, dtype=np.int64)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its component, under links of the given similarity in percent."""
    component = np.arange(len(sets))
    if len(sets) < 2:
        return component
    tree, groups = CountTree(sets), SharedGroups(sets, percent)
    for i in range(len(sets)):
        partners = groups.later(i)
        partners = partners[component[partners] != component[i]]
        for j in tree.within_bound(i, partners, percent) if len(partners) else ():
            if component[j] == component[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common * (100 + percent) >= percent * (len(sets[i]) + len(sets[j])):
                component[component == component[j]] = component[i]
    return component


def _linked_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, root, component_id)``; rows with a common ``root`` are linked, those without words have none."""
    rows = materialize(shingled(docs, size))
    nodes = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    near = connected_components(candidate_edges(docs, size, percent))
    near = near.union(near.select("root", "root").distinct())
    members = materialize(nodes.where(F.col("doc_id").isNotNull()).join(near, "node"))
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(broadcast_if_small(_blocks(members)), "doc_id").select("root", "one", "other", "node", "text"))

    def compare(table: pa.Table) -> pa.Table:
        names = np.asarray(table["node"])
        sets = list(shingle_sets(table["text"], size))
        own = [i for i, s in enumerate(sets) if _node(s) == names[i]]  # not another text of the same id
        component = link_sets([sets[i] for i in own], percent)
        names = names[own]
        return pa.table({"node": names, "hub": names[component]})

    links = texts.groupBy("root", "one", "other").applyInArrow(compare, "node long, hub long")
    linked = connected_components(links)
    root = F.coalesce("root", "node")
    grouped = materialize(nodes.join(linked, "node", "left").select("node", "doc_id", root.alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "root").select("node", "root", "component_id")
    return rows.join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id"))


def ngram_components(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets' Jaccard similarity is at least ``percent``
    hundredths; ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included.  Texts without words are linked with nothing.  Rows without a ``doc_id`` link
    others like any row, and get an id if a linked row has one.
    """
    return _linked_rows(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each component: one with the smallest ``doc_id``.

    By default documents are near copies when their sets of 5-word shingles have a Jaccard
    similarity of 0.8 or more.  Rows are told apart by id and text, so another text with the
    id of a near copy stays.  Of rows that repeat both, any one stays.  All rows without an
    id or without words stay.
    """
    texts = materialize(_linked_rows(docs, size, percent).where("doc_id is not null and root is not null")
                        .groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows")))
    groups = (texts.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.sum("rows").alias("size"))
              .where("size > 1").drop("size"))
    stays = F.struct("doc_id", "text_hash") == F.col("first")
    judged = materialize(texts.join(broadcast_if_small(groups), "root").select(
        F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash"), stays.alias("stays"), "rows"))
    same = (F.col("id") == F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash"))
    rows = docs.select(packed(docs).alias("row"), F.col("doc_id").alias("id"), _text_hash().alias("text_hash"))
    kept = rows.join(broadcast_if_small(judged.where("not stays")), same, "left_anti")
    repeated = judged.where("stays and rows > 1")
    if not repeated.isEmpty():
        repeated = broadcast_if_small(repeated)
        one = kept.join(repeated, same, "left_semi").groupBy("id", "text_hash").agg(F.first("row").alias("row"))
        kept = kept.join(repeated, same, "left_anti").select("row").union(one.select("row"))
    return kept.select(*unpacked("row", docs.columns))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, and the group of near copies it belongs to."""
    return ngram_components(read_table(spark, base_dir, "documents"))
