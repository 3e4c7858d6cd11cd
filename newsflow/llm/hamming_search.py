"""Nearest neighbours of vectors, by multi-index hashing of binary codes.

Vectors become 1,024-bit codes, one bit for each of as many fixed random directions.  A
code has 64 segments of 16 bits, and an index has a table for each.  A search looks up the
query's own segments first, then those that differ in one bit, in two, and so on.  Two codes
at distance d have a segment pair at distance d/64 or less, so after each step all codes up
to some distance are known to be found; the search ends when enough codes are that near.
Codes only approximate angles, so many more are fetched than asked for, and the vectors'
own cosine distance puts them in order.

Vectors and queries are dealt into blocks, and every block of queries is searched in every
block of vectors.  Each block gives its own candidates, so a larger table loses no more
neighbours than a small one.  Equal vectors are one, however many there are.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.operators.lineage import materialize

BITS, SEGMENTS = 1024, 64
SEGMENT_BITS = BITS // SEGMENTS

# Codes that are fetched from each block for every neighbour asked for.
CANDIDATES = 20

# Vectors that one task indexes, and queries that it searches for.
INDEX_BLOCK = 16_384
QUERY_BLOCK = 32_768


@cache
def _directions(n: int) -> np.ndarray:
    """Random directions in ``n`` dimensions, at right angles to each other as far as there is room."""
    rng, width = np.random.default_rng(n), min(n, BITS)
    return np.hstack([np.linalg.qr(rng.standard_normal((n, width)))[0] for _ in range(-(-BITS // width))])[:, :BITS]


def binary_codes(vectors: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each vector, with one bit for each direction: on which side of it the vector lies."""
    return np.packbits(vectors @ _directions(vectors.shape[1]) > 0, axis=1).view(np.uint64)


@cache
def _flips(radius: int) -> np.ndarray:
    """All segments with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], dtype=np.int64)


class SegmentIndex:
    """For each segment, the codes in the order of its value, and where each value begins."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = self._segments(codes)
        self.order = np.argsort(values, axis=0, kind="stable").T.ravel()
        self.begins = np.concatenate([[0], np.cumsum(np.bincount(values.ravel(), minlength=SEGMENTS << SEGMENT_BITS))])

    @staticmethod
    def _segments(codes: np.ndarray) -> np.ndarray:
        """Each code's segments, numbered on from one segment's values to the next's."""
        return codes.view(np.uint16).astype(np.int64) + (np.arange(SEGMENTS) << SEGMENT_BITS)

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest codes' numbers and distances; of equal distances the first codes."""
        k, segments = min(k, len(self.codes)), self._segments(query)[:, None]
        found = np.zeros(0, dtype=np.int64)
        for radius in range(SEGMENT_BITS + 1):
            flips = _flips(radius)
            if SEGMENTS * len(flips) > len(self.codes):
                found, covered = np.arange(len(self.codes)), BITS  # fewer codes than look-ups: see them all
            else:
                values = (segments ^ flips).ravel()
                first, sizes = self.begins[values], self.begins[values + 1] - self.begins[values]
                first, sizes = first[sizes > 0], sizes[sizes > 0]
                new = self.order[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                found = np.union1d(found, new)
                covered = SEGMENTS * (radius + 1) - 1  # every code this near has a segment among those looked up
            distance = np.bitwise_count(self.codes[found] ^ query).sum(axis=1, dtype=np.int64)
            if len(found) >= k and np.partition(distance, k - 1)[k - 1] <= covered:
                break
        best = np.lexsort((found, distance))[:k]
        return found[best], distance[best]


def _first(df: DataFrame, n: int, by: str, *order: str) -> DataFrame:
    """The first ``n`` rows of each ``by``; Spark keeps no more of any partition before it shuffles."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("place", place).where(F.col("place") <= n)


def _matrix(table: pa.Table) -> np.ndarray:
    """The table's vectors, all of one length, scaled to length 1; zero vectors stay."""
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = np.nan_to_num(flat.astype(np.float64)).reshape(len(table), -1)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, neighbour_id, distance, place)``: the ``k`` nearest other rows of every query.

    Both tables have ``id`` and ``vector``; rows without one are neither found nor searched
    for, and only vectors of one length are compared.  ``distance`` is 1 less the cosine;
    equal distances go by ``id``.  With fewer than ``k`` other rows, all are returned.
    """
    zero = F.lit(0.0).cast("float")
    number = F.transform(F.col("vector").cast("array<float>"), lambda x: F.nanvl(F.coalesce(x, zero), zero) + zero)

    def keyed(table: DataFrame) -> DataFrame:
        rows = table.where("id is not null and size(vector) > 0").select("id", number.alias("vector"))
        return rows.select("id", "vector", F.xxhash64("vector").alias("key"))

    def distinct(rows: DataFrame) -> DataFrame:
        return materialize(rows.groupBy("key").agg(F.min("id").alias("tie"), F.first("vector").alias("vector"))
                           .withColumn("length", F.size("vector")))

    index, queries = keyed(index), keyed(queries)
    # one more than asked for, since a query finds itself
    ids = _first(index.select("key", "id").distinct(), k + 1, "key", "id").drop("place")
    wanted = queries.select("key", "id").distinct()
    vectors, sought = distinct(index), distinct(queries)
    n_index, n_sought = (max(1, -(-t.count() // size)) for t, size in ((vectors, INDEX_BLOCK), (sought, QUERY_BLOCK)))

    def dealt(table: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
        return table.select("*", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")).alias(other))

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(part) and len(asked):
            part = part.sort_by([("tie", "ascending"), ("key", "ascending")])
            directions, keys, ties = _matrix(part), part["key"].to_numpy(), part["tie"].to_numpy()
            table, points = SegmentIndex(binary_codes(directions)), _matrix(asked)
            for key, point, code in zip(asked["key"].to_numpy(), points, binary_codes(points)):
                near = np.sort(table.nearest(code, CANDIDATES * (k + 1))[0])
                # rounded, so that parallel vectors are equally far whatever the order of summation
                distance = np.maximum(np.round(1 - directions[near] @ point, 12), 0)
                best = np.argsort(distance, kind="stable")[:k + 1]
                out.append((np.full(len(best), key), keys[near[best]], distance[best], ties[near[best]]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                        names=["query", "key", "distance", "tie"])

    near = (dealt(vectors, n_index, n_sought, "i", "q").groupBy("length", "i", "q")
            .cogroup(dealt(sought, n_sought, n_index, "q", "i").groupBy("length", "i", "q"))
            .applyInArrow(search, "query long, key long, distance double, tie long"))
    near = _first(near, k + 1, "query", "distance", "tie").select("query", "key", "distance")
    rows = _first(near.join(ids, "key").select("query", "distance", F.col("id").alias("neighbour_id")),
                  k + 1, "query", "distance", "neighbour_id").drop("place")
    pairs = wanted.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(rows, "query")
    others = pairs.where(F.col("query_id") != F.col("neighbour_id")).drop("query")
    return _first(others, k, "query_id", "distance", "neighbour_id")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest rows of every vector whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), 10)
