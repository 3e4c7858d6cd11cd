"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation is learned from a sample so that the signs of the rotated vectors lose as little
as possible (iterative quantization); several such rotations give a code of 256 bits.  A
code is split into 16 substrings, and each has a table from its values to the codes that
have them.  Two codes that differ in r bits must be close in one substring at least, so
looking up near values there retrieves every code within r bits of a query, and the
original vectors put those in order.

The radius is learned too: it is the one within which nearly all true neighbours of sampled
vectors lie.  A query that finds too few rows within it is searched again with a larger
one.  Vectors without any clusters have neighbours so far off that the radius takes in a
large part of the codes; recall stays, but little is saved then.

Queries go out in blocks of bounded size, and each task searches the vectors that it reads,
so the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.operators.lineage import materialize

BITS, SUBSTRINGS = 256, 16

# Numbers in the vectors of the sample that rotations and radius are learned from: 31,250
# vectors of 64 dimensions.  All vectors are indexed.
SAMPLE_VALUES = 2_000_000

# Sampled vectors whose true neighbours set the radius, and the share of those to lie within it.
RADIUS_QUERIES, RADIUS_SHARE = 300, 0.99

# Numbers in the queries that are searched for at once.
QUERY_VALUES = 2_000_000

# Vectors that a task indexes at once.
INDEX_ROWS = 65_536

ITERATIONS = 30


class LearnedCodes:
    """Rotations learned from a sample of vectors, and the radius that their neighbours lie in."""

    def __init__(self, sample: np.ndarray, k: int, seed: int = 0):
        rng, (n, width) = np.random.default_rng(seed), sample.shape
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        _, _, axes = np.linalg.svd(centred.T @ centred)  # the directions in which the sample varies most
        kept = axes[:BITS].T
        flat = centred @ kept
        rotations = []
        for _ in range(-(-BITS // kept.shape[1])):
            turn = np.linalg.qr(rng.standard_normal((kept.shape[1],) * 2))[0]
            for _ in range(ITERATIONS):  # turn the vectors towards the corners that their signs stand for
                u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
                turn = (u @ v).T
            rotations.append(kept @ turn)
        self.directions = np.hstack(rotations)[:, :BITS]
        codes, reached = self.encode(sample), []
        for i in rng.choice(n, min(n, RADIUS_QUERIES), replace=False):
            distance = np.square(sample - sample[i]).sum(axis=1)
            distance[i] = np.inf
            near = np.argpartition(distance, min(k, n - 1) - 1)[:min(k, n - 1)] if n > 1 else []
            reached.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1, dtype=np.int64))
        reached = np.concatenate(reached)
        self.radius = int(np.quantile(reached, RADIUS_SHARE)) if len(reached) else 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Four 64-bit words for each vector."""
        return np.packbits((vectors - self.mean) @ self.directions > 0, axis=1).view(np.uint64)


class SubstringTables:
    """For each substring, the values that occur and the codes that have them."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.tables = codes, []
        for part in codes.view(np.uint16).T:
            order = np.argsort(part, kind="stable")
            values, first = np.unique(part[order], return_index=True)
            self.tables.append((order, values, first, np.diff(np.append(first, len(order)))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The numbers of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), dtype=bool)
        for i, (part, (order, values, first, sizes)) in enumerate(zip(code.view(np.uint16), self.tables)):
            # bits allowed in each substring; a code beyond them in all of them is beyond the radius
            near = np.flatnonzero(np.bitwise_count(values ^ part) <= (radius - i) // SUBSTRINGS)
            sizes, first = sizes[near], first[near]
            found[order[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
        found = np.flatnonzero(found)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64) <= radius]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction."""
    infinite = F.lit(float("inf")).cast("double")
    vector = F.col("vector").cast("array<double>")
    return rows.select(F.col("id").cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
        & F.exists("vector", lambda x: x != 0))


def _search(index: DataFrame, queries: pa.Table, codes: LearnedCodes, radius: int, k: int) -> DataFrame:
    """``(query_id, id, distance)``: each task's ``k`` nearest rows to every query among those within ``radius``."""
    shared = index.sparkSession.sparkContext.broadcast((codes, queries["id"].to_numpy(), _matrix(queries["vector"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, wanted, points = shared.value
        wanted_codes = codes.encode(points)

        def nearest(gathered: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(gathered)
            ids, vectors, out = table["id"].to_numpy(), _matrix(table["vector"]), []
            tables = SubstringTables(codes.encode(vectors))
            for query, point, code in zip(wanted, points, wanted_codes):
                near = tables.within(code, radius)
                near = near[ids[near] != query]
                distance = np.sqrt(np.square(vectors[near] - point).sum(axis=1))
                order = np.lexsort((ids[near], distance))
                _, first = np.unique(ids[near][order], return_index=True)  # a repeated row is one neighbour
                best = order[np.sort(first)[:k]]
                out.append((np.full(len(best), query), ids[near][best], distance[best]))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "id", "distance"])

        gathered, rows = [], 0
        for batch in batches:
            gathered.append(batch)
            rows += len(batch)
            if rows >= INDEX_ROWS:
                yield nearest(gathered)
                gathered, rows = [], 0
        if rows:
            yield nearest(gathered)

    found = index.mapInArrow(search, "query_id long, id long, distance double")
    return found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def nearest_rows(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, distance)``: the ``k`` nearest other rows of every query, by Euclidean distance.

    Both tables have an integer ``id`` and ``vector``.  Rows without an id, and vectors that
    are NULL, empty, zero or hold a NULL or non-finite number, take no part; only vectors of one
    length are compared.  Of equal distances the smaller id comes first.  A query with fewer
    than ``k`` other rows gets them all.
    """
    index, queries = _usable(index), _usable(queries).dropDuplicates(["id"])
    spark, parts = index.sparkSession, []
    for width, asked in sorted(queries.groupBy(F.size("vector")).count().collect()):
        same = index.where(F.size("vector") == width)
        rows = same.select("id").distinct().count()
        share = min(1.0, 1.2 * SAMPLE_VALUES / width / max(rows, 1))
        picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
        sample = same.where(picked).limit(max(2, SAMPLE_VALUES // width)).toArrow()
        if not len(sample):
            continue
        codes = LearnedCodes(_matrix(sample["vector"]), k)
        blocks = -(-asked * width // QUERY_VALUES)
        for block in range(blocks):
            mine = queries.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block)).toArrow()
            radius = codes.radius
            while len(mine):
                found = materialize(_ranked(_search(same, mine, codes, radius, k), k))
                parts.append(found)
                full = found.groupBy("query_id").count().where(F.col("count") >= min(k, rows - 1)).select("query_id").toArrow()
                if radius >= BITS:
                    break
                mine = mine.filter(pc.invert(pc.is_in(mine["id"], full["query_id"].combine_chunks())))
                radius = min(BITS, radius + BITS // 4)
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    # a query that was searched again has its first finds among the later ones
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    merged = found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
    return _ranked(merged, k).select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest rows of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_rows(vectors, vectors.where(F.col("id") % 100 == 0), 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
