"""Linear classifiers that are fitted for all categories at once.

Every step of a fit is one pass over the training rows: each partition adds up the loss and
its gradient for all categories, and a limited-memory quasi-Newton method turns the sums into
the next coefficients.  Only sums and coefficients, never rows, reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Feature values that are multiplied at a time, few enough for the processor's cache.
CHUNK = 4_096

# Feature values in one block of training rows; a task holds one block at a time.
BLOCK_NONZEROS = 1_000_000

# Bytes of a gradient up to which every task sends its own to the driver.
PIECE_BYTES = 1_000_000

# Steps that the quasi-Newton method remembers, and those over which progress is judged.
MEMORY, JUDGED_STEPS = 8, 5

# Features, those with the largest values in sum, whose coefficients are scaled jointly.
COUPLED = 1_000

# Share of the expected decrease that a step must bring, and how often it is halved for that.
LEAST_DECREASE, MAX_HALVINGS = 1e-4, 30


@dataclass
class Block:
    """Some training rows: their labels and keys, and row, feature and value of each non-zero."""

    labels: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    by_feature: np.ndarray  # the order that sorts the non-zeros by feature


def _block(labels: list, vectors: list, keys: list) -> Block:
    features = np.concatenate([v.indices for v in vectors]).astype(np.int32)
    return Block(np.array(labels, dtype=np.int64), np.array(keys, dtype=np.int64),
                 np.repeat(np.arange(len(vectors), dtype=np.int32), [len(v.indices) for v in vectors]), features,
                 np.concatenate([v.values for v in vectors]), np.argsort(features, kind="stable").astype(np.int32))


def blocks(rows: Iterator) -> Iterator[Block]:
    """``(label, features, key)`` rows, with sparse vectors, in blocks."""
    held, nonzeros = [], 0
    for row in rows:
        held.append(row)
        nonzeros += len(row[1].indices) + 1
        if nonzeros >= BLOCK_NONZEROS:
            yield _block(*zip(*held))
            held, nonzeros = [], 0
    if held:
        yield _block(*zip(*held))


def stored_blocks(df: DataFrame) -> RDD:
    """The ``label`` and ``features`` of ``df`` in blocks, kept until unpersisted; other columns make up a row's key."""
    key = F.xxhash64("label", *[c for c in df.columns if c not in ("label", "features")])
    rows = df.select(F.col("label").cast("int"), "features", key).rdd
    return rows.mapPartitions(blocks).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class SparseProduct:
    """The non-zeros of a sparse matrix in order of its rows, those of rows with equally many together.

    Each group holds rows of the matrix and, for each of them, its columns and values, so a
    group is multiplied by a dense matrix in one go.
    """

    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @staticmethod
    def of(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> SparseProduct:
        """``rows`` must ascend."""
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        counts, groups = np.diff(np.append(starts, len(rows))), []
        for count in np.unique(counts):
            alike, at_a_time = starts[counts == count], max(1, CHUNK // int(count))
            for i in range(0, len(alike), at_a_time):
                first = alike[i:i + at_a_time]
                at = first[:, None] + np.arange(count)
                groups.append((rows[first], columns[at], values[at]))
        return SparseProduct(groups)

    def add_to(self, out: np.ndarray, dense: np.ndarray) -> None:
        """Add the product with ``dense`` to ``out``, in the precision of ``dense``."""
        for rows, columns, values in self.groups:
            out[rows] += np.matmul(values[:, None, :].astype(dense.dtype, copy=False), dense.take(columns, axis=0))[:, 0]


@dataclass
class FitBlock:
    """A block as the passes of a fit read it: from features to rows, and from rows to features."""

    labels: np.ndarray
    margins: SparseProduct
    gradient: SparseProduct

    @staticmethod
    def of(b: Block) -> FitBlock:
        order = b.by_feature
        # a gradient in single precision only turns a step a little, the loss itself has to be exact
        return FitBlock(b.labels, SparseProduct.of(b.rows, b.features, b.values),
                        SparseProduct.of(b.features[order], b.rows[order], b.values[order].astype(np.float32)))


def summed(parts: RDD, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the ``(value, matrix)`` of every partition; ``size`` is the bytes of a matrix.

    Small matrices go to the driver as they are.  Large ones are cut into pieces that are
    added up in a shuffle, so neither a task nor the driver receives them all.
    """
    pieces = min(parts.getNumPartitions(), -(-size // PIECE_BYTES))

    def cut(part: Iterator[tuple]) -> Iterator[tuple]:
        for value, matrix in part:
            for i, piece in enumerate(np.array_split(matrix, pieces)):
                yield i, (value if i == 0 else 0.0, piece)

    def total(part: Iterator[tuple]) -> Iterator[tuple]:
        found = {}
        for i, (value, piece) in part:
            before = found.get(i, (0.0, 0.0))
            found[i] = before[0] + value, before[1] + piece.astype(np.float64)
        yield from ((i, value, piece.astype(np.float32)) for i, (value, piece) in found.items())

    if pieces <= 1:
        sums = parts.collect()
        return sum(v for v, _ in sums), sum(m.astype(np.float64) for _, m in sums)
    sums = sorted(parts.mapPartitions(cut).partitionBy(pieces, int).mapPartitions(total).collect(), key=lambda s: s[0])
    return sum(v for _, v, _ in sums), np.concatenate([m for *_, m in sums]).astype(np.float64)


def squared_hinge(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Loss of each category against the rest, and its slope at each margin."""
    side = np.full_like(margins, -1.0)
    side[np.arange(len(labels)), labels] = 1.0
    slack = np.maximum(0.0, 1.0 - side * margins)
    return (slack * slack).sum(axis=0), -2.0 * side * slack


def softmax(margins: np.ndarray) -> np.ndarray:
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def log_loss(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic loss of all categories together, and its slope at each margin."""
    slope = softmax(margins)
    own = np.arange(len(labels)), labels
    shifted = margins - margins.max(axis=1, keepdims=True)
    loss = (np.log(np.exp(shifted).sum(axis=1)) - shifted[own]).sum()
    slope[own] -= 1.0
    return np.array([loss]), slope


def minimise(value_and_slope: Callable, start: np.ndarray, max_iter: int, tolerance: float) -> np.ndarray:
    """Lowest point of a convex function by L-BFGS with halved steps.

    The function gives one value for each column of its matrix, which are then minimised side
    by side, or one value for all.  A column whose step was too long halves it while the others
    go on.  It ends when the last :data:`JUDGED_STEPS` steps of no column lowered its value by
    more than the share ``tolerance``.
    """
    value, slope = value_and_slope(start)
    point, past = start, deque(maxlen=MEMORY)
    seen = np.full((JUDGED_STEPS + 1, len(value)), np.inf)
    seen[-1] = value

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        products = np.einsum("ij,ij->j", a, b)
        return products if len(value) > 1 else products.sum(keepdims=True)

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    way, step, scale = -slope, np.ones_like(value), np.ones_like(value)
    for _ in range(max_iter):
        new_point = point + step * way
        new_value, new_slope = value_and_slope(new_point)
        taken = new_value <= value + LEAST_DECREASE * step * dot(way, slope) + 1e-15 * np.abs(value)
        # a column that stays where it is remembers a step of nothing, which changes no later one
        moved, turned = np.where(taken, new_point - point, 0.0), np.where(taken, new_slope - slope, 0.0)
        curve = dot(moved, turned)
        past.append((moved, turned, curve))
        scale = np.where(curve > 0, ratio(curve, dot(turned, turned)), scale)
        point, value, slope = (np.where(taken, new, old) for new, old in ((new_point, point), (new_value, value), (new_slope, slope)))
        seen = np.where(taken, np.vstack([seen[1:], value]), seen)
        step = np.where(taken, 1.0, step / 2)
        if ((seen[0] - value <= tolerance * np.abs(value)) | (step < 0.5 ** MAX_HALVINGS)).all():
            break
        new_way, shares = -slope, []
        for moved, turned, curve in reversed(past):
            shares.append(ratio(dot(moved, new_way), curve))
            new_way -= shares[-1] * turned
        new_way *= scale
        for (moved, turned, curve), share in zip(past, reversed(shares)):
            new_way += (share - ratio(dot(turned, new_way), curve)) * moved
        way = np.where(taken, new_way, way)
    return point


@dataclass(frozen=True)
class Scaling:
    """Coefficients in units in which the loss bends about alike in every direction, which saves many steps.

    Each coefficient is scaled by itself, apart from those of the ``coupled`` features and the
    intercept: their values go together in many rows, so ``mix`` scales them jointly.
    """

    scale: np.ndarray
    coupled: np.ndarray
    mix: np.ndarray

    def coefficients(self, scaled: np.ndarray) -> np.ndarray:
        found = scaled * self.scale
        found[self.coupled] = self.mix @ scaled[self.coupled]
        return found

    def slope(self, slope: np.ndarray) -> np.ndarray:
        found = slope * self.scale
        found[self.coupled] = self.mix.T @ slope[self.coupled]
        return found


def products_of(features: np.ndarray, size: int, part: Iterator[Block]) -> np.ndarray:
    """Sums over the rows of the products of each two of the ``features`` and a constant 1, which comes last."""
    place = np.full(size, -1)
    place[features] = np.arange(len(features))
    total = np.zeros((len(features) + 1, len(features) + 1))
    for b in part:
        at = place[b.features]
        for first in range(0, len(b.labels), CHUNK):
            start, end = np.searchsorted(b.rows, (first, first + CHUNK))
            known = at[start:end] >= 0
            dense = np.zeros((min(CHUNK, len(b.labels) - first), len(total)))
            dense[:, -1] = 1.0
            dense[b.rows[start:end][known] - first, at[start:end][known]] = b.values[start:end][known]
            total += dense.T @ dense
    return total


@dataclass(frozen=True)
class LinearModel:
    """A row of coefficients for each feature, a column for each category; the last row holds the intercepts."""

    coefficients: np.ndarray
    probabilities: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``rawPrediction``, ``prediction`` and, for a logistic model, ``probability``."""
        shared = df.sparkSession.sparkContext.broadcast(self.coefficients)

        def margins(vector) -> list[float]:
            return (vector.values @ shared.value[vector.indices] + shared.value[-1]).tolist()

        def likelihoods(raw) -> list[float]:
            return softmax(np.array(raw)).tolist()

        scored = df.withColumn("_raw", F.udf(margins, "array<double>", useArrow=False)("features"))
        if self.probabilities:
            scored = scored.withColumn("probability", array_to_vector(F.udf(likelihoods, "array<double>", useArrow=False)("_raw")))
        best = F.array_position("_raw", F.array_max("_raw")) - 1  # the first of equal ones
        return scored.withColumns({"rawPrediction": array_to_vector("_raw"), "prediction": best.cast("double")}).drop("_raw")

    def save(self, spark: SparkSession, path: str) -> None:
        width = self.coefficients.shape[1]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(self.coefficients.ravel()), width).cast(pa.list_(pa.float64()))
        table = pa.table({"row": pa.array(np.arange(len(self.coefficients))), "coefficients": lists})
        spark.createDataFrame(table).withColumn("probabilities", F.lit(self.probabilities)).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearModel:
        table = spark.read.parquet(path).toArrow().sort_by("row")
        values = table["coefficients"].combine_chunks().flatten().to_numpy()
        return LinearModel(values.reshape(len(table), -1), table["probabilities"][0].as_py())


@dataclass(frozen=True)
class LinearClassifier:
    """Minimises the mean loss plus half of ``reg_param`` times the squared coefficients, intercepts apart."""

    loss: Callable
    reg_param: float
    max_iter: int
    tolerance: float
    bend: float = 1.0  # about how strongly the loss bends at a margin; it affects the number of steps alone

    def fit(self, df: DataFrame) -> LinearModel:
        """Fit on ``label`` (codes from 0) and ``features`` (sparse vectors)."""
        context, loss = df.sparkSession.sparkContext, self.loss
        stored = stored_blocks(df)
        size = df.select("features").first().features.size

        def squares(part: Iterator[Block]) -> Iterator[tuple]:
            total, rows, labels = np.zeros(size), 0, np.zeros(0)
            for b in part:
                total += np.bincount(b.features, b.values ** 2, minlength=size)
                rows += len(b.labels)
                labels = np.union1d(labels, b.labels)
            yield total, rows, set(labels.tolist())

        # few tasks, each over many blocks, since every task sends a whole gradient
        dealt = stored.coalesce(context.defaultParallelism)
        fitted = dealt.map(FitBlock.of).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            total, n, labels = dealt.mapPartitions(squares).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] | b[2]))
            width = int(max(labels)) + 1
            coupled = np.argsort(-total, kind="stable")[:COUPLED]
            products = dealt.mapPartitions(lambda part: [products_of(coupled, size, part)]).treeReduce(lambda a, b: a + b)
            # the intercept has no penalty; a slight one keeps its scale finite
            penalties = np.append(np.full(len(coupled), self.reg_param), 1e-6)
            root = np.linalg.cholesky(self.bend * products / n + np.diag(penalties))
            scaling = Scaling(1 / np.sqrt(np.append(self.bend * total / n + self.reg_param, 1.0))[:, None],
                              np.append(coupled, size), np.linalg.inv(root).T)

            fitted.count()
            stored.unpersist()

            def value_and_slope(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                coefficients = scaling.coefficients(scaled)
                shared = context.broadcast(coefficients)

                def sums(part: Iterator[FitBlock]) -> Iterator[tuple]:
                    weights, gradient, value = shared.value, np.zeros((size + 1, width), dtype=np.float32), 0.0
                    for b in part:
                        margins = np.tile(weights[-1], (len(b.labels), 1))
                        b.margins.add_to(margins, weights)
                        lost, slope = loss(margins, b.labels)
                        value = value + lost
                        b.gradient.add_to(gradient, slope.astype(np.float32))
                        gradient[-1] += slope.sum(axis=0)
                    yield value, gradient

                value, gradient = summed(fitted.mapPartitions(sums), 4 * (size + 1) * width)
                shared.destroy()
                free = coefficients.copy()
                free[-1] = 0.0
                penalty = self.reg_param / 2 * (free * free).sum(axis=0)
                value = value / n + (penalty if len(value) > 1 else penalty.sum())
                return value, scaling.slope(gradient / n + self.reg_param * free)

            found = minimise(value_and_slope, np.zeros((size + 1, width)), self.max_iter, self.tolerance)
        finally:
            stored.unpersist()
            fitted.unpersist()
        return LinearModel(scaling.coefficients(found), self.loss is log_loss)
