"""Mixing sources to target sizes by balanced sampling.

Every document of a source is to be taken as often as the source's target is larger than
its size, on average: whole repeats are certain, and the fraction left is a probability.
The cube method draws them.  It moves the probabilities of a few documents at a time
along a direction that changes neither the expected number of documents nor that of
words, until one of them is 0 or 1.  A very long document is drawn early, while many small
ones can make up for it.  Blocks of a source do this on their own and leave two documents
open each; those of all blocks go on together, and only the last two of a source, the
landing, are drawn one by one.  So a source misses its targets by less than its two last
documents, and no task ever holds a whole source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.rows import packed, unpacked
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small
from newsflow.operators.ranking import dense_index

# Documents of one source that a task draws from together.
BLOCK_DOCS = 50_000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   repeats: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, NULL last, get the ``weights`` in turn and share ``share``
    times the total size by them.  A target stops at ``repeats`` times its source's size;
    what is above goes to the others by weight, until no target is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, _ = dense_index(sources, "source", "rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    rows = materialize(ranked.select("source", "source_size", weight.alias("weight"),
                                     (F.col("source_size") * repeats).alias("most")))
    total = share * (rows.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:  # the size per weight only rises, and with it the sources that are full
        is_full = F.col("most") <= F.lit(level) * F.col("weight")
        now = rows.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, F.col("most"))).alias("given"),
                       F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if now["full"] == full or not now["open"]:
            break
        full, level = now["full"], (total - (now["given"] or 0)) / now["open"]
    return rows.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def balanced_draw(chances: np.ndarray, rows: np.ndarray, sizes: np.ndarray, rng: np.random.Generator,
                  land: bool) -> np.ndarray:
    """The chances after the cube method's flight: 0 or 1 for all but two, or for all with ``land``.

    Up to rounding, a flight changes neither the sum of chance times rows nor that of chance
    times size.  Units come with the largest first.
    """
    p, open_ = chances.astype(float), []
    balance = np.stack([rows, sizes]).astype(float)

    def move(units: list[int], direction: list[float]) -> list[int]:
        moved = [(i, d) for i, d in zip(units, direction) if d]
        up = min((1 - p[i]) / d if d > 0 else -p[i] / d for i, d in moved)
        down = min(p[i] / d if d > 0 else (p[i] - 1) / d for i, d in moved)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in moved:
            p[i] += step * d
            if min(p[i], 1 - p[i]) < 1e-9:
                p[i] = round(p[i])
        return [i for i in units if 0 < p[i] < 1]

    def settle(large: int, first: int) -> None:
        """Move a large unit to 0 or 1, while all from ``first`` on move a little to keep the sums."""
        while 0 < p[large] < 1:
            rest = first + np.flatnonzero((p[first:] > 0) & (p[first:] < 1))
            if len(rest) < 3:
                return
            a = balance[:, rest]
            units = np.append(rest, large)
            direction = np.append(-a.T @ np.linalg.lstsq(a @ a.T, balance[:, large])[0], 1.0)
            units, direction = units[direction != 0], direction[direction != 0]
            room = np.stack([1 - p[units], p[units]])
            up, down = (np.where(direction > 0, *ends) / abs(direction) for ends in (room, room[::-1]))
            up, down = up.min(), down.min()
            now = p[units] + direction * (up if rng.random() * (up + down) < down else -down)
            p[units] = np.where(np.minimum(now, 1 - now) < 1e-9, now.round(), now)

    for i in range(len(p)):
        if 0 < p[i] < 1:
            # among small units a large one hardly moves, and would be left for the landing
            for large in [u for u in open_ if sizes[u] > 2 * sizes[i]]:
                settle(large, i)
            open_ = [u for u in [*open_, i] if 0 < p[u] < 1]
        if len(open_) == 3:
            (m, n, o), (a, b, c) = rows[open_].astype(float), sizes[open_].astype(float)
            across = [n * c - o * b, o * a - m * c, m * b - n * a]  # orthogonal to the rows and to the sizes
            open_ = move(open_, across if any(across) else [n, -m, 0.0])
    while land and open_:
        a, *rest = open_
        open_ = move(open_, [float(rows[rest[0]]), -float(rows[a])] if rest else [1.0])
    return p


def draw_copies(units: DataFrame, seed: int = 0) -> DataFrame:
    """``(key, copies)`` for units with ``key, source, rows, size, rate``: how often each is taken.

    ``rate`` is the mean number of copies, equal within a source.  The draw depends on the
    seed, the keys and the sizes alone, not on how the units are partitioned.
    """
    counts = units.groupBy("source").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    schema = "key long, source string, rows long, size long, whole long, chance double, block int"

    def fly(land: bool):
        def run(part: pd.DataFrame) -> pd.DataFrame:
            part = part.sort_values(["size", "key"], ascending=[False, True])  # the last, left open, are small
            rng = np.random.default_rng([seed, int(land), int(part["key"].iloc[0]) & 0xFFFFFFFFFFFF])
            columns = [part[c].to_numpy() for c in ("chance", "rows", "size")]
            return part.assign(chance=balanced_draw(*columns, rng, land))
        return run

    dealt = units.alias("u").join(broadcast_if_small(counts).alias("c"), _same_source("u", "c")).select(
        "key", "u.source", "rows", "size", F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
        F.pmod("key", "blocks").cast("int").alias("block"))
    flown = materialize(dealt.groupBy("source", "block").applyInPandas(fly(land=False), schema))
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = flown.where(is_open).groupBy("source").applyInPandas(fly(land=True), schema)
    return flown.where(~is_open).union(landed).select("key", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def mixture(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
            repeats: float = 2.0) -> DataFrame:
    """``(doc_id, key, size, source_size, target, copies)`` for every row of ``docs``.

    ``size`` is the number of words and ``copies`` says how often the mix takes the row; see
    :func:`source_targets` for the rest.  NULL and empty texts have size 0 and are drawn at
    their source's rate; of a source without any word nothing is taken.  Equal rows are
    taken alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(docs.select("doc_id", _key().alias("key"), F.col("source").cast("string"), size.alias("size")))
    shares = materialize(source_targets(rows, weights, share, repeats))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (rows.groupBy("key", "source", "size").agg(F.count("*").alias("rows")).alias("u")
             .join(broadcast_if_small(shares).alias("s"), _same_source("u", "s"))
             .select("key", "u.source", "rows", (F.col("size") * F.col("rows")).alias("size"), rate.alias("rate")))
    return (rows.join(draw_copies(units), "key").alias("r").join(broadcast_if_small(shares).alias("s"), _same_source("r", "s"))
            .select("doc_id", "key", "size", "source_size", "target", "copies"))


def mix_sources(docs: DataFrame, copies: str = "copies", **targets) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with the number of times in the column ``copies``.

    A column of that name is replaced.
    """
    taken = mixture(docs, **targets).where(F.col("copies") > 0).select("key", "copies").distinct()
    rows = docs.select(packed(docs).alias("row"), _key().alias("key"))
    others = [c for c in docs.columns if c != copies]
    return rows.join(taken, "key").select(*unpacked("row", others), F.col("copies").alias(copies))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    return mixture(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
