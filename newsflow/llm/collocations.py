"""Phrases whose words stick together: the best-scoring collocations of each language.

A phrase of words w occurs a times, and cutting it in two gives parts that occur l and r
times.  Its score is a*a/(l*r) for the worst cut, so 1 means that neither part ever occurs
without the other.  A phrase that mostly occurs inside a longer one is dropped.

Phrases are grown from their beginnings, best first.  No phrase occurs more often than its
beginning, which bounds the score of all that can grow from a pair by the pair's share of
its first word's occurrences.  Pairs are taken in the order of that bound, and the phrases
around them are counted, until as many phrases as asked for score at least as much as
anything not yet grown can.  Each round is a pass over the texts that counts only phrases
around the chosen pairs; these reach the tasks as marks in a bitmap of bounded size.  Marks
can coincide, and then a few phrases are counted for nothing.

Tasks count runs of word hashes with numpy and Spark sums the counts, so no phrase, however
common, gathers its occurrences in one place.  Hashes have 64 bits for every word of a phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.words import Words, mix, word_slices
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

# Phrases that a language reports, and the fewest occurrences of each.
TOP, LEAST = 2000, 10

# Percent of a phrase's occurrences inside a longer one from which it is dropped.
INSIDE = 50

UNKNOWN_LANGUAGE = "und"

# Bits in the marks of words or pairs, 32 MB at most, and in one block of them.
MOST_MARKS, BLOCK_BITS = 1 << 28, 32_768

# Word runs that a task gathers before it counts them.
GATHERED = 1_000_000

# A phrase's score in millionths, rounded down, and the most that a phrase growing from a pair
# can score.  Decimals keep products beyond 64 bits exact.
SCORE_SQL = "(1000000 * cast(a AS decimal(19,0)) * a) div (cast(l AS decimal(19,0)) * r)"
BOUND_SQL = "(1000000 * cast(a AS decimal(19,0))) div cast(l AS decimal(19,0))"

_BREAKS = np.zeros(256, dtype=np.int64)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 1
_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, 0x09, *np.flatnonzero(_BREAKS)]] = False


def _pair_slot(first, second):
    return first ^ (second >> np.uint64(7))


def _pair_slot_column() -> Column:
    return F.col("h1").bitwiseXOR(F.shiftrightunsigned("h2", 7))


def _marks(slots: DataFrame) -> np.ndarray:
    """A bitmap of the ``slot`` column, with some sixteen bits for each row."""
    size = BLOCK_BITS
    while size < min(16 * slots.count(), MOST_MARKS):
        size *= 2
    bit = F.col("slot").bitwiseAND(F.lit(size - 1))
    blocks = slots.groupBy(F.floor(bit / BLOCK_BITS).alias("block")).agg(F.bitmap_construct_agg(bit % BLOCK_BITS).alias("bits"))
    marks = np.zeros(size // 8, dtype=np.uint8)
    for row in blocks.collect():  # never more than the marks take
        start = row["block"] * BLOCK_BITS // 8
        marks[start:start + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return marks


def _marked(marks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    bit = (slots & np.uint64(8 * len(marks) - 1)).astype(np.int64)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _phrase_starts(words: Words, size: int) -> np.ndarray:
    """Words from which ``size`` words follow with no break between them."""
    at = words.run_starts(size)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.buf])])
    return at[breaks[words.starts[at + size - 1]] == breaks[words.starts[at]]] if len(at) else at


def count_phrases(docs: DataFrame, size: int, marks: np.ndarray | None = None) -> DataFrame:
    """``(lang, h1, .., a)``: how often each phrase of ``size`` words occurs in each language.

    With ``marks``, only pairs of marked words are counted, or phrases of three words whose
    first or last two are a marked pair.  Single words come with their ``word``.
    """
    hashes = [f"h{i + 1}" for i in range(size)]
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def chosen(h: list[np.ndarray]) -> np.ndarray:
        if size == 2:
            return _marked(shared.value, h[0]) & _marked(shared.value, h[1])
        return _marked(shared.value, _pair_slot(h[0], h[1])) | _marked(shared.value, _pair_slot(h[1], h[2]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        gathered, texts, rows = [], [], 0

        def summed() -> pa.RecordBatch:
            key, lang, *columns = map(np.concatenate, zip(*gathered))
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            out = [pa.array(list(languages)).take(pa.array(lang[first])), *(pa.array(c[first].view(np.int64)) for c in columns[:size])]
            if size == 1:
                spans = zip(*(c[first] for c in columns[size:]))
                out.append(pa.array([texts[i][start:end].tobytes() for i, start, end in spans], pa.binary()))
            return pa.RecordBatch.from_arrays([*out, pa.array(n)], names=[*names, "a"])

        for batch in batches:
            codes = np.array([languages.setdefault(lang, len(languages)) for lang in batch.column(0).to_pylist()], dtype=np.int64)
            for words in word_slices(batch.column(1), _WORD, lower=True):
                at = _phrase_starts(words, size)
                h = [words.hashes[at + i] for i in range(size)]
                if marks is not None and len(at):
                    kept = chosen(h)
                    at, h = at[kept], [c[kept] for c in h]
                if not len(at):
                    continue
                lang = codes[words.first_text + words.text_of_word[at]]
                key = mix(lang.astype(np.uint64) + np.uint64(1))
                for c in h:
                    key = mix(key * np.uint64(3) ^ c)
                places = [np.full(len(at), len(texts)), words.starts[at], words.ends[at]] if size == 1 else []
                if size == 1:
                    texts.append(words.buf)
                gathered.append((key, lang, *h, *places))
                rows += len(at)
                if rows > GATHERED:
                    yield summed()
                    gathered, texts, rows = [], [], 0
        if rows:
            yield summed()

    names = ["lang", *hashes, *(["word"] if size == 1 else [])]
    kinds = ["lang string", *(f"{h} long" for h in hashes), *(["word binary"] if size == 1 else []), "a long"]
    return docs.select("lang", "text").mapInArrow(count, ", ".join(kinds)).groupBy(*names).agg(F.sum("a").alias("a"))


def _kth(rows: DataFrame, k: int, *order: str) -> DataFrame:
    """Per language, the values of ``order`` at place ``k`` from the top, or the lowest, and how many rows of those ``k`` there are.

    Rows are counted by their values first, so a task sees each value of a language once.
    """
    counts = rows.groupBy("lang", *order).count()
    down = Window.partitionBy("lang").orderBy(*[F.desc(c) for c in order])
    top = counts.withColumn("place", F.sum("count").over(down)).where(F.col("place") - F.col("count") < k)
    return top.groupBy("lang").agg(F.min(F.struct(*order)).alias("lowest"), F.least(F.sum("count"), F.lit(k)).alias("found"))


def _scored_pairs(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """All pairs with enough occurrences, their score, and the bound of what can grow from them."""
    words = words.select("lang", "h1", "a")
    marks = _marks(words.select(F.col("h1").alias("slot")))
    pairs = materialize(count_phrases(docs, 2, marks).where(F.col("a") >= least))
    pairs = (pairs.join(words.withColumnRenamed("a", "l"), ["lang", "h1"])
             .join(words.select("lang", F.col("h1").alias("h2"), F.col("a").alias("r")), ["lang", "h2"]))
    return materialize(pairs.select("lang", "h1", "h2", "a", "l", "r", F.expr(SCORE_SQL).alias("score"),
                                    F.expr(BOUND_SQL).alias("bound")))


def _scored_triples(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases of three words with the cut that scores lowest."""
    first = pairs.select("lang", "h1", "h2", F.col("l").alias("f1"), F.col("a").alias("f12"))
    last = pairs.select("lang", F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("a").alias("f23"), F.col("r").alias("f3"))
    both = counts.join(first, ["lang", "h1", "h2"]).join(last, ["lang", "h2", "h3"])
    cuts = [both.withColumns({"l": F.col(left), "r": F.col(right)}).select("lang", "h1", "h2", "h3", "a", F.struct(
        F.expr(SCORE_SQL).alias("score"), F.lit(k).alias("k"), "l", "r").alias("cut")) for k, left, right in ((1, "f1", "f23"), (2, "f12", "f3"))]
    lowest = cuts[0].union(cuts[1]).groupBy("lang", "h1", "h2", "h3").agg(F.max("a").alias("a"), F.min("cut").alias("cut"))
    return lowest.select("lang", "h1", "h2", "h3", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two or three words in each language.

    Texts are split at ``.,;:!?`` and line ends, and words at spaces and tabs; A-Z count as
    a-z.  ``n`` is the number of all words of the language.  Equal scores go by ``a``, then
    by the phrase.  A NULL text has no words, a NULL language is ``und``, and repeated rows
    count each time.  Languages without a phrase of ``least`` occurrences give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    every_word = materialize(count_phrases(docs, 1))
    words = every_word.where(F.col("a") >= least)
    pairs = _scored_pairs(docs, words, least)
    # per language: phrases that score at least ``level`` are all known, once those around the pairs down to it are counted
    levels, triples, width = None, None, 2 * top
    while True:
        reached = _kth(pairs, width, "score").select("lang", F.when(F.col("found") < width, 0).otherwise(F.col("lowest.score")).alias("level"))
        if levels is None:
            chosen = pairs.join(broadcast_if_small(reached), "lang").where(F.col("bound") >= F.col("level"))
        else:
            before = levels.select("lang", F.col("level").alias("before"), "settled")
            reached = before.join(reached, "lang").select("lang", "before", "settled", F.when(
                F.col("settled"), F.col("before")).otherwise(F.col("level")).alias("level"))
            chosen = pairs.join(broadcast_if_small(reached), "lang").where(
                ~F.col("settled") & (F.col("bound") >= F.col("level")) & (F.col("bound") < F.col("before")))
        counted = count_phrases(docs, 3, _marks(chosen.select(_pair_slot_column().alias("slot")))).where(F.col("a") >= least)
        triples = materialize(_scored_triples(counted, pairs) if triples is None
                              else triples.union(_scored_triples(counted, pairs)).distinct())
        longer = triples.select("lang", F.col("a").alias("longer"), F.explode(F.array(
            F.struct("h1", "h2"), F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2")))).alias("p"))
        longer = longer.groupBy("lang", "p.h1", "p.h2").agg(F.max("longer").alias("longer"))
        free = pairs.join(longer, ["lang", "h1", "h2"], "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < INSIDE * F.col("a")))
        phrases = free.withColumn("h3", F.lit(None).cast("long")).select(*triples.columns).union(triples)
        known = materialize(phrases.join(broadcast_if_small(reached.select("lang", "level")), "lang").where(F.col("score") >= F.col("level")))
        last = _kth(known, top, "score", "a")
        levels = materialize(reached.select("lang", "level").join(last, "lang", "left").select(
            "lang", "level", "lowest", (F.coalesce(F.col("found") >= top, F.lit(False)) | (F.col("level") == 0)).alias("settled")))
        if levels.where(~F.col("settled")).isEmpty():
            break
        width *= 4
    best = known.drop("level").join(broadcast_if_small(levels.where("lowest is not null").select("lang", "lowest")), "lang").where(
        F.struct("score", "a") >= F.col("lowest")).drop("lowest")
    spelled = best.select("*", F.posexplode(F.array("h1", "h2", "h3")).alias("place", "h")).where(F.col("h").isNotNull())
    text = words.select("lang", F.col("h1").alias("h"), F.col("word").cast("string").alias("word"))
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    spelled = broadcast_if_small(spelled).join(text, ["lang", "h"]).groupBy(
        "lang", "h1", "h2", "h3", "a", "l", "r", "score").agg(phrase.alias("phrase"))
    sizes = every_word.groupBy("lang").agg(F.sum("a").alias("n"))
    ranked = spelled.withColumn("part", F.spark_partition_id())
    for within in (["lang", "part"], ["lang"]):  # of many equal scores, each part passes on its first
        place = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(sizes), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in ``documents`` whose words stick together most."""
    return top_phrases(read_table(spark, base_dir, "documents"))
