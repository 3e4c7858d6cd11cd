"""Scoring texts for toxicity with a lexicon learned from labelled documents.

The lexicon holds words, and beginnings of words, that toxic documents use far more than
others.  A Levenshtein automaton over the lexicon's trie also finds misspelled ones, unless
the corpus uses them so often that they must be words of their own.  Every
hit is judged in its context: terms inside quotation marks are reported, not said, and
count apart; terms close together count as an attack.  A logistic regression on these
context scores gives the final score.  Only the text is looked at.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.llm.rows import packed, slices, unpacked
from newsflow.llm.term_automaton import WHOLE, TermAutomaton
from newsflow.operators.lineage import materialize

# Labelled documents that the model learns from at most: those whose hashed ids are smallest.
TRAINING_ROWS = 20_000

# Different toxic texts that must hold a term.
LEAST_SUPPORT = 5

# Letters in the beginnings of words that can be terms.
STEM_LETTERS = range(4, 11)

# Words to each side of a hit that are its context.
CONTEXT_WORDS = 8

WORD = re.compile(r"\w+")
QUOTED = re.compile(r'"[^"\n]+"|“[^“”\n]+”|«[^«»\n]+»|„[^„“\n]+“')

# Words whose matches, or terms whose counts, a task holds before it starts afresh.
REMEMBERED = 200_000

# What an edit leaves of a term's weight.
EDIT_FACTOR = 0.5

# A misspelling is rarer than its term: it is in this share of the term's documents at most, or in so few.
MISSPELLED_SHARE = 0.1
MISSPELLED_DOCUMENTS = 2

N_FEATURES = 5


def _terms(word: str) -> list[str]:
    return [word + WHOLE, *(word[:n] for n in STEM_LETTERS if n <= len(word))]


def _term_counts(training: DataFrame) -> DataFrame:
    """``(term, texts, toxic, words)``: the toxic texts with a term, and the distinct words there and in all texts that are or begin with it."""

    def counts_of(texts: Counter, words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "term": pa.array([t for t, _ in texts], pa.string()), "toxic": pa.array([t for _, t in texts], pa.int32()),
            "texts": pa.array(texts.values(), pa.int64()), "words": pa.array(words.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, words = Counter(), Counter()
        for batch in slices(batches):
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for term, n in Counter(t for w in set(WORD.findall((text or "").lower())) for t in _terms(w)).items():
                    key = term, toxic
                    texts[key] += 1
                    words[key] += n
                if len(texts) > REMEMBERED:
                    yield counts_of(texts, words)
                    texts, words = Counter(), Counter()
        yield counts_of(texts, words)

    counted = training.select("text", F.col("toxic").cast("int")).mapInArrow(count, "term string, toxic int, texts long, words long")
    return counted.groupBy("term").agg(F.sum(F.col("texts") * F.col("toxic")).alias("texts"),
                                       F.sum(F.col("words") * F.col("toxic")).alias("toxic"), F.sum("words").alias("words"))


def learn_lexicon(training: DataFrame) -> dict[str, float]:
    """Terms with the logarithm of how much more often toxic documents use them.

    Equal texts count once.  All words that tell enough are terms.  Of beginnings of words, the
    one that tells most stays among those that begin with each other, unless a word tells more.
    """
    training = materialize(training.distinct())
    sizes = {r["toxic"]: r["n"] for r in training.groupBy("toxic").agg(F.sum(F.length("text")).alias("n")).collect()}
    share = (sizes.get(1) or 1) / ((sizes.get(0) or 1) + (sizes.get(1) or 1))
    toxic, words = F.col("toxic"), F.col("words")
    clean = words - toxic
    surprise = (toxic * F.log(toxic / (words * share))
                + clean * F.log(F.greatest(clean, F.lit(1e-9)) / (words * (1 - share))))
    weight = F.log((toxic + 0.5) / share) - F.log((clean + 0.5) / (1 - share))
    telling = (_term_counts(training).where(F.col("texts") >= LEAST_SUPPORT)
               .select("term", surprise.alias("surprise"), weight.alias("weight")).where("weight > 1.5 and surprise > 12"))
    found = sorted((-round(r.surprise, 6), not r.term.endswith(WHOLE), -len(r.term), r.term, r.weight) for r in telling.collect())
    lexicon: dict[str, float] = {}
    beginnings, begun = set(), set()  # those in the lexicon, and all that its terms begin with
    for *_, term, weight in found:
        starts = {term.removesuffix(WHOLE)[:n] for n in STEM_LETTERS}
        if term.endswith(WHOLE) or not (term in begun or starts & beginnings):
            lexicon[term] = weight
            begun |= starts
            if not term.endswith(WHOLE):
                beginnings.add(term)
    return lexicon


def ordinary_words(docs: DataFrame, lexicon: dict[str, float]) -> frozenset[str]:
    """Words near a term that are too common in ``docs`` to be its misspellings, such as 'lower' for 'loser'."""
    terms = list(lexicon)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known, documents = TermAutomaton(terms), {}, Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                words = set(WORD.findall((text or "").lower()))
                if len(known) > REMEMBERED:
                    known = {}
                new = words.difference(known)
                known.update(zip(new, map(automaton.match, new)))
                # a term as written counts under the empty word
                documents.update({(m[1], w if m[0] else "") for w in words if (m := known[w])})
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([t for t, _ in documents], pa.int32()), "word": pa.array([w for _, w in documents], pa.string()),
            "documents": pa.array(list(documents.values()), pa.int64())})

    counted = materialize(docs.select(F.col("text").cast("string")).mapInArrow(count, "term int, word string, documents long")
                          .groupBy("term", "word").agg(F.sum("documents").alias("documents")))
    written = counted.where("word = ''").select("term", F.col("documents").alias("written"))
    most = F.greatest(F.lit(MISSPELLED_DOCUMENTS), F.coalesce("written", F.lit(0)) * MISSPELLED_SHARE)
    common = counted.where("word != ''").join(F.broadcast(written), "term", "left").where(F.col("documents") > most)
    return frozenset(r["word"] for r in common.select("word").collect())


def context_features(text: str, hits: list[tuple[int, float, int]]) -> list[float]:
    """What the hits ``(word number, weight, edits)`` say together; a text without hits has zeros.

    The features are: weight of all terms, of those in quotation marks, the heaviest
    context, weight for each 100 words, and the number of places.
    """
    words = [m.start() for m in WORD.finditer(text)]
    quotes = [m.span() for m in QUOTED.finditer(text)]
    opened = [a for a, _ in quotes]
    said, quoted = [], 0.0
    for place, weight, edits in hits:
        weight *= EDIT_FACTOR ** edits
        before = bisect_left(opened, words[place])
        if before and words[place] < quotes[before - 1][1]:
            quoted += weight
        else:
            said.append((place, weight))
    places = np.array([p for p, _ in said])
    weights = np.concatenate([[0.0], np.cumsum([w for _, w in said])])
    heaviest = 0.0
    if said:
        first = np.searchsorted(places, places - CONTEXT_WORDS)
        last = np.searchsorted(places, places + CONTEXT_WORDS, side="right")
        heaviest = float((weights[last] - weights[first]).max())
    return [math.log1p(weights[-1]), math.log1p(quoted), math.log1p(heaviest),
            math.log1p(100 * weights[-1] / len(words)), math.log1p(len(said))]


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    coefficients: list[float]
    intercept: float
    ordinary: frozenset[str] = frozenset()

    def score(self, features: Column) -> Column:
        """The probability that a text is toxic, from its context features."""
        total = F.lit(self.intercept)
        for i, c in enumerate(self.coefficients):
            total = total + features[i] * F.lit(c)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def with_features(docs: DataFrame, lexicon: dict[str, float], *keep: str, ordinary: frozenset[str] = frozenset()) -> DataFrame:
    """The columns ``keep``, ``text`` as a string, and ``features`` of every row's text; words in ``ordinary`` are no misspellings."""
    terms, weights = list(lexicon), list(lexicon.values())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known = TermAutomaton(terms), {}
        for batch in slices(batches):
            features = []
            for text in batch.column(0).to_pylist():
                text = (text or "").lower()
                words, hits = WORD.findall(text), []
                if len(known) > REMEMBERED:
                    known = {}
                new = set(words).difference(known)
                known.update(zip(new, map(automaton.match, new)))
                found = {w for w in set(words) if known[w] and not (known[w][0] and w in ordinary)}
                if found:
                    hits = [(i, weights[known[w][1]], known[w][0]) for i, w in enumerate(words) if w in found]
                features.append(context_features(text, hits) if hits else [0.0] * N_FEATURES)
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(features, pa.list_(pa.float64()))],
                                             names=[*keep, "features"])

    chosen = docs.select(F.col("text").cast("string"), *[c for c in keep if c != "text"])
    schema = chosen.select(*keep, F.array(F.lit(0.0)).alias("features")).schema
    return chosen.mapInArrow(find, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ids ``labels`` marks ``toxic`` 0 or 1.

    At most :data:`TRAINING_ROWS` labels are used.  Without any toxic or any other text
    there is nothing to tell apart, and every text scores the share of toxic labels.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    training = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    seen = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        share = min(max(float(max(seen, default=0)), 1e-3), 1 - 1e-3)
        return ToxicityModel({}, [], math.log(share / (1 - share)))
    lexicon = learn_lexicon(training)
    ordinary = ordinary_words(docs, lexicon)
    rows = with_features(training, lexicon, "toxic", ordinary=ordinary).select(
        F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"))
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(materialize(rows.coalesce(8)))
    return ToxicityModel(lexicon, [float(c) for c in fitted.coefficients], float(fitted.intercept), ordinary)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, kept from training so that a model can be judged on them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more; NULL and empty texts score like any clean one."""
    rows = docs.select("text", packed(docs, "text").alias("row"))
    scored = with_features(rows, model.lexicon, "row", "text", ordinary=model.ordinary)
    text = F.col("text").cast(docs.schema["text"].dataType)
    return scored.where(model.score(F.col("features")) < limit).select(*unpacked("row", docs.columns, text=text))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: a toxicity score from 0 to 1, the verdict, and whether it was kept from training."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    score = model.score(F.col("features"))
    return with_features(docs, model.lexicon, "doc_id", ordinary=model.ordinary).select(
        "doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))
