"""Cleaning and scoring text columns with word lists read from tables."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as tf

# Largest word list, in rows, that is inlined into the expressions.
MAX_WORD_LIST_ROWS = 100_000

# Stop-word lists used when cleaning text, and the one used when counting terms.
CLEAN_LISTS = ("clean", "custom")
VECTORIZER_LIST = "vectorizer"


def collect_bounded(df: DataFrame, max_rows: int = MAX_WORD_LIST_ROWS) -> list:
    """Rows of a lookup table, refusing tables larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows; it is meant to be a small word list")
    return rows


def stop_list(stop_words: DataFrame, lists) -> list[str]:
    rows = collect_bounded(stop_words.where(F.col("list").isin(*lists)).select("word").distinct())
    return sorted(r.word for r in rows if r.word is not None)


@dataclass(frozen=True)
class TextCleaner:
    """The settings of text cleaning: stop words, verb table and sentiment lexicon.

    Built once from the lookup tables (:meth:`from_tables`), saved with a model as
    JSON (:meth:`to_json`) so that scoring cleans text exactly as training did.
    """

    stop_words: tuple[str, ...]
    bases: tuple[str, ...]
    exceptions: dict[str, str] = field(default_factory=dict)
    lexicon: dict[str, tuple[float, float, float | None]] = field(default_factory=dict)
    min_length: int = tf.MIN_TOKEN_LENGTH

    @classmethod
    def from_tables(cls, stop_words: DataFrame, verb_forms: DataFrame | None = None,
                    sentiment_words: DataFrame | None = None) -> "TextCleaner":
        stops = stop_list(stop_words, CLEAN_LISTS)
        bases: set[str] = set()
        exceptions: dict[str, str] = {}
        if verb_forms is not None:
            rows = collect_bounded(verb_forms.select("form", "lemma", "kind"))
            bases, exceptions = tf.lemma_table([(r.form, r.lemma, r.kind) for r in rows])
        lexicon = {}
        if sentiment_words is not None:
            rows = collect_bounded(sentiment_words.select("word", "polarity", "subjectivity", "intensity"))
            lexicon = {r.word: (r.polarity, r.subjectivity, r.intensity) for r in rows}
        return cls(tuple(stops), tuple(sorted(bases)), exceptions, lexicon)

    def to_json(self) -> str:
        return json.dumps({"stop_words": list(self.stop_words), "bases": list(self.bases),
                           "exceptions": self.exceptions,
                           "lexicon": {w: list(v) for w, v in self.lexicon.items()},
                           "min_length": self.min_length}, sort_keys=True)

    @classmethod
    def from_json(cls, payload: str) -> "TextCleaner":
        d = json.loads(payload)
        return cls(tuple(d["stop_words"]), tuple(d["bases"]), dict(d["exceptions"]),
                   {w: tuple(v) for w, v in d["lexicon"].items()}, int(d["min_length"]))

    # Column expressions -------------------------------------------------------------

    def tokens(self, text: Column) -> Column:
        return tf.tokenize(tf.normalize_text(text))

    def kept(self, text: Column) -> Column:
        return tf.filter_tokens(self.tokens(text), self.stop_words, self.min_length)

    def lemma(self, token: Column) -> Column:
        return tf.lemmatize(token, self.bases, self.exceptions)

    def clean_tokens(self, text: Column) -> Column:
        lemmas = F.transform(self.kept(text), self.lemma)
        return tf.filter_tokens(lemmas, self.stop_words, self.min_length)

    def clean(self, text: Column) -> Column:
        return F.array_join(self.clean_tokens(text), " ")

    def sentiment(self, tokens: Column) -> Column:
        return tf.sentiment(tokens, self.lexicon)


def text_features(df: DataFrame, cleaner: TextCleaner, text_col: str = "text",
                  keep: tuple[str, ...] = ("id", "category")) -> DataFrame:
    """Cleaned text with its polarity, subjectivity and length in code points."""
    staged = df.select(*keep, cleaner.clean_tokens(F.col(text_col)).alias("_tokens"))
    scores = cleaner.sentiment(F.col("_tokens"))
    clean = F.array_join(F.col("_tokens"), " ")
    return staged.select(*keep, clean.alias("clean"),
                         F.coalesce(scores["polarity"], F.lit(0.0)).alias("polarity"),
                         F.coalesce(scores["subjectivity"], F.lit(0.0)).alias("subjectivity"),
                         F.coalesce(F.length(clean), F.lit(0)).cast("int").alias("len"))
