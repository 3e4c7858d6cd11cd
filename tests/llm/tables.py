"""Small tables for the tests; every text in them is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that steps use for columns of their own.
CLASHING = ("row", "key", "id", "node", "size", "h", "n", "body", "features", "places", "copies", "root")


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], DOCUMENTS)


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """NULL in every column, empty, blank, repeated and very long texts, repeated ids, and clashing columns."""
    rng = random.Random(5)
    long_text, text = " ".join(prose(rng, 60_000)), " ".join(prose(rng, 80))
    rows = [(1, None, "en", "a", 0), (2, "", "en", "a", 0), (3, " \n\t ", None, None, None), (4, long_text, "en", "b", 1),
            (5, text, "en", "b", 1), (5, text, "en", "b", 1), (6, "one", "en", None, 3), (None, text + " more", "en", "a", 1),
            (None, None, None, None, None), (7, "x" * 100_000, "en", "a", 1), (8, "é ß 世界 \U0001f600", "xx", "c", 5)]
    return spark.createDataFrame([(*r, *range(len(CLASHING))) for r in rows],
                                 DOCUMENTS + "".join(f", {c} int" for c in CLASHING))
