import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.operators.bayes import classify, create_ledger, merge_arrival
from newsflow.operators.cleanse import ARTICLE_COLUMNS, cleansed_from_latest, latest_versions

ARTICLES = ", ".join(f"{c} string" for c in ARTICLE_COLUMNS)


def terms(text):
    return F.filter(F.split(text, " "), lambda t: t != "-")


def trained_at_once(articles: list[tuple], texts: list[tuple]) -> dict:
    """The category of each text by a model trained on (category, terms) of all articles."""
    docs, words = Counter(c for c, _ in articles), {}
    for c, found in articles:
        words.setdefault(c, Counter()).update(found)
    vocabulary, out = set().union(*words.values()), {}
    for i, text in texts:
        known = [t for t in text.split(" ") if t in vocabulary]
        total = {c: math.log((n + 1) / (len(articles) + len(docs))) + sum(
            math.log((words[c][t] + 1) / (words[c].total() + len(vocabulary))) for t in known) for c, n in docs.items()}
        best = max(total.values())
        out[i] = min(c for c in total if total[c] >= best - 1e-9 * abs(best))
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_any_split_into_arrivals_gives_the_model_of_a_full_training(spark, tmp_path, parts):
    rng = random.Random(parts)
    words = [f"w{i}" for i in range(30)]
    # made-up articles whose later versions change category and text, and some become empty
    rows = [(rng.choice([None, *(f"id{i}" for i in range(60))]), " ".join(rng.choices(words, k=rng.randrange(1, 6))) if rng.random() < 0.9 else "-",
             f"{rng.randrange(10 ** 6):06d}", " ".join(rng.choices(words, k=3)) if rng.random() < 0.8 else None, "s", rng.choice("ABC")) for _ in range(240)]
    table = spark.createDataFrame(rows, ARTICLES)
    ledger = f"{tmp_path}/ledger"
    create_ledger(spark, ledger)
    for part in [*range(parts), 0]:  # the first arrival comes again
        merge_arrival(spark.createDataFrame(rows[part::parts], ARTICLES), ledger, terms)
    texts = [(i, " ".join(rng.choices([*words, "unknown"], k=rng.randrange(1, 8)))) for i in range(80)] + [(100, ""), (101, "unknown")]
    present = [(r.category, r.terms) for r in cleansed_from_latest(latest_versions(table)).select("category", terms(F.col("text")).alias("terms")).collect()]
    got = {r.id: r.category for r in classify(spark.createDataFrame(texts, "id long, text string"), ledger, terms).collect()}
    assert got == trained_at_once(present, texts)


def test_a_model_without_articles_names_no_category(spark, tmp_path):
    create_ledger(spark, f"{tmp_path}/ledger")
    texts = spark.createDataFrame([(1, "a b")], "id long, text string")
    assert [tuple(r) for r in classify(texts, f"{tmp_path}/ledger", terms).collect()] == [(1, None)]
