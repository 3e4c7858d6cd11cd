import tempfile

import pytest

from newsflow.operators.category_model import fit_category_model
from newsflow.operators.text import TextCleaner

WORDS = {"SPORT": ["goal", "match", "league", "striker"], "BUSINESS": ["market", "shares", "merger", "profit"],
         "WORLD": ["summit", "treaty", "border", "envoy"]}


@pytest.fixture(scope="module")
def trained(spark):
    rows = []
    for cat, words in WORDS.items():
        for i in range(30):
            text = " ".join(words[(i + k) % 4] for k in range(3)) + f" story{i}"
            rows.append((f"{cat[:2]}{i:03d}", cat, text))
    docs = spark.createDataFrame(rows, "id string, category string, text string")
    cleaner = TextCleaner(stop_words=("the",), bases=())
    return fit_category_model(docs, cleaner, ["the"], seed=0)


def test_training_laws(trained):
    preds = trained.test_predictions.collect()
    assert len(preds) == trained.test_rows == 18
    assert trained.train_rows == 72 and trained.classes == 3
    accuracy = sum(r.category == r.predicted for r in preds) / len(preds)
    assert accuracy > 1 / 3
    assert {r.predicted for r in preds} <= set(WORDS)
