import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsflow.operators import features as fx
from newsflow.operators import sampling
from newsflow.plans import features as jobs
from tests.oracle import assert_same_rows

CASES = [
    (jobs.tfidf_ngrams, jobs.TFIDF_NGRAMS_SQL),
    (jobs.label_encode, jobs.LABEL_ENCODE_SQL),
    (jobs.label_factorize, jobs.LABEL_FACTORIZE_SQL),
    (jobs.stratified_kfold, jobs.STRATIFIED_KFOLD_SQL),
    (jobs.holdout_split, jobs.HOLDOUT_SPLIT_SQL),
    (jobs.stratified_split, jobs.STRATIFIED_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), base, sql)


def test_tfidf_example(spark):
    docs = spark.createDataFrame([("a", "goal goal match"), ("b", "match bank"), ("c", "bank rate")], "id string, text string")
    terms = fx.document_terms(docs, [])
    w, vocab = fx.tfidf(terms)
    got = {(r.id, r.term): r.weight for r in w.collect()}
    assert got[("a", "goal")] == pytest.approx(0.934702, abs=1e-6)
    assert got[("a", "match")] == pytest.approx(0.355432, abs=1e-6)
    ws, _ = fx.tfidf(terms, sublinear=True)
    got = {(r.id, r.term): r.weight for r in ws.collect()}
    assert got[("a", "goal")] == pytest.approx(0.912202, abs=1e-6)
    assert got[("a", "match")] == pytest.approx(0.409742, abs=1e-6)
    assert vocab.size == 4
    assert sorted(r["index"] for r in vocab.table.collect()) == [0, 1, 2, 3]


def test_split_quota_example(spark):
    rows = [(f"a{i:03d}", "A") for i in range(50)] + [(f"b{i:03d}", "B") for i in range(10)]
    df = spark.createDataFrame(rows, "id string, category string")
    for parts in (1, 7):
        split = sampling.stratified_split(df.repartition(parts), 0.2, seed=0)
        counts = Counter((r.category, r.split) for r in split.collect())
        assert counts[("A", "test")] == 10 and counts[("B", "test")] == 2
        assert sum(counts.values()) == 60


def test_kfold_sizes(spark):
    rows = [(f"x{i:02d}", "A") for i in range(12)] + [("y1", "B"), ("y2", "B")]
    folds = sampling.stratified_kfold(spark.createDataFrame(rows, "id string, category string"), 5)
    got = {r.id: r.fold_idx for r in folds.collect()}
    sizes = Counter(v for k, v in got.items() if k.startswith("x"))
    assert [sizes[i] for i in range(5)] == [3, 3, 2, 2, 2]
    assert got["y1"] == 0 and got["y2"] == 1
    assert got["x00"] == 0 and got["x03"] == 1 and got["x11"] == 4


def test_label_codes_example(spark):
    df = spark.createDataFrame([("1", "WORLD"), ("2", "SPORT"), ("3", "WORLD"), ("4", "BUSINESS")], "id string, category string")
    enc = {r.category: r.label for r in sampling.label_encode(df).collect()}
    fac = {r.category: r.label for r in sampling.label_factorize(df).collect()}
    assert enc == {"BUSINESS": 0, "SPORT": 1, "WORLD": 2}
    assert fac == {"WORLD": 0, "SPORT": 1, "BUSINESS": 2}


def test_vectors_keep_empty_documents(spark):
    docs = spark.createDataFrame([("a", "goal goal match"), ("b", "")], "id string, text string")
    terms = fx.document_terms(docs, [])
    w, vocab = fx.tfidf(terms)
    vecs = {r.id: r.features for r in fx.to_vectors(docs.select("id"), w, vocab.size).collect()}
    assert vecs["b"].numNonzeros() == 0 and vecs["b"].size == 2
    assert math.isclose(float(vecs["a"].norm(2)), 1.0)
