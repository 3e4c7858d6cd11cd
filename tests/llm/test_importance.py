import random

from newsflow.llm.importance import log_weights, resample
from tests.llm.tables import documents, odd_documents


def styles(spark, n: int):
    """Even ids use one half of the words more, odd ids the other."""
    rng = random.Random(10)
    return documents(spark, {i: " ".join(f"w{min(rng.randrange(400), rng.randrange(400)) * (-1) ** i}" for _ in range(60)) for i in range(n)})


def test_texts_like_the_target_are_drawn(spark):
    docs = styles(spark, 600)
    drawn = resample(docs, docs.where("doc_id % 2 = 0 and doc_id < 200"), 0.4)
    ids = {r.doc_id for r in drawn.collect()}
    assert len(ids) == 240 and sum(i % 2 == 0 for i in ids) > 230
    assert ids == {r.doc_id for r in resample(docs.repartition(5), docs.where("doc_id % 2 = 0 and doc_id < 200"), 0.4).collect()}
    assert ids != {r.doc_id for r in resample(docs, docs.where("doc_id % 2 = 0 and doc_id < 200"), 0.4, seed=1).collect()}


def test_without_preference_the_draw_is_even(spark):
    docs = documents(spark, {i: "same words" for i in range(2000)})
    drawn = [r.doc_id for r in resample(docs, docs, 0.5).collect()]
    assert len(drawn) == 1000 and abs(sum(drawn) / 1000 - 1000) < 60


def test_odd_rows(spark):
    odd = odd_documents(spark)
    weights = log_weights(odd, odd.where("doc_id = 5"))
    assert weights.count() == odd.count() and weights.where("doc_id in (1, 2, 3) and log_weight <> 0").count() == 0
    assert resample(odd, odd.limit(0), 0.5).count() == round(odd.count() / 2)
    assert resample(odd.limit(0), odd, 0.5).count() == 0
