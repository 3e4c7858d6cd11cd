import random

import numpy as np

from newsflow.llm import mixing
from newsflow.llm.mixing import balanced_draw, mix_sources, mixture
from tests.llm.tables import DOCUMENTS, odd_documents, prose


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, repeats=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(sizes), {}
    while open_:
        full = {s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) >= repeats * sizes[s]}
        if not full:
            total = sum(weight[o] for o in open_)
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: repeats * sizes[s] for s in full}
        left, open_ = left - sum(target[s] for s in full), open_ - full
    return target


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(0)
    sizes, rows = rng.integers(1, 2000, 500), np.ones(500)
    for seed in range(5):
        p = balanced_draw(np.full(500, 0.3), rows, sizes, np.random.default_rng(seed), land=False)
        assert ((p > 0) & (p < 1)).sum() <= 2
        assert abs(p.sum() - 150) < 1e-6 and abs((p * sizes).sum() - 0.3 * sizes.sum()) < 1e-3
        landed = balanced_draw(p, rows, sizes, np.random.default_rng(seed), land=True)
        assert set(landed) <= {0.0, 1.0} and abs(landed.sum() - 150) <= 2


def test_a_few_very_long_documents_leave_the_totals_right():
    rng = np.random.default_rng(1)
    sizes = np.sort(np.concatenate([rng.integers(1, 200, 1_000), [20_000, 9_000, 8_000, 4_000]]))[::-1]
    draws = [balanced_draw(np.full(len(sizes), 0.6), np.ones(len(sizes)), sizes, np.random.default_rng(s), land=True)
             for s in range(300)]
    assert max(abs(d @ sizes - 0.6 * sizes.sum()) for d in draws) < 200  # one ordinary document
    assert max(abs(d.sum() - 0.6 * len(sizes)) for d in draws) < 3
    assert np.abs(np.mean(draws, axis=0)[:4] - 0.6).max() < 0.12  # long ones are drawn as often as others


def test_each_document_is_drawn_at_its_rate():
    draws = [balanced_draw(np.full(9, 0.4), np.ones(9), np.arange(1, 10), np.random.default_rng(s), land=True) for s in range(3000)]
    assert np.abs(np.mean(draws, axis=0) - 0.4).max() < 0.05


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 40)  # several blocks for each source
    rng = random.Random(6)
    sources = ["b", "a", "B", "é", None, "c", "tiny"]
    rows = [(i, " ".join(prose(rng, rng.randrange(1, 200))), "en", s, 0)
            for i, s in enumerate(rng.choices(sources, [20, 60, 10, 10, 20, 200, 1], k=900))]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mix = mixture(docs).collect()
    sizes, taken = {}, {}
    source = {r[0]: r[3] for r in rows}
    for r in mix:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.size * r.copies
        assert r.copies in (0, 1, 2)
    want = plain_targets(sizes)
    for r in mix:
        assert r.source_size == sizes[source[r.doc_id]] and abs(r.target - want[source[r.doc_id]]) < 1e-6 * r.target
    assert all(abs(taken[s] - want[s]) <= 400 for s in sizes)
    again = {r.doc_id: r.copies for r in mixture(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in mix}


def test_odd_rows(spark):
    odd = odd_documents(spark)
    assert mixture(odd).count() == odd.count()
    taken = mix_sources(odd)
    assert taken.columns == [c for c in odd.columns if c != "copies"] + ["copies"]
    assert taken.where("copies < 1").count() == 0
    assert mix_sources(odd.limit(0)).count() == 0
    assert mix_sources(odd.where("text is null")).count() == 0  # no words, nothing to take
