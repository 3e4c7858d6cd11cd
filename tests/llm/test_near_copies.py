import random

import numpy as np
import pytest

from newsflow.llm import ngram_join
from newsflow.llm.components import connected_components
from newsflow.llm.ngram_join import group_signatures, ngram_components, one_of_each
from tests.llm import plain
from tests.llm.tables import documents, odd_documents, prose


def test_components_of_a_star_a_chain_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(500, n) for n in range(501, 600)] + [(n, n + 1) for n in range(60)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)] + [(7, 7)]
    want = plain.components({n for e in edges for n in e}, edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: low for n, low in want.items() if n != low}


def near_texts() -> dict:
    """Families of texts that differ in more and more words, copies, short texts, and texts with one passage in common."""
    rng, texts = random.Random(2), {}
    passage = prose(rng, 60)
    for family in range(12):
        base = prose(rng, rng.choice([4, 12, 40, 150, 400]))
        for _ in range(rng.choice([2, 5, 12])):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
            if rng.random() < 0.3:
                words += prose(rng, max(1, len(words) // 20))
            texts[len(texts) * 7 % 1009] = " ".join(words).upper() if rng.random() < 0.3 else "\n".join(words)
    for _ in range(15):
        texts[2000 + len(texts)] = " ".join(prose(rng, 30) + passage + prose(rng, 30))
    return texts | {3000: None, 3001: "", 3002: " \t", 3003: "one", 3004: "One", 3005: "one two", 3006: "one two"}


@pytest.mark.parametrize("size, percent, block", [(3, 90, None), (5, 80, None), (5, 80, 2_000)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, size, percent, block):
    if block:  # neighbourhoods are compared in several tasks
        monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    texts = near_texts()
    got = ngram_components(documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.near_copies(texts, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_just_similar_enough_share_a_group(percent):
    """One shared group makes candidates, whichever other sets have it too."""
    rng = np.random.default_rng(7)
    for n in [*range(1, 60), *range(60, 1500, 30)] * 10:
        differ = n * (100 - percent) // 100  # of the n shingles that either set has
        both = rng.integers(0, 1 << 64, n, dtype=np.uint64)
        split = rng.integers(0, differ + 1)
        one, other = np.sort(both[split:]), np.sort(np.concatenate([both[:split], both[differ:]]))
        if differ:
            assert len(np.intersect1d(group_signatures(one, percent), group_signatures(other, percent)))


def test_one_document_of_each_group_stays(spark):
    texts = near_texts()
    kept = one_of_each(documents(spark, texts))
    want = {i for i, (_, low) in plain.near_copies(texts, 5, 80).items() if i == low}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)


def test_rows_that_share_an_id(spark):
    rng = random.Random(3)
    passage, other = prose(rng, 100), " ".join(prose(rng, 100))
    text, near = " ".join(passage), " ".join(passage[:-1])
    rows = [(1, text), (1, text), (1, text.upper()), (2, near), (2, other), (3, near), (3, text), (4, "alone"), (4, "apart"), (None, text)]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, text), (1, text), (2, other), (4, "alone"), (4, "apart")]


def test_odd_rows(spark):
    odd = odd_documents(spark)
    kept = one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 1  # a row that occurs twice stays once
    assert one_of_each(odd.limit(0)).count() == 0
    assert ngram_components(odd.limit(0)).count() == 0
    repeated = ngram_components(odd).where("doc_id = 5").collect()
    assert [(r.n_shingles, r.component_id) for r in repeated] == [(78, 5), (78, 5)]


def test_a_chain_of_texts_is_compared_link_by_link(monkeypatch):
    """In a neighbourhood held together by common passages, only sets that share a group are looked at."""
    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 1 << 64, 60, dtype=np.uint64) for _ in range(401)]
    sets = [np.unique(np.concatenate(parts[i:i + 2])) for i in range(400)]
    sets += [s[1:] for s in sets[::40]]
    asked, within_bound = [], ngram_join.CountTree.within_bound

    def counted(self, i, wanted, percent):
        asked.append(np.count_nonzero(wanted) if wanted.dtype == bool else len(wanted))
        return within_bound(self, i, wanted, percent)

    monkeypatch.setattr(ngram_join.CountTree, "within_bound", counted)
    component = ngram_join.link_sets(sets, 80)
    assert [component[400 + k] == component[40 * k] for k in range(10)] == [True] * 10
    assert len(set(component)) == 400 and sum(asked) < 4 * len(sets)
