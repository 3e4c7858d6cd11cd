import hashlib
import random

import pytest

from newsflow.llm.substring_dedup import dedup_substrings, repeated_cells, repeated_passages
from tests.llm import plain
from tests.llm.tables import documents, odd_documents, prose


def passage_texts(window: int) -> dict:
    """Texts that share passages just shorter than, as long as, and longer than the window."""
    rng, texts = random.Random(3), {}
    passages = [prose(rng, window + n) for n in (-1, 0, 1, 7, 40)]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            words += prose(rng, rng.randrange(20)) + rng.choice(passages)[rng.randrange(2):]
        texts[i * 37 % 61] = rng.choice([" ", "\n", " \t "]).join(words)
    return texts | {100: None, 101: "", 102: " ".join(["same"] * 3 * window), 103: " ".join(["same"] * 2 * window)}


@pytest.mark.parametrize("window, cells", [(50, 1 << 20), (10, 1 << 20), (3, 1 << 6)])
def test_kept_words_equal_those_of_all_windows(spark, window, cells):
    texts = passage_texts(window)
    got = dedup_substrings(documents(spark, texts), window, cells).collect()
    assert {r.doc_id: plain.NOT_SPACE.findall(r.text or "") for r in got} == plain.without_repeats(texts, window)


def test_sketch_never_counts_too_little(spark):
    texts = {i: " ".join(prose(random.Random(i // 2), 30)) for i in range(40)}  # each text twice
    alone = {i: t for i, t in texts.items() if i % 2}
    assert repeated_cells(documents(spark, texts), 10, 1 << 20).any()
    assert not repeated_cells(documents(spark, alone), 10, 1 << 20).any()


def test_report(spark, tmp_path):
    texts = passage_texts(50)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    want = plain.without_repeats(texts, 50)
    for r in repeated_passages(spark, str(tmp_path)).collect():
        n = len(plain.NOT_SPACE.findall(texts[r.doc_id] or ""))
        digest = hashlib.sha256(" ".join(want[r.doc_id]).encode()).hexdigest()
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, n - len(want[r.doc_id]), digest)


def test_odd_rows(spark):
    odd = odd_documents(spark)
    cut = dedup_substrings(odd, cells=1 << 20)
    assert cut.columns == odd.columns
    assert sorted(map(str, cut.collect())) == sorted(map(str, odd.collect()))  # no earlier document has a passage of another
    assert dedup_substrings(odd.limit(0), cells=1 << 20).count() == 0
