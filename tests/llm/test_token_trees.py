import os
import random

import pytest

from newsflow.llm.token_trees import Counter, TokenTree, edited_token_counts

PARTS = ["word", " word", "  ", "\n\n", " 123", "'s", "'", "'l", "é", "世界", " \U0001f600", "!?", " ", "\t", "l", "re", "x" * 50, ""]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_edits_count_as_a_new_encoding_would(vocabulary_path):
    counter, rng = Counter(open(vocabulary_path).read()), random.Random(9)
    for length in (0, 1, 5, 300, 3000):
        text = "".join(rng.choices(PARTS, k=length))
        tree = TokenTree.of(text, counter)
        for _ in range(150):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 400]))
            text, _ = tree.edit(text, start, end, "".join(rng.choices(PARTS, k=rng.choice([0, 1, 3, 30]))), counter)
            assert tree.total == len(counter.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_an_edit_looks_at_its_surroundings_only(vocabulary_path):
    counter = Counter(open(vocabulary_path).read())
    text = "some plain words " * 20_000
    _, encoded = TokenTree.of(text, counter).edit(text, 100_000, 100_004, "other", counter)
    assert encoded < 10_000


def test_tables(spark, vocabulary_path):
    counter = Counter(open(vocabulary_path).read())
    rows = [(1, "Write to me.", [(0, 5, "Talk"), (9, 11, "us all")]), (2, None, None), (3, "", []), (3, "", [(0, 0, "new text")]),
            (None, "a b", None), (4, "long " * 50_000, [(250_000, 250_000, "end")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    got = edited_token_counts(docs, f"file://{vocabulary_path}").collect()
    after = ["Talk to us all.", "", "", "new text", "a b", "long " * 50_000 + "end"]
    want = [(r[0], len(counter.encoding.encode_ordinary(r[1] or "")), len(counter.encoding.encode_ordinary(t))) for r, t in zip(rows, after)]
    assert sorted(map(str, ((r.doc_id, r.n_tokens, r.n_tokens_after) for r in got))) == sorted(map(str, want))
    assert edited_token_counts(docs.limit(0), f"file://{vocabulary_path}").count() == 0
