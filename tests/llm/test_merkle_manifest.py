import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newsflow.llm.merkle_manifest import row_digest, verify_rows

from .tables import odd_documents


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def proven(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root of one tree, and for each leaf its siblings before and after it, level by level."""
    ways, owners, now = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(now) > 1:
        runs = [range(i, min(i + 3, len(now))) for i in range(0, len(now), 3)]
        for run in runs:
            for i in run:
                for leaf in owners[i]:
                    ways[leaf].append(([now[j] for j in run if j < i], [now[j] for j in run if j > i]))
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        now = [digest(*[now[i] for i in run]) for run in runs]
    return now[0], ways


def plain(rows: list[tuple]) -> dict:
    """``{id: (leaf, subroot, root, proof, folded root)}`` of ``(id, group, leaf, found)``."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted(r for r in rows if r[1] == g) for g in groups]
    below = [proven([r[2] for r in tree]) for tree in trees]
    root, above = proven([b[0] for b in below])
    out = {}
    for tree, (subroot, ways), way_on in zip(trees, below, above):
        for (i, _, leaf, found), way in zip(tree, ways):
            for before, after in way + way_on:
                found = digest(*before, found, *after)
            siblings = [s for before, after in way + way_on for s in before + after]
            out[i] = (leaf, subroot, root, digest(*siblings), found)
    return out


@pytest.mark.parametrize("sizes", [[1], [81, 1, 82], [700, 2, 27, 28], [1] * 90 + [5]])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rng, rows = random.Random(1), []
    for g, size in enumerate(sizes):
        rows += [(len(rows) + i, None if g == 1 else f"s{g}", digest(f"{g}.{i}"), digest(f"{g}.{i}{rng.choice(['', '!'])}"))
                 for i in range(size)]
    shuffled = rng.sample(rows, len(rows))
    table = spark.createDataFrame(shuffled, "doc_id long, source string, a string, b string")
    got = {r.doc_id: r for r in verify_rows(table, "source", "doc_id", F.col("a"), F.col("b")).collect()}
    want = plain(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for i, r in got.items()} == want
    assert all(got[i].verified == (a == b) for i, _, a, b in rows)


def test_rows_are_written_with_their_lengths(spark):
    row = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert row.select(row_digest(*map(F.col, "abcd"))).first()[0] == digest("2:122:é-0:")


def test_odd_and_no_rows(spark):
    docs = odd_documents(spark)
    leaf = row_digest(F.col("doc_id"), F.col("text"))
    rows = verify_rows(docs, "source", "doc_id", leaf, leaf).collect()
    assert len(rows) == docs.count() and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert verify_rows(docs.limit(0), "source", "doc_id", leaf, leaf).count() == 0
