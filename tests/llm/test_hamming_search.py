import numpy as np
import pytest

from newsflow.llm import hamming_search
from newsflow.llm.hamming_search import BITS, SegmentIndex, binary_codes, nearest_neighbours

VECTORS = "id long, vector array<float>"


def nearest(vectors: dict, queries: list, k: int) -> dict:
    """Each query's nearest others by cosine distance, from all pairs; equal distances go by id."""
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    out = {}
    for q in queries:
        distance = np.round(1 - table @ table[np.searchsorted(ids, q)], 10)
        out[q] = [int(i) for i in ids[np.lexsort((ids, distance))] if i != q][:k]
    return out


def found(rows) -> dict:
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.place)):
        out.setdefault(r.query_id, []).append(r.neighbour_id)
    return out


@pytest.mark.parametrize("n", [50, 3_000, 20_000])
def test_codes_found_equal_those_of_a_full_scan(n):
    rng = np.random.default_rng(8)
    codes = rng.integers(0, 256, (20, BITS // 8), dtype=np.uint8)[rng.integers(0, 20, n)]
    flipped = rng.random((n, BITS)) < rng.choice([0, 0.02, 0.1, 0.3], (n, 1))
    codes = (codes ^ np.packbits(flipped, axis=1)).view(np.uint64)
    index = SegmentIndex(codes)
    for query in codes[:: n // 25]:
        distance = np.bitwise_count(codes ^ query).sum(axis=1, dtype=int)
        want = np.lexsort((np.arange(n), distance))[:40]
        numbers, distances = index.nearest(query, 40)
        assert numbers.tolist() == want.tolist() and distances.tolist() == distance[want].tolist()


@pytest.mark.parametrize("blocks", [None, (64, 16)])
def test_neighbours_equal_those_of_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(hamming_search, "INDEX_BLOCK", blocks[0])
        monkeypatch.setattr(hamming_search, "QUERY_BLOCK", blocks[1])
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 24))
    vectors = [centres[i % 40] + rng.standard_normal(24) * rng.choice([0.01, 0.1, 0.5]) for i in range(500)]
    vectors += [centres[0]] * 200  # more equal vectors than are asked for
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + [(None, rows[0][1]), (9999, None), (9998, []), rows[0]], VECTORS)
    got = nearest_neighbours(table, spark.createDataFrame(rows[::20], VECTORS), 10).collect()
    assert found(got) == nearest(dict(rows), [i for i, _ in rows[::20]], 10)
    assert len(got) == 10 * len(rows[::20])


def test_recall_among_vectors_without_clusters(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.standard_normal((4000, 64)))]
    table = spark.createDataFrame(rows, VECTORS)
    got = found(nearest_neighbours(table, table.where("id % 20 = 0"), 10).collect())
    want = nearest(dict(rows), list(range(0, 4000, 20)), 10)
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) > 0.98


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, None]), (4, [0.0, float("nan")]), (5, [1.0])], VECTORS)
    assert nearest_neighbours(table, table, 10).count() == 12  # the vector of another length has no neighbours
    assert nearest_neighbours(table.limit(0), table, 10).count() == 0
    assert nearest_neighbours(table, table.limit(0), 10).count() == 0


def test_codes_keep_near_vectors_near():
    rng = np.random.default_rng(0)
    vector = rng.standard_normal(32)
    codes = binary_codes(np.stack([vector, vector * 3, vector + 0.05 * rng.standard_normal(32), -vector]))
    near = np.bitwise_count(codes ^ codes[0]).sum(axis=1, dtype=int)
    assert near[0] == near[1] == 0 and near[2] < BITS // 8 and near[3] == BITS
