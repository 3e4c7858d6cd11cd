import numpy as np
import pytest

from newsflow.llm import learned_codes
from newsflow.llm.learned_codes import BITS, LearnedCodes, SubstringTables, nearest_rows

VECTORS = "id long, vector array<float>"


def table(spark, vectors: np.ndarray):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], VECTORS)


def brute_force(vectors: np.ndarray, queries: range, k: int) -> dict[int, list[tuple]]:
    vectors, out = vectors.astype(np.float32).astype(float), {}
    for q in queries:
        distance = np.sqrt(np.square(vectors - vectors[q]).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(len(vectors)), distance)) if i != q][:k]
        out[q] = [(i, distance[i]) for i in order]
    return out


def found(rows) -> dict[int, list[tuple]]:
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.id, r.distance))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("radius", [0, 15, 40, 103, BITS])
def test_every_code_within_the_radius_is_retrieved(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 256, (20, BITS // 8), dtype=np.uint8)[rng.integers(0, 20, 4000)]
    codes = (centres ^ np.packbits(rng.random((4000, BITS)) < rng.choice([0, 0.05, 0.2], (4000, 1)), axis=1)).view(np.uint64)
    tables = SubstringTables(codes)
    for query in codes[::200]:
        want = np.flatnonzero(np.bitwise_count(codes ^ query).sum(axis=1, dtype=int) <= radius)
        assert tables.within(query, radius).tolist() == want.tolist()


def clustered(rng, n: int) -> np.ndarray:
    """Clusters of different widths and lengths."""
    return rng.standard_normal((60, 32))[rng.integers(0, 60, n)] * rng.choice([0.5, 1, 4], (n, 1)) + 0.2 * rng.standard_normal((n, 32))


@pytest.mark.parametrize("shape", ["clustered", "even"])
def test_recall(spark, monkeypatch, shape):
    monkeypatch.setattr(learned_codes, "QUERY_VALUES", 700)  # several blocks of queries
    rng = np.random.default_rng(1)
    vectors = clustered(rng, 4000) if shape == "clustered" else rng.standard_normal((4000, 64))
    rows = table(spark, vectors)
    got, want = found(nearest_rows(rows, rows.where("id % 100 = 0"), 10).collect()), brute_force(vectors, range(0, 4000, 100), 10)
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want]) >= 0.95


def test_few_equal_and_odd_rows(spark):
    vectors = np.repeat([[1.0, 0, 0], [0, 1, 0], [5, 5, 5]], [30, 2, 1], axis=0)
    rows = table(spark, vectors)
    odd = spark.createDataFrame([(90, None), (91, []), (92, [0.0, 0.0, 0.0]), (93, [1.0, None, 0.0]), (94, [float("nan"), 1.0, 0.0]),
                                 (95, [float("inf"), 1.0, 0.0]), (None, [1.0, 0.0, 0.0]), (96, [1.0, 2.0]), (3, [1.0, 0.0, 0.0])], VECTORS)
    both = rows.union(odd)
    got = found(nearest_rows(both, both, 10).collect())
    assert got == brute_force(vectors, range(33), 10)  # the vector of another length has no neighbours
    assert len(found(nearest_rows(rows, rows, 50).collect())[0]) == 32  # all others, where there are fewer
    assert nearest_rows(rows.limit(0), rows, 10).count() == nearest_rows(rows, rows.limit(0), 10).count() == 0


def test_learning_needs_no_spread():
    codes = LearnedCodes(np.ones((5, 3)), 10)
    assert codes.radius == 0 and len(np.unique(codes.encode(np.ones((5, 3))), axis=0)) == 1
