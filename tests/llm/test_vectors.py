import numpy as np

from quotelake.llm import vantage

SCHEMA = "vec_id bigint, embedding array<float>, score double"


def by_hand(ids, vectors, query, k):
    cosines = vantage.cosines_of(vectors, np.broadcast_to(vectors[query], vectors.shape))
    cosines[ids == ids[query]] = -np.inf
    return ids[np.lexsort((ids, -cosines))[:k]].tolist()


def test_tree_is_exact_and_relaxing_keeps_recall(monkeypatch):
    monkeypatch.setattr(vantage, "LEAF_ROWS", 16)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 12)) + 3 * random.normal(size=(20, 12))[random.integers(0, 20, 1500)]
    ids, asked = random.permutation(1500), np.arange(0, 1500, 11)
    want = [by_hand(ids, vectors, q, 5) for q in asked]
    for relax, least in ((1.0, 1.0), (1.5, 0.9)):
        rows, _ = vantage.VantageTree(ids, vectors).search(ids[asked], vectors[asked], 5, relax)
        assert np.mean([len(set(ids[r]) & set(w)) / 5 for r, w in zip(rows, want)]) >= least


def test_neighbours_of_odd_vectors(spark):
    one, inf = [1.0, 0.0, 0.0], float("inf")
    rows = [(i, one, 0.0) for i in range(1, 30)] + [
        (30, [2.0, 0.1, 0.0], 0.0), (31, None, 0.0), (32, [0.0] * 3, 0.0), (33, [1.0, None, 0.0], 0.0), (34, [inf, 0.0, 0.0], 0.0),
        (35, [1.0, float("nan"), 0.0], 0.0), (36, [1.0, 0.0], 0.0), (None, one, 0.0), (30, [2.0, 0.1, 0.0], 0.0), (37, [], 0.0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = vantage.nearest_neighbours(vectors, vectors.filter("vec_id in (3, 30, 31, 32, 36)"), k=5).collect()
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {3: [1, 2, 4, 5, 6], 30: [1, 2, 3, 4, 5]}
    assert {r.score for r in found if r.query_id == 3} == {1.0}
    assert vantage.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_nearly_equal_cosines_keep_their_order(spark, monkeypatch):
    """Vectors at tiny angles from the query, the nearest with the largest id; also over many shards and blocks."""
    rows = [(0, [1.0, 0.0])] + [(i, [1.0, (6 - i) * 1e-7]) for i in range(1, 6)] + [(i, [0.0, 1.0 + i]) for i in range(6, 60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for size in (1 << 14, 8):
        monkeypatch.setattr(vantage, "SHARD_ROWS", size)
        found = vantage.nearest_neighbours(vectors, vectors.filter("vec_id = 0"), k=5).orderBy("rank").collect()
        assert [r.vec_id for r in found] == [5, 4, 3, 2, 1]
