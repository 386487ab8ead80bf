import tracemalloc

import numpy as np

from revlake.llm import nearest as module
from revlake.llm.nearest import nearest


def brute_force(rows, k, every):
    good = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and len(v) == 16 and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in good:
        if q % every == 0:
            scores = sorted((-float(good[q] @ x), i) for i, x in good.items() if i != q)
            out[q] = [i for _, i in scores[:k]]
    return out


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert len(out[r.query_id]) == r["rank"]
    return out


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=16) * rng.uniform(0.5, 2)).tolist()) for i in range(6000)]
    got = answers(nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0"))
    exact = brute_force(rows, 20, 50)
    assert got.keys() == exact.keys()
    assert np.mean([len(set(got[q]) & set(exact[q])) / 20 for q in exact]) >= 0.9


def test_small_and_odd_tables_are_searched_exactly(spark):
    unit = lambda i: [float(i == j) for j in range(16)]
    rows = [(i, unit(0)) for i in range(60)] + [(100 + i, unit(i)) for i in range(16)]
    rows += [(200, None), (210, [0.0] * 16), (220, [None] + [1.0] * 15), (230, [float("nan")] * 16), (240, [1.0]), (250, [float("inf")] * 16), (None, unit(1))]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id int, embedding array<float>, score string")
    assert answers(nearest(vectors, "vec_id % 10 = 0", 5)) == brute_force(rows, 5, 10)
    assert nearest(vectors.limit(0), "true").count() == 0
    assert nearest(vectors.where("vec_id = 3"), "true").count() == 0


def test_equal_queries_and_parts_of_leaves(spark, monkeypatch):
    monkeypatch.setattr(module, "LEAF_ROWS", 50)
    monkeypatch.setattr(module, "LEAF_QUERIES", 20)
    rng = np.random.default_rng(5)
    common = rng.normal(size=16).tolist()
    rows = [(i, common if i % 3 == 0 else rng.normal(size=16).tolist()) for i in range(900)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 2 = 0", 5, leaves=10_000)
    assert answers(got) == brute_force(rows, 5, 2)


def test_many_queries_of_a_leaf_take_bounded_memory():
    rng = np.random.default_rng(6)
    queries, points = rng.normal(size=(10_000, 4)), rng.normal(size=(4_000, 4))
    tracemalloc.start()
    query, point = module.best_matches(queries, points, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000 * 4_000 * 8 / 2
    assert set(point[query == 9_999]) == set(np.argsort(points @ queries[9_999])[-3:])


def test_ties_among_long_vectors_survive_rounding():
    rng = np.random.default_rng(5)
    values = rng.normal(size=16) * 1e12
    points = np.array([rng.permutation(values) for _ in range(50)])  # equal sums, added in different orders
    query, point = module.best_matches(np.full((2, 16), 1e3), points, 5)
    assert query.tolist() == [0] * 50 + [1] * 50 and point.tolist() == [*range(50)] * 2
