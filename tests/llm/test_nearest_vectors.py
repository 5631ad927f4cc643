"""Nearest vectors against all inner products."""

import numpy as np
from pyspark.sql import functions as F

from textlens.llm.nearest_vectors import hadamard, nearest_vectors


def test_hadamard_keeps_inner_products():
    x = np.random.default_rng(0).normal(size=(5, 16))
    assert np.allclose(hadamard(x) @ hadamard(x).T, x @ x.T)


def test_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1200, 12)).astype(np.float32)
    x[::3] = x[0]  # a third of the rows are equal
    x[700:800] = x[700] + rng.normal(size=(100, 12)) * 0.01
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [(2000, None, 1), (2020, [0.0] * 12, 1), (2040, [float("nan")] + [1.0] * 11, 1), (2060, [None] + [1.0] * 11, 1), (2080, [1.0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1200, 20))
    hits = 0
    for q, found in got.items():
        scores = x.astype(float) @ x[q].astype(float)
        order = [i for i in np.lexsort((np.arange(1200), -np.round(scores, 9))) if i != q][:20]
        found.sort()
        assert [f[0] for f in found] == list(range(1, 21))
        assert all(abs(s - scores[i]) < 1e-9 for _, i, s in found)
        hits += len({i for _, i, _ in found} & set(order))
        if q % 3 == 0:  # equal vectors: the smallest ids win the ties
            assert [f[1] for f in found][:1] and q not in [f[1] for f in found]
    assert hits >= 0.95 * 20 * len(got)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5]), (20, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).collect())
    assert [(q, r, v) for q, r, v, _ in got] == [(0, 1, 20), (0, 2, 1), (20, 1, 0), (20, 2, 1)]
    assert nearest_vectors(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_one_long_vector_and_small_tables(spark):
    x = np.random.default_rng(6).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[7] *= 10
    # with a single table and probe, few queries meet enough candidates
    for n, least, few in ((3000, 0.9, {}), (3000, 0.5, {"tables": 1, "probes": 1}), (40, 1, {}), (12, 1, {})):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:n])], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_vectors(df, F.col("vec_id") % 20 == 0, **few).collect():
            got.setdefault(r.query_id, set()).add(r.vec_id)
        k = min(20, n - 1)
        assert set(got) == set(range(0, n, 20)) and {len(v) for v in got.values()} == {k}
        true = {q: {i for i in np.argsort(-x[:n] @ x[q])[:k + 1] if i != q} for q in got}
        assert sum(len(true[q] & got[q]) for q in got) >= least * k * len(got)


def test_equal_scores_go_to_the_smallest_keys(spark):
    rows = [(i, [float(i == j) for j in range(100)]) for i in range(100)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(docs, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got] == [*range(1, 21), *range(20)]
