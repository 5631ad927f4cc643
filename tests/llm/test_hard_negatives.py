"""Mined negatives against every score."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from textlens.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score int"


def expected(rows, every=5):
    good = {k: ([math.floor(256 * x) for x in v], c) for k, v, c, *_ in rows
            if c is not None and v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (v, c) in good.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), k) for k, (w, _) in good.items() if k != a)
        for p, k in [s for s in scores if good[s[1]][1] == c][:5]:
            fit = [(n, m) for n, m in scores if good[m][1] != c and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(a, k, i + 1, m, -p, -n) for i, (n, m) in enumerate(fit)]
    return sorted(out)


def vectors(seed=1, n=400):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 8))
    rows = []
    for k in range(n):
        c = int(rng.integers(0, 4))
        x = (centres[c] * rng.choice([0.2, 1, 5]) + rng.normal(size=8) * 0.5).round(1)  # many equal scores
        rows.append((k, x.tolist(), int((c + (k % 9 == 0)) % 4), "x", 1))
    rows += [(n + i, v, 1, "x", 1) for i, v in enumerate([None, [], [0.0] * 8, [1.0] * 7, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [0.0] * 8, [1e5] * 8, [-1e6] * 8])]
    return rows + [(n + 20, [1.0] * 8, None, "x", 1), (n + 25, rows[0][1], 77, "x", 1)]


@pytest.mark.parametrize("block,tile,held", [(1 << 19, 256, 1 << 18), (100, 16, 50)])
def test_equals_all_scores(spark, monkeypatch, block, tile, held):
    for name, value in (("BLOCK_VALUES", block), ("TILE", tile), ("HELD", held)):
        monkeypatch.setattr(h, name, value)
    rows = vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = 5 if block > 100 else 40
    got = h.mine_hard_negatives(df, F.col("vec_id") % every == 0).collect()
    assert sorted(map(tuple, got)) == expected(rows, every) and got


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame(vectors(2, 60), SCHEMA)
    assert h.mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert h.mine_hard_negatives(df, F.lit(False)).count() == 0
    once = sorted(map(tuple, h.mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()))
    assert sorted(map(tuple, h.mine_hard_negatives(df.union(df), F.col("vec_id") % 5 == 0).collect())) == once == expected(vectors(2, 60))


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(5)
    a = np.concatenate([rng.normal(size=(50, 6)) * 100, np.zeros((1, 6))]).round()
    tile = (rng.normal(size=6) * 300 + rng.normal(size=(20, 6)) * 20).round()
    directions = np.stack([tile.mean(0), rng.normal(size=6)])
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def described(x):
        n = np.linalg.norm(x, axis=1)
        return n, np.arccos(np.clip(x @ directions.T / np.maximum(n, 1e-300)[:, None], -1, 1))
    low, high = h.score_bounds(*described(a), *described(tile))
    scores = a @ tile.T
    assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
    assert (high - low < 2 * np.linalg.norm(a, axis=1) * np.linalg.norm(tile, axis=1).max())[:-1].all()
