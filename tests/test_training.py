"""Fitted models on a planted corpus: exact optima, calibration, accuracy and saved-model reuse.

The corpus is made up for the test: 400 reviews, 200 per class. Each has 15
words from a shared pool of 100 and 5 from its class's own pool of 10.
Every word is letters only, ends in 'x' so no lemma rule touches it, and is
no stop word, so a good model must find the class words.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from textlens.plans import model_jobs
from textlens.sources.tables import table_path

LETTERS = "abcdefghijklmnopqr"


def _word(prefix: str, i: int) -> str:
    return f"{prefix}{LETTERS[i // 18]}{LETTERS[i % 18]}x"


@pytest.fixture(scope="module")
def planted(spark, odd, tmp_path_factory):
    rng = np.random.default_rng(42)
    shared = [_word("com", i) for i in range(100)]
    own = {0: [_word("neg", i) for i in range(10)], 1: [_word("pos", i) for i in range(10)]}
    rows = []
    for doc in range(400):
        label = doc % 2
        words = list(rng.choice(shared, 15)) + list(rng.choice(own[label], 5))
        rng.shuffle(words)
        rows.append((doc + 1, "train" if doc % 3 else "test", None, label, " ".join(words)))
    folder = str(tmp_path_factory.mktemp("planted"))
    spark.createDataFrame(rows, "doc_id long, split string, movie_id long, label int, text string") \
        .write.parquet(table_path(folder, "review_splits"))
    for name in ("stop_words", "lemma_lexicon", "lemma_exceptions"):
        spark.read.parquet(table_path(odd, name)).write.parquet(table_path(folder, name))
    return folder


def _train_matrix(spark, folder):
    run = model_jobs.TrainingData(spark, folder)
    v = run.vocab_size
    w = run.weights_of("train").select("doc_id", "term_id", "weight").collect()
    docs = run.rows("train").select("doc_id", "label").collect()
    index = {r["doc_id"]: i for i, r in enumerate(docs)}
    x = np.zeros((len(docs), v))
    for r in w:
        x[index[r["doc_id"]], r["term_id"]] = r["weight"]
    y = np.array([r["label"] for r in docs], dtype=float)
    return x, y, index


def _exact_logistic(x, y, c=1.0):
    s = 2 * y - 1
    z = np.zeros(x.shape[1] + 1)
    xa = np.hstack([x, np.ones((len(x), 1))])
    pen = np.ones(len(z))
    pen[-1] = 0.0
    for _ in range(100):
        m = xa @ z
        p = 1 / (1 + np.exp(s * m))
        g = pen * z - c * xa.T @ (s * p)
        h = np.diag(pen) + c * (xa.T * (p * (1 - p))) @ xa + 1e-12 * np.eye(len(z))
        step = np.linalg.solve(h, g)
        z -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return z[:-1], z[-1]


def _exact_squared_hinge(x, y, c=1.0):
    s = 2 * y - 1
    xa = np.hstack([x, np.ones((len(x), 1))])
    z = np.zeros(xa.shape[1])

    def f(z):
        r = np.maximum(0, 1 - s * (xa @ z))
        return 0.5 * z @ z + c * r @ r

    for _ in range(200):
        r = np.maximum(0, 1 - s * (xa @ z))
        active = r > 0
        g = z - 2 * c * xa.T @ (s * r)
        h = np.eye(len(z)) + 2 * c * xa[active].T @ xa[active]
        d = np.linalg.solve(h, g)
        t = 1.0
        while f(z - t * d) > f(z) - 1e-4 * t * (g @ d) and t > 1e-12:
            t /= 2
        z = z - t * d
        if np.max(np.abs(g)) < 1e-12:
            break
    return z[:-1], z[-1]


def _close(got, want):
    return np.all((np.abs(got - want) <= 1e-4) | (np.abs(got - want) <= 1e-3 * np.abs(want)))


def test_logistic_regression_reaches_the_optimum(spark, planted):
    x, y, _ = _train_matrix(spark, planted)
    coef_want, b_want = _exact_logistic(x, y)
    rows = model_jobs.logistic_regression_weights(spark, planted).orderBy("term_id").collect()
    assert _close(np.array([r["coef"] for r in rows]), coef_want)
    assert _close(np.array([rows[0]["intercept"]]), np.array([b_want]))


def test_squared_hinge_svm_reaches_the_optimum(spark, planted):
    x, y, _ = _train_matrix(spark, planted)
    coef_want, b_want = _exact_squared_hinge(x, y)
    rows = model_jobs.linear_svm_weights(spark, planted).orderBy("term_id").collect()
    assert _close(np.array([r["coef"] for r in rows]), coef_want)
    assert _close(np.array([rows[0]["intercept"]]), np.array([b_want]))


def _platt(f, t):
    a, b = 0.0, 0.0
    for _ in range(100):
        q = 1 / (1 + np.exp(a * f + b))
        g = np.array([np.sum((t - q) * f), np.sum(t - q)])
        w = q * (1 - q)
        h = np.array([[np.sum(w * f * f), np.sum(w * f)], [np.sum(w * f), np.sum(w)]]) + 1e-12 * np.eye(2)
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
        if np.max(np.abs(step)) < 1e-12:
            break
    return a, b


def test_random_forest_learns_the_classes(spark, planted):
    rows = model_jobs.random_forest_scores(spark, planted).collect()
    assert len(rows) == 80
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == int(r["probability"] > 0.5) for r in rows)
    assert np.mean([r["prediction"] == r["label"] for r in rows]) >= 0.9


def test_word_vectors_cover_frequent_words(spark, planted):
    run = model_jobs.TrainingData(spark, planted)
    counts = run.rows("train").select(F.explode("tokens").alias("w")).groupBy("w").count()
    want = {r["w"] for r in counts.where("count >= 3").collect()}
    got = model_jobs.train_word2vec(spark, planted).collect()
    assert {r["word"] for r in got} == want
    assert all(len(r["vector"]) == 200 and np.all(np.isfinite(r["vector"])) for r in got)


def test_saved_weights_score_identically(spark, planted):
    run = model_jobs.ModelRun(spark, planted)
    fitted = run.score_linear(run.logistic).select("doc_id", "margin").collect()
    path = model_jobs.model_io.save_weights(run.logistic, run.models_dir, "tfidf_logistic_regression")
    stored = model_jobs.model_io.validated_weights(spark.read.parquet(path))
    again = run.score_linear(stored).select("doc_id", "margin").collect()
    assert sorted(map(tuple, fitted)) == sorted(map(tuple, again))
