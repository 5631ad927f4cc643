"""Gradients against differences, and scores against plain sums, of shuffled text and of misplaced rare words."""

from collections import Counter

import numpy as np
import pytest

from textlens.llm import masked_lm as lm


def test_gradients():
    rng = np.random.default_rng(0)
    flat = lm.start(1).astype(np.float64)
    number, around = rng.integers(0, lm.WORDS, 50), rng.integers(0, lm.WORDS + 1, (50, 4))
    grad = np.zeros_like(flat)
    lm.forward(lm._split(flat), number, around, lm._split(grad))
    for i in [*rng.choice(len(flat), 30), *np.flatnonzero(grad)[::2500]]:
        a, b = flat.copy(), flat.copy()
        a[i] += 1e-5
        b[i] -= 1e-5
        slope = -(lm.forward(lm._split(a), number, around).mean() - lm.forward(lm._split(b), number, around).mean()) / 2e-5
        assert abs(slope - grad[i]) < 1e-6


def test_probabilities_add_up_to_one():
    number, around = np.arange(lm.WORDS), np.tile([3, 700, 5, lm.WORDS], (lm.WORDS, 1))
    assert abs(np.exp(lm.forward(lm._split(lm.start()), number, around)).sum() - 1) < 1e-3


def test_order_matters(spark):
    rng = np.random.default_rng(3)
    follow = rng.permutation(40)

    def text(n, shuffled=False):
        w = [int(rng.integers(0, 40))]
        while len(w) < n:
            w.append(int(follow[w[-1]]) if rng.random() < 0.9 else int(rng.integers(0, 40)))
        return " ".join(f"w{i}" for i in (rng.permutation(w) if shuffled else w))
    rows = [(i, text(120), 0) for i in range(1500)] + [(2000 + i, text(120, True), 0) for i in range(20)] + [(3000, None, 0), (3001, "", 0), (3002, "one", 0), (3003, "x " * 40_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    got = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    assert len(got) == len(rows)
    assert min(got[i].score for i in range(100)) > max(got[2000 + i].score for i in range(20))
    assert got[3000].score is None and got[3001].n_words == 0 and got[3002].score < 0
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_scores_equal_plain_sums(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.2, 60) % 5000) for _ in range(200)] + ["", None, "alone", "alone"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = lm.learn(docs)
    got = {r.doc_id: r for r in lm.score_documents(docs, model=model).collect()}
    words = [(i, w) for i, t in enumerate(texts) for w in (t or "").split()]
    frequent = {w for w, _ in Counter(w for _, w in words).most_common()[:lm.OWN]}
    grid = lm.Words(lm.Texts(lm.pa.array(texts)), lm.NON_SPACE)
    slot, number, around = lm._windows(grid, model.vocabulary)
    rare = number >= lm.OWN
    assert len({w for (_, w), r in zip(words, rare) if not r}) == lm.OWN == len(frequent)
    word, here, shared = (Counter(x[rare].tolist()) for x in (slot >> 8, slot, number))
    between = Counter(zip(number[rare].tolist(), (slot[rare] & 255).tolist()))
    distinct = Counter(n for _, n in {*zip((slot[rare] >> 8).tolist(), number[rare].tolist())})
    want = Counter()
    for (doc, _), s, n, log in zip(words, slot.tolist(), number.tolist(), lm.forward(lm._split(model.network), number, around)):
        want[doc] += log
        if n >= lm.OWN:
            usual = (word[s >> 8] - 1 + lm.UNSEEN) / (shared[n] - 1 + lm.UNSEEN * distinct[n])
            want[doc] += np.log((here[s] - 1 + lm.PRIOR * usual) / (between[n, s & 255] - 1 + lm.PRIOR))
    assert len(got) == len(texts)
    for i, r in got.items():
        assert r.log_likelihood == pytest.approx(want[i], abs=1e-3)


def test_rare_words_have_their_places(spark):
    """5,000 rare words, each between the two frequent words of its family; some stand once between those of another."""
    rows = [(4 * i + k, f"left{i % 50} rare{i} right{i % 50}") for i in range(5000) for k in range(3)]
    often = [(200_000 + i, " ".join(f"often{w}" for w in range(lm.OWN))) for i in range(10)]
    wrong = [(100_000 + i, f"left{(i + 7) % 50} rare{i} right{(i + 7) % 50}") for i in range(0, 5000, 25)]
    got = {r.doc_id: r.score for r in lm.score_documents(spark.createDataFrame(rows + often + wrong, "doc_id long, text string")).collect()}
    usual = [np.mean([got[4 * i + k] for i in range(family, 5000, 50) for k in range(3)]) for family in range(50)]
    assert np.mean([usual[(i - 100_000 + 7) % 50] > got[i] for i, _ in wrong]) > 0.95


def test_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a b"), ("k", "a b"), ("k", "a b c"), (None, None)], "name string, body string")
    assert sorted(r.n_words for r in lm.score_documents(docs, "name", "body").collect()) == [0, 2, 2, 3]
