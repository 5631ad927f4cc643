"""Runs and collapsed texts against a search of every place and period."""

import hashlib

import numpy as np

from textlens.llm import periodic_runs as p


def runs_of(words):
    """Every (start, length, period), by comparing all words with all others."""
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def expected(key, text):
    words = (text or "").encode().split()
    runs = runs_of(words)
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    left = b" ".join(w for i, w in enumerate(words) if i not in gone)
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
    return (key, len(runs), *best, best[1] * 1000 // best[2] if runs else None,
            hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(), hashlib.sha256(left).hexdigest())


def test_grammar_agrees_with_plain_comparison():
    rng = np.random.default_rng(3)
    for letters, size in ((1, 40), (2, 300), (3, 90), (50, 200), (2, 2)):
        s = rng.integers(0, letters, size).astype(np.uint64) + np.uint64(9)
        s[0], s[-1] = 1, 2  # the ends differ from everything
        g = p.Grammar(s)
        a = rng.integers(1, size, 500)
        b = rng.integers(1, size, 500)
        a, b = a[a != b], b[a != b]
        on, back = g.agree_onwards(a, b), g.agree_before(a, b)
        for i, j, x, y in zip(a, b, on, back):
            assert (s[i:i + x] == s[j:j + x]).all() and s[i + x] != s[j + x]
            assert (s[i - y:i] == s[j - y:j]).all() and s[i - y - 1] != s[j - y - 1]


def texts():
    rng = np.random.default_rng(4)
    out = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "a\x0b" * 25 + "A", "é😀  " * 30, "x " * 3_000, "a b " * 400 + "b a " * 400]
    for i in range(300):
        unit = rng.choice([*"ab", "ü"], rng.integers(1, 40)).tolist()
        body = (unit * 8)[:rng.integers(3, 9) * len(unit) + rng.integers(-2, 3)]
        for _ in range(i % 3):
            body[rng.integers(0, len(body))] = "c"
        out.append(" ".join(rng.choice([*"abc"], i % 7).tolist() + body * (1 + i % 2) + rng.choice([*"abc"], i % 5).tolist()))
    out += [" ".join(rng.choice([*"ab"], n)) for n in range(0, 400, 7)]
    return out


def test_equals_plain_search(spark):
    rows = [(i // 2, t, "x", 1) for i, t in enumerate(texts())] + [(None, "b " * 30, "x", 1)]  # repeated and missing keys
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    got = p.describe_repeats(docs).collect()
    order = (lambda r: (r[0] is None, r[0] or 0, r[6], r[7]))
    assert sorted(map(tuple, got), key=order) == sorted((expected(r[0], r[1]) for r in rows), key=order)
    assert p.describe_repeats(docs.limit(0)).count() == 0


def test_small_steps_give_the_same_runs(monkeypatch):
    words = np.array([hash(w) for w in ("k l m " * 60 + "x y " * 50 + "z " * 90).split()], np.int64).view(np.uint64)
    first = np.array([0, 0, len(words)])
    whole = p.find_runs(first, words)
    monkeypatch.setattr(p, "POINTS", 7)
    assert all((a == b).all() for a, b in zip(whole, p.find_runs(first, words)))
    assert list(zip(*(v.tolist() for v in whole))) == [(0, 180, 3), (180, 280, 2), (280, 370, 1)]


def test_collapsed_text_keeps_one_period(spark):
    docs = spark.createDataFrame([(1, "Hello  " + "do not repeat this " * 9 + "end")], "doc_id long, text string")
    row = p.collapse_repeats(docs).first()
    assert row.collapsed == "Hello do not repeat this end"
    assert [tuple(r) for r in row.runs] == [(1, 36, 4)]
