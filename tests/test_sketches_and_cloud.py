"""Word-cloud terms against a brute-force version, and sketches against exact counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textlens.operators import sketches
from textlens.plans import model_jobs


def _cloud_brute_force(token_lists, stop, k=200, threshold=30.0):
    words, pairs = Counter(), Counter()
    for toks in token_lists:
        for t in toks:
            if t not in stop:
                words[t] += 1
        for a, b in zip(toks, toks[1:]):
            if a not in stop and b not in stop:
                pairs[f"{a} {b}"] += 1
    n = sum(words.values())

    def fold(counts):
        std = {w: (w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in counts else w) for w in counts}
        merged = Counter()
        for w, c in counts.items():
            merged[std[w]] += c
        return merged, std

    wc, wstd = fold(words)
    pc, _ = fold(pairs)
    orig = dict(wc)

    def ll(k_, n_, x):
        return k_ * math.log(max(x, 1e-10)) + (n_ - k_) * math.log(max(1 - x, 1e-10))

    def score(c12, c1, c2):
        if n <= c1 or n <= c2:
            return 0.0
        p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
        return -2 * (ll(c12, c1, p) + ll(c2 - c12, n - c1, p) - ll(c12, c1, p1) - ll(c2 - c12, n - c1, p2))

    terms = Counter(wc)
    for pair, c in pc.items():
        a, b = pair.split(" ")
        w1, w2 = wstd[a], wstd[b]
        if score(c, orig[w1], orig[w2]) > threshold:
            terms[w1] -= c
            terms[w2] -= c
            terms[pair] = c
    kept = sorted(((t, c) for t, c in terms.items() if c > 0), key=lambda x: (-x[1], x[0]))[:k]
    top = kept[0][1] if kept else 1
    return [(i + 1, t, c, c / top) for i, (t, c) in enumerate(kept)]


def test_approx_document_frequency_within_bounds(spark, odd):
    data = model_jobs.TrainingData(spark, odd)
    pairs = data.counts.where(F.col("subset") == "train").select("term").collect()
    true = Counter(r["term"] for r in pairs)
    n = data.n_train
    got = model_jobs.approx_document_frequency(spark, odd).collect()
    d = sorted(true.values(), reverse=True)[999]
    assert len(got) <= 1000
    for r in got:
        assert abs(r["est_df"] - true[r["term"]]) <= 0.001 * n
        assert true[r["term"]] >= d - 0.002 * n
    returned = {r["term"] for r in got}
    assert all(t in returned for t, c in true.items() if c > d + 0.002 * n)


def test_document_frequency_of_long_documents_keeps_its_bound(spark):
    # 1,000 terms a document, of which 100 are shared and the rest overflow a single sketch
    pairs = spark.range(300).selectExpr("id as doc", "explode(sequence(1, 1000)) as n").selectExpr(
        "if(n <= 100, concat('common', n), concat('rare', doc, '-', n)) as term")
    got = sketches.approx_document_frequency(pairs, 300, k=100, error=0.02).collect()
    assert [r["rank"] for r in got] == list(range(1, 101))
    assert all(r["term"].startswith("common") and abs(r["est_df"] - 300) <= 6 for r in got)


def test_distinct_tokens_of_classes_without_tokens(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"])], "label int, tokens array<string>")
    assert {r["label"]: r["distinct_tokens"] for r in sketches.approx_distinct_tokens(docs).collect()} == {0: 0, 1: 2, None: 2}
    assert {r["label"]: r["distinct_tokens"] for r in sketches.approx_distinct_tokens(docs.limit(0)).collect()} == {0: 0, 1: 0, None: 0}
