"""Tuning, label audits and comparisons of models, against plain Python or a corpus with planted faults."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_training import planted
from textlens.plans import evaluation_jobs, inbox_jobs, monitor_jobs
from textlens.sources.tables import table_path

__all__ = ["planted"]  # a fixture

WRONG = 12


@pytest.fixture(scope="module")
def faulty(spark, planted, odd, tmp_path_factory):
    """The planted corpus with movies, a few labels turned round, and labelled inbox texts."""
    folder = str(tmp_path_factory.mktemp("faulty"))
    rows = spark.read.parquet(table_path(planted, "review_splits"))
    turned = F.when(F.col("doc_id") <= WRONG, 1 - F.col("label")).otherwise(F.col("label"))
    rows.withColumn("label", turned).withColumn("movie_id", F.when(F.col("doc_id") % 50 > 0, F.col("doc_id") % 23)).write.parquet(table_path(folder, "review_splits"))
    some = rows.where("doc_id % 4 = 0").withColumn("request_id", F.col("doc_id"))  # ids that reviews have too
    some.select("request_id", "text").union(some.select("request_id", "text")).write.parquet(table_path(folder, "review_inbox"))
    some.select("request_id", F.when(F.col("doc_id") % 8 > 0, F.col("label")).alias("label")).write.parquet(table_path(folder, "inbox_labels"))
    for name in ("stop_words", "lemma_lexicon", "lemma_exceptions"):
        spark.read.parquet(table_path(odd, name)).write.parquet(table_path(folder, name))
    return folder


def test_pairs_of_models(spark, odd):
    right = defaultdict(dict)
    for r in spark.read.parquet(table_path(odd, "model_predictions")).collect():
        right[r.run_id, r.model][r.doc_id] = r.prediction == r.label
    want = {}
    for (run, a), x in right.items():
        for (other, b), y in right.items():
            if run == other and a < b and (both := x.keys() & y.keys()):
                n, m = sum(x[d] > y[d] for d in both), sum(x[d] < y[d] for d in both)
                p = min(1, 2 * sum(math.comb(n + m, i) for i in range(min(n, m) + 1)) / 2 ** (n + m)) if n + m else 1
                want[run, a, b] = (len(both), n, m, pytest.approx(p, rel=1e-9, abs=1e-12))
    got = {tuple(r[:3]): tuple(r[3:]) for r in evaluation_jobs.compare_model_pairs(spark, odd).collect()}
    assert got == want and want


def test_least_sure_texts_come_first(spark, odd):
    scored = inbox_jobs.score_inbox_batch(spark, odd).collect()
    told = {r.request_id for r in inbox_jobs.explain_inbox_predictions(spark, odd).select("request_id").distinct().collect()}
    read = {r.request_id for r in spark.read.parquet(table_path(odd, "inbox_labels")).collect()}
    texts = defaultdict(list)
    for r in scored:
        if r.request_id in told:
            texts[r.clean_text].append((r.request_id, r.margin))
    left = [(*min(t), len(t)) for t in texts.values() if not read & {k for k, _ in t}]
    want = sorted(left, key=lambda t: (round(abs(t[1]), 9), t[0]))[:500]
    got = monitor_jobs.next_texts_to_label(spark, odd).orderBy("rank").collect()
    assert [(r.rank, r.request_id, r.requests) for r in got] == [(i + 1, k, n) for i, (k, _, n) in enumerate(want)] and want
