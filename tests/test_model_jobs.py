"""TF-IDF and naive Bayes jobs against their reference SQL, plus fixed cases."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from textlens.operators import features, naive_bayes, scoring
from textlens.plans import model_jobs as jobs
from textlens.plans import model_sql as sql

CHECKED = [
    ("ngram_counts", jobs.ngram_counts, sql.NGRAM_COUNTS_SQL),
    ("build_vocabulary", jobs.build_vocabulary, sql.BUILD_VOCABULARY_SQL),
    ("tfidf_vectors", jobs.tfidf_vectors, sql.TFIDF_VECTORS_SQL),
    ("naive_bayes_weights", jobs.naive_bayes_weights, sql.NAIVE_BAYES_WEIGHTS_SQL),
    ("naive_bayes_scores", jobs.naive_bayes_scores, sql.NAIVE_BAYES_SCORES_SQL),
    ("naive_bayes_holdout_evaluation", jobs.naive_bayes_holdout_evaluation, sql.NAIVE_BAYES_HOLDOUT_EVALUATION_SQL),
    ("naive_bayes_linear_weights", jobs.naive_bayes_linear_weights, sql.NAIVE_BAYES_LINEAR_WEIGHTS_SQL),
    ("explain_test_predictions", jobs.explain_test_predictions, sql.EXPLAIN_TEST_PREDICTIONS_SQL),
    ("document_vectors", jobs.document_vectors, sql.DOCUMENT_VECTORS_SQL),
]


@pytest.mark.parametrize("name,job,q", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, odd, duck_odd, name, job, q):
    assert_same_rows(job(spark, odd), duck_odd.execute(q).fetchall())


def test_four_document_tfidf_and_naive_bayes(spark):
    docs = spark.createDataFrame(
        [(1, 1, "good film good plot"), (2, 1, "good film"), (3, 0, "bad film"), (4, 0, "bad plot bad film")],
        "doc_id long, label int, text string").withColumn("tokens", F.split("text", " "))
    counts = features.ngram_counts(docs, keep=("label",))
    vocab = features.build_vocabulary(counts, 4, min_df=2, max_df=0.95)
    assert [r["term"] for r in vocab.orderBy("term_id").collect()] == ["bad", "bad film", "good", "good film", "plot"]
    assert all(abs(r["idf"] - 1.510826) < 1e-6 for r in vocab.collect())
    w = features.tfidf(counts, vocab, keep=("label",))
    got = {(r["doc_id"], r["term_id"]): r["weight"] for r in w.collect()}
    assert abs(got[(1, 2)] - 0.767495) < 1e-6 and abs(got[(1, 3)] - 0.453295) < 1e-6
    assert abs(got[(2, 2)] - 0.707107) < 1e-6
    classes = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    model = naive_bayes.fit(w, vocab, classes)
    theta1 = [r["theta"] for r in model.where("label = 1").orderBy("term_id").collect()]
    for got_t, want in zip(theta1, [-3.580263, -3.580263, -0.823676, -1.046248, -1.869542]):
        assert abs(got_t - want) < 1e-6
    linear = naive_bayes.linear_weights(model, vocab)
    probs = {r["doc_id"]: r["probability"] for r in
             scoring.with_probability(scoring.margins(w, linear, docs.select("doc_id"))).collect()}
    for doc, want in {1: 0.963184, 2: 0.976820, 3: 0.023180, 4: 0.036816}.items():
        assert abs(probs[doc] - want) < 1e-6


def test_terms_are_counted_and_weighted_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, "good film good film"), (2, "bad film"), (3, "a"), (4, None)], "doc_id long, text string").withColumn("tokens", F.split("text", " "))
    counts = features.ngram_counts(docs)
    assert sorted(tuple(r) for r in counts.collect()) == [(1, "film", 2), (1, "film good", 1), (1, "good", 2), (1, "good film", 2),
                                                          (2, "bad", 1), (2, "bad film", 1), (2, "film", 1)]
    vocab = features.build_vocabulary(counts, 4, min_df=1, max_df=1.0)
    lists = features.weight_lists(docs, vocab)
    got = {(r.doc_id, r.term_id): r.weight for r in features.weight_rows(lists, "doc_id").collect()}
    want = {(r.doc_id, r.term_id): r.weight for r in features.tfidf(counts, vocab).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)
    assert {r.doc_id: r.features.numNonzeros() for r in features.list_vectors(lists, 6, "doc_id").collect()} == {1: 4, 2: 3, 3: 0, 4: 0}
    for table in (counts, lists):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()


def test_tfidf_rows_have_unit_norm(spark, odd):
    w = jobs.tfidf_vectors(spark, odd)
    norms = w.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert norms and all(math.isclose(r["n"], 1.0, rel_tol=1e-9) for r in norms)


def test_mean_pooling(spark):
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "word string, vec array<float>")
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "a", "b"]), (3, ["a", "zz"]), (4, ["zz"]), (5, [])],
                                 "doc_id long, tokens array<string>")
    got = {r["doc_id"]: r["features"] for r in features.document_vectors(docs, vecs, 2).collect()}
    want = {1: [0.5, 1.0], 2: [2 / 3, 2 / 3], 3: [1.0, 0.0], 4: [0.0, 0.0], 5: [0.0, 0.0]}
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_naive_bayes_theta_matches_spark_ml(spark, odd):
    from pyspark.ml.classification import NaiveBayes
    data = jobs.TrainingData(spark, odd)
    ours = {(r["label"], r["term_id"]): r["theta"] for r in data.naive_bayes.collect()}
    train = data.vectors("train").select(F.col("label").cast("double").alias("label"), "features")
    model = NaiveBayes(smoothing=0.1, modelType="multinomial").fit(train)
    theta = model.theta.toArray()
    for c in (0, 1):
        for t in range(data.vocab_size):
            assert abs(theta[c, t] - ours[(c, t)]) < 1e-9


def test_weighted_scores_match_spark_evaluator(spark, odd):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from textlens.operators import evaluation
    preds = spark.read.parquet(f"{odd}/model_predictions.parquet").where("run_id = 201 AND model = 'TF-IDF + SVM'")
    ours = evaluation.scores(evaluation.confusion_counts(preds, by=()), by=(), digits=None).collect()[0]
    df = preds.select(F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"))
    for metric, col in [("accuracy", "accuracy"), ("weightedPrecision", "precision"),
                        ("weightedRecall", "recall"), ("f1", "f1_score")]:
        assert abs(MulticlassClassificationEvaluator(metricName=metric).evaluate(df) - ours[col]) < 1e-12


@pytest.mark.parametrize("broadcast_bytes", [16, 1 << 20])
def test_pooling_is_the_same_with_vectors_dealt_out_by_word(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(features, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    docs = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "a", "b"]), (3, ["c", "zz", "a"]), (4, ["zz"]), (5, [])], "doc_id long, tokens array<string>")
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0]), ("c", [3.0, 3.0]), ("unused", [9.0, 9.0])], "word string, vec array<double>")
    got = {r.doc_id: r.features for r in features.document_vectors(docs, vecs, 2).collect()}
    want = {1: [0.5, 1.0], 2: [2 / 3, 2 / 3], 3: [2.0, 1.5], 4: [0.0, 0.0], 5: [0.0, 0.0]}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_vectors_are_pooled_without_a_shuffle(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "zz"]), (2, None)], "doc_id long, tokens array<string>")
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 2.0])], "word string, vec array<float>")
    pooled = features.document_vectors(docs, vecs, 2)
    assert {r.doc_id: r.features for r in pooled.collect()} == {1: [0.5, 1.0], 2: [0.0, 0.0]}
    assert "Exchange" not in pooled._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_and_margins_come_from_token_lists(spark):
    docs = spark.createDataFrame([(1, "good film good film"), (2, "bad film"), (3, "a"), (4, None)], "doc_id long, text string").withColumn("tokens", F.split("text", " "))
    docs = docs.union(docs.select(F.col("doc_id") + 10, "text", "tokens")).union(docs.select(F.col("doc_id") + 20, "text", "tokens")).cache()
    vocab = features.fit_vocabulary(docs.union(docs), 24)
    want = features.build_vocabulary(features.ngram_counts(docs.union(docs)), 24)
    assert sorted(vocab.collect()) == sorted(want.collect()) and vocab.count() == 6
    model = vocab.withColumns({"coef": F.col("term_id") - 2.5, "intercept": F.lit(0.25)})
    lists = features.weight_lists(docs, vocab)
    found = scoring.list_margins(lists, model, "doc_id")
    slow = scoring.margins(features.weight_rows(lists, "doc_id"), model, docs)
    assert {r.doc_id: r.margin for r in found.collect()} == {r.doc_id: pytest.approx(r.margin) for r in slow.collect()}
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_terms_are_found_as_numbers():
    tokens = pa.array([["x"], ["aa", "bb", "b", "aa"], None, ["zz", "cc", "aa", "bb"]]).slice(1)
    words = ["aa bb", "aa", "bb aa", "never seen", "cc"]
    for pairs, want in ((True, [(0, "aa"), (0, "aa"), (0, "aa bb"), (0, "bb aa"), (2, "aa"), (2, "aa bb"), (2, "cc")]),
                        (False, [(0, "aa"), (0, "aa"), (2, "aa"), (2, "cc")])):
        row, place = features._Terms(words, pairs).find(tokens)
        assert sorted((int(r), words[p]) for r, p in zip(row, place)) == want
    assert [len(x) for x in features._Terms([], True).find(tokens)] == [0, 0]
