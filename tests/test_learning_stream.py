"""The streamed naive Bayes model equals one fitted on all examples at once, however they arrive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from textlens.operators import features, naive_bayes, text_prep
from textlens.sources.tables import Dictionaries
from textlens.streaming import learning

VOCABULARY = [(0, "bad", 1.5), (1, "film", 1.0), (2, "good", 2.0)]
TRAINED = [(1, 1, "good film"), (2, 0, "bad film"), (3, 0, "nothing known")]
TEXTS = [(1, "good good film"), (2, "bad"), (3, " "), (4, None), (5, "unlabelled good"), (6, "unclear good"), (7, "unknown words"), (8, "bad")]
LABELS = [(1, 1), (2, 0), (3, 1), (4, 0), (6, None), (7, 1), (8, 0), (9, 1)]
COUNTED = [(1, 1, "good good film"), (2, 0, "bad"), (7, 1, "unknown words"), (8, 0, "bad")]


@pytest.fixture(scope="module")
def dicts(spark, odd):
    return Dictionaries.load(spark, odd)


def examples(spark, rows, vocab, dicts):
    docs = text_prep.preprocess(spark.createDataFrame(rows, "doc_id long, label int, text string"), dicts, keep=("label",))
    return (features.tfidf(features.ngram_counts(docs, keep=("label",)), vocab, keep=("label",)),
            docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")))


def test_any_order_gives_the_model_of_all_examples(spark, dicts, tmp_path):
    vocab = spark.createDataFrame(VOCABULARY, "term_id int, term string, idf double")
    root, texts, labels = (str(tmp_path / name) for name in ("root", "texts", "labels"))
    weights, class_rows = examples(spark, TRAINED, vocab, dicts)
    learning.save_start(spark, root, weights, vocab, class_rows)

    def arrive(folder, rows, schema, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")

    # The first texts come before their labels, the others after; copies come again later.
    arrive(texts, TEXTS[:4], "request_id long, text string", "a")
    arrive(labels, LABELS[4:], "request_id long, label int", "a")
    first = learning.learn(spark, root, f"{texts}/*", f"{labels}/*", dicts, max_files=1)
    trained = naive_bayes.fit(weights, vocab, class_rows)
    assert_same_rows(first.drop("examples"), [tuple(r) for r in trained.collect()], 12)
    arrive(texts, TEXTS[2:] + TEXTS[:1], "request_id long, text string", "b")
    arrive(labels, LABELS[:4] + LABELS[6:], "request_id long, label int", "b")
    weights, class_rows = examples(spark, TRAINED + [(k + 10, y, t) for k, y, t in COUNTED], vocab, dicts)
    want = naive_bayes.fit(weights, vocab, class_rows).join(class_rows.withColumnRenamed("n", "examples"), "label")
    for _ in range(2):  # the second time nothing new has arrived
        got = learning.learn(spark, root, f"{texts}/*", f"{labels}/*", dicts, max_files=1)
        assert_same_rows(got, [tuple(r) for r in want.collect()], 12)
    assert {r.examples for r in got.collect()} == {3, 4}
