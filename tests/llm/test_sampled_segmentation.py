"""Exact round trips, repeatable distinct samples, and frequencies against enumerated probabilities."""

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from textlens.llm import sampled_segmentation as ss

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_and_repeatable(spark):
    texts = [None, "", " ", "a", "Hello  world,\n it's ▁ é😀", "x" * 3000, "the cat sat " * 3000, "  two  ", "the cat"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, sample int")
    out = ss.encode_samples(docs, PATH, k=3).withColumn("back", ss.decode(F.col("ids"), PATH)).collect()
    per = Counter(r.doc_id for r in out)
    assert per[0] == per[1] == 1 and per[4] == per[6] == 3
    assert all(r.back == (texts[r.doc_id] or "") for r in out)
    assert len({(r.doc_id, tuple(r["ids"])) for r in out}) == len(out)
    assert all(0 <= r.inclusion <= 1 and r.log_prob <= 0 for r in out)
    again = ss.encode_samples(docs.repartition(4).where("doc_id > 3"), PATH, k=3).collect()
    assert {(r.doc_id, r.sample, tuple(r["ids"])) for r in again} == {(r.doc_id, r.sample, tuple(r["ids"])) for r in out if r.doc_id > 3}
    assert ss.encode_samples(docs.limit(0), PATH).count() == 0


def test_frequencies(spark):
    rows = ss.encode_samples(spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text")), PATH, k=2).collect()
    first = Counter(tuple(r["ids"]) for r in rows if r.sample == 1)
    second = Counter(tuple(r["ids"]) for r in rows if r.sample == 2)
    p = {tuple(r["ids"]): np.exp(r.log_prob) for r in rows}
    assert abs(sum(p.values()) - 1) < 0.02
    for path, chance in p.items():
        assert abs(first[path] / 6000 - chance) < 0.03
        later = sum(q * chance / (1 - q) for other, q in p.items() if other != path)
        assert abs(second[path] / 6000 - later) < 0.03
