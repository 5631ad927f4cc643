"""The FM-index and whole results against plain searches."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from textlens.llm import decontamination as d


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for size in (1, 5, 60, 400):
        symbols = rng.integers(0, 4, size)
        symbols[-1] = 0
        index = d.FMIndex(symbols)
        patterns = rng.integers(1, 5, (80, 4))
        lengths = rng.integers(1, 5, 80)
        low, high = index.search(np.where(np.arange(4) < lengths[:, None], patterns, 0), lengths)
        for p, n, a, b in zip(patterns, lengths, low, high):
            want = [i for i in range(size - n + 1) if (symbols[i:i + n] == p[:n]).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    w, hit, found = words(text), set(), set()
    for name, other in items:
        o = words(other)
        n = min(10, len(o))
        for k in range(len(o) - n + 1 if o else 0):
            for i in range(len(w) - n + 1):
                if w[i:i + n] == o[k:k + n]:
                    hit |= set(range(i, i + n))
                    found.add(str(name))
    return len(w), len(hit), sorted(found)


def test_equals_plain_search(spark):
    rng = np.random.default_rng(2)
    letters = [*"abcdef", "é", "ß9"]
    items = [(k, " ".join(rng.choice(letters, n))) for k, n in enumerate([12, 30, 10, 4, 2, 14])] + [(6, None), (7, "..."), (8, "")]
    texts = [None, "", "-- !", "A b", items[1][1].upper() + "; " + items[0][1] + "?"]
    for i in range(60):
        body = rng.choice(letters, 40).tolist()
        other = items[i % 6][1].split()
        cut = rng.integers(0, len(other))
        texts.append(", ".join(body[:i % 9] + other[cut:] + other[:cut] + body[9:]))
    texts.append("xyz " * 30_000 + items[0][1])
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts + texts[:1])], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i // 2, *expected(t, items)) for i, t in enumerate(texts + texts[:1]))
    for chars in (1 << 20, 40):  # one block, and several
        got = d.find_benchmark_text(docs, bench, block_chars=chars)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == want
    assert d.find_benchmark_text(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert d.find_benchmark_text(docs.limit(0), bench).count() == 0


def test_spans_cut_the_passage(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"é😀 start, {passage.title()}! end"), (2, passage), (3, "clean")], "doc_id long, text string")
    found = d.find_benchmark_text(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    out = docs.join(found, "doc_id").select("doc_id", d.cut_spans(F.col("text"), F.col("spans")).alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in out] == ["é😀 start, \n! end", "\n", "clean"]


def test_memory_of_a_shard_is_bounded():
    rng = np.random.default_rng(3)
    symbols = rng.integers(0, 5000, 300_000)
    symbols[-1] = 0
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 5000, 500)) for _ in range(1200)]
    shard = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["key", "_text"])
    tracemalloc.start()
    try:
        index = d.FMIndex(symbols)
        assert tracemalloc.get_traced_memory()[0] < 10 * index.size
        del index
        tracemalloc.reset_peak()
        found = d._located_words(shard)
        assert tracemalloc.get_traced_memory()[1] < 12 * shard.nbytes
    finally:
        tracemalloc.stop()
    assert found[3].tolist() == [500] * len(texts) and texts[7][found[1][3501]:found[2][3501]] == texts[7].split()[1]
