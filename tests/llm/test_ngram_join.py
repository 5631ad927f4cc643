"""Similarity groups against all pairs of sets."""

import re

import numpy as np
import pyarrow as pa

from textlens.llm import ngram_join as nj
from textlens.llm.components import components


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = {k: shingles(t) for k, t in rows}
    root = {k: k for k in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((k, len(s), find(k)) for k, s in sets.items())


def corpus():
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choice(vocabulary, 40).tolist()
    texts = [None, "", " \n", "One", "one", "One two", "a b c d e", "A b c  d e", "é😀 b", "x " * 30_000]
    for size in list(range(5, 16)) * 3 + [60, 150, 300]:
        base = rng.choice(vocabulary, size).tolist()
        for copies in range(8):
            new = list(base)
            for _ in range(copies // 2 if size > 30 else copies % 3):
                new[rng.integers(0, size) if size > 30 else rng.choice([0, -1])] = "z" + str(rng.integers(0, 50))
            texts.append(" ".join(new if copies % 4 else new[1:]))
    texts += [" ".join(passage + rng.choice(vocabulary, 30).tolist()) for _ in range(40)]
    base = rng.choice(vocabulary, 80).tolist()
    for i in range(120):  # a large group of near copies
        new = list(base)
        new[i % 80] = f"n{i}"
        texts.append(" ".join(new))
    return [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]


def test_equals_all_pairs(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, node int").repartition(5)
    want = expected(rows)
    assert sorted(tuple(r) for r in nj.join_similar(docs).collect()) == want
    monkeypatch.setattr(nj, "BLOCK_WEIGHT", 20_000)  # clusters in several blocks
    monkeypatch.setattr(nj, "light_boundary", lambda sizes, percent: 7)
    assert sorted(tuple(r) for r in nj.join_similar(docs).collect()) == want
    assert nj.join_similar(docs.limit(0)).count() == 0


def test_sketches_tell_chance_neighbours_apart(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (60, 400, 3000):
        base = [f"w{i}" for i in rng.integers(0, 5000, size)]
        rows += [base, base[:-size // 20] + [f"e{i}" for i in range(size // 20)], base[:12] + [f"w{i}" for i in rng.integers(0, 5000, size - 12)]]
    sets = nj.ShingleSets(pa.array([" ".join(r) for r in rows]), 5)
    hashes = [set(sets.hashes[i:j].tolist()) for i, j in zip(sets.first, sets.first[1:])]
    sketches = sets.sketches()
    for i, a in enumerate(hashes):
        for j, b in enumerate(hashes):
            assert nj.least_difference(sketches[i], sketches[j]) <= len(a ^ b)
    table = spark.createDataFrame([(i, bytearray(s), len(h)) for i, (s, h) in enumerate(zip(sketches, hashes))], "node long, sketch binary, size long")
    pairs = spark.createDataFrame([(k + d, k) for k in (0, 3, 6) for d in (1, 2)], "node long, least long")
    assert sorted(tuple(r) for r in nj._maybe_similar(pairs, table, 75).collect()) == [(1, 0), (4, 3), (7, 6)]


def test_long_lists_connect_only_sets_that_may_be_similar(spark):
    rng = np.random.default_rng(6)
    base = [f"b{i}" for i in range(400)]
    texts = [" ".join(["shared passage of a few words", *(f"w{i}" for i in rng.integers(0, 5000, 300))]) for _ in range(30)]
    texts += [" ".join(base[:k] + [f"n{k}"] + base[k + 1:]) for k in range(0, 400, 40)]
    sets = nj.ShingleSets(pa.array(texts), 5)
    heads = spark.createDataFrame([(i, bytearray(s), int(n)) for i, (s, n) in enumerate(zip(sets.sketches(), sets.sizes))], "node long, sketch binary, size long")
    # two lists of all sets, which are one to compare
    rows = [(k, i, False, int(n), int(n), 0) for k in (1, 2) for i, n in enumerate(sets.sizes)]
    lists = spark.createDataFrame(rows, "list long, node long, sure boolean, low long, high long, side long")
    linked = nj._linked_sets(lists, 75)
    assert linked.count() == 40 and {r.kind for r in linked.collect()} == {"member"}
    found = nj._alike(linked.selectExpr("node", "least as list"), heads, 75).collect()
    groups = {r.node for r in components(spark.createDataFrame(found).toDF("a", "b")).collect()}
    assert groups == set(range(30, 40)) and len(found) == 9
    assert nj.sketch_groups([b"", b"\1" * 64], np.array([9, 64]), 75).tolist() == [0, 0]


def test_overlaps_and_components(spark):
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40)) for _ in range(50)]
    got = nj.overlaps(np.concatenate(sets).astype(np.uint64), np.repeat(np.arange(50), [len(s) for s in sets]), 50)
    assert all(got[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(50) for j in range(50) if i != j)
    chain = [(i, i + 1) for i in range(40)] + [(100, 60), (60, 70), (5, 5)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {60: 60, 70: 60, 100: 60}


def test_bitmap_keeps_every_wanted_key(spark):
    docs = spark.range(-5000, 5000).selectExpr("id as key", "'text' as _text")
    wanted = docs.where("key % 7 = 0").select("key")
    kept = {r.key for r in nj._likely(docs, wanted).collect()}
    assert {k for k in range(-5000, 5000) if k % 7 == 0} <= kept and len(kept) < 1500
    assert nj._likely(docs, wanted.limit(0)).count() == 0
