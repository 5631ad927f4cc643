"""Fingerprints and their groups against all pairs."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from textlens.llm import simhash_groups as s


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(marks, distance):
    """Smallest position that each fingerprint reaches."""
    out = list(range(len(marks)))
    near = np.array([[(a ^ b).bit_count() <= distance for b in marks] for a in marks])
    for i in range(len(marks)):
        if out[i] == i:
            todo = [i]
            while todo:
                for j in np.flatnonzero(near[todo.pop()]):
                    if out[j] == j and j > i:
                        out[j] = i
                        todo.append(j)
    return out


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    letters = [*"abcdefgh", "É", "é", "B"]
    texts = [None, "", " \n", "a", "A", "a b", "a  B", "a b c", "q " * 5_000]
    for _ in range(40):
        base = rng.choice(letters, rng.integers(3, 200)).tolist()
        for k in range(6):
            new = list(base)
            new[-1 - k % 3] = letters[k]
            texts.append("\t".join(new))
    rows = [(int(k), t) for k, t in zip(rng.permutation(len(texts)), texts)]
    ordered = sorted(rows)
    marks = [plain_fingerprint(t) for _, t in ordered]
    want = [(k, f"{m:016x}", ordered[r][0]) for (k, _), m, r in zip(ordered, marks, roots(marks, 2))]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, fingerprint string, root int").repartition(4)
    assert sorted(map(tuple, s.group_by_fingerprint(docs).collect())) == want
    assert s.group_by_fingerprint(docs.limit(0)).count() == 0


def test_missing_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "x y z"), (5, "x y z"), (5, "x y z"), (None, "other words here"), (7, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in s.group_by_fingerprint(docs).collect()), key=str)
    assert got == [(5, 5), (5, 5), (7, 7), (None, 5), (None, None)]


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [1024, 3])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(s, "CROWD", crowd)
    rng = np.random.default_rng(distance)
    marks = set()
    for base in rng.integers(0, 1 << 63, 12).tolist():
        for _ in range(30):
            marks.add(base ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))}))
    marks = sorted(marks)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = s.link_fingerprints(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), distance).collect()
    place = {m: i for i, m in enumerate(signed)}
    assert all((marks[place[a]] ^ marks[place[b]]).bit_count() <= distance for a, b in links)
    root = list(range(len(marks)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        x, y = sorted((find(place[a]), find(place[b])))
        root[y] = x
    assert [find(i) for i in range(len(marks))] == roots(marks, distance)


def test_thresholds_cover_the_distance():
    cost, chosen = s.allot([[1.0, 9.0, 99.0], [500.0, 900.0, 999.0], [1.0, 2.0, 99.0]], 2)
    assert (cost, chosen) == (3.0, [0, -1, 1])  # the dear part is left out
    assert s.allot([[1.0, 5.0, 9.0]] * 3, 2) == (3.0, [0, 0, 0])


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = b"one two three four five six seven eight nine ten"
    whole = s.fingerprint(text)
    monkeypatch.setattr(s, "PIECE", 5)
    assert s.fingerprint(text) == whole


def test_hash_is_that_of_spark(spark):
    row = spark.createDataFrame([("añb c d",)], "t string").select(F.xxhash64("t").alias("h")).first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest("añb c d".encode(), 42)
