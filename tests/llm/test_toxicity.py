"""The automaton against plain edit distances, and scores of planted texts. The mild insults here are made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from textlens.llm import toxicity as t


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row


TERMS = [(b"abcab", False), (b"abba", False), (b"bcabcab", True), (b"ccacb", True), (b"aabbcc", False)]


@settings(max_examples=400, deadline=None)
@given(st.text("abcd", max_size=9))
def test_automaton_equals_edit_distance(word):
    lexicon, w = t.FuzzyLexicon(TERMS), word.encode()
    best = []
    for k, (term, stem) in enumerate(TERMS):
        d = min(distance(term, w)) if stem else distance(term, w)[-1]
        if d <= t._edits(term, stem):
            best.append((d, k))
    got = lexicon.match(w)
    assert (got is None) == (not best) and (got is None or got[0] == min(best)[0])


def test_learns_terms_and_finds_misspellings(spark):
    plain = "the train was late and the coffee cold but the walk home along the canal made up for it".split()
    rows, labels, rng = [], [], np.random.default_rng(5)
    for i in range(400):
        words = rng.choice(plain, 25).tolist()
        if i % 3 == 0:
            words[i % 20] = ("dunderhead", "numbskull")[i % 2]
        rows.append((i, " ".join(words), 0))
        labels.append((i, int(i % 3 == 0)))
    model = t.learn_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"),
                             spark.createDataFrame(labels + [(900, None)], "doc_id long, toxic int"))
    assert sorted(w for w, _ in model.terms) == [b"dunderhead", b"numbskull"]
    texts = ["What a DUNDERHEAD", "you dunderhaed numbskul", "you numbskulll", 'the word "numbskull" is old', "the train was late", None, "", "late " * 50_000]
    got = {r.doc_id: r for r in t.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert got[0].score > 0.9 and got[2].score >= 0.7
    assert [h.edits for h in got[1].hits] == [1]
    assert got[3].hits[0].context == "quoted" and got[3].score < 0.7
    assert all(abs(got[i].score - 0.01) < 1e-9 for i in (4, 5, 6, 7))


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = t.learn_toxicity(docs, spark.createDataFrame([(1, None)], "doc_id long, toxic int"))
    assert [r.score for r in t.score_toxicity(docs, model).collect()][0] < 0.05


def test_terms_of_a_rare_language_are_learned_in_any_partitioning(spark):
    rng, rows, labels = np.random.default_rng(8), [], []
    english = [a + b for a in "ba ke li mo nu ra se to".split() for b in "den fal gor mip rus tev".split()]
    for i in range(3000):
        spanish = i % 200 < 3
        words = rng.choice("el tren llega tarde pero la casa queda cerca del mar".split() if spanish else english, 25).tolist()
        if i % 3 == 0:
            words[i % 20] = "zoquete" if spanish else "numbskull"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    found = [t.learn_toxicity(docs.repartition(n), labels, per_class=10_000).terms for n in (1, 40)]
    assert found[0] == found[1] and {b"numbskull", b"zoquete"} == {w for w, _ in found[0]}
