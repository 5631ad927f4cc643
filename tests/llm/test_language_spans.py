"""Languages of planted texts: mixed, empty, letterless and foreign-script ones."""

import numpy as np
import pytest

from textlens.llm import language_spans as ls

EN = "the weather was lovely and they walked along the river with their friends until night".split()
FR = "nous avons mangé du fromage dans le jardin avec les enfants pendant que le soleil brillait".split()
RU = "мы гуляли вдоль реки вместе с друзьями до самой ночи и смотрели на звёзды".split()


def sentence(words, seed, n=30):
    return " ".join(np.random.default_rng(seed).choice(words, n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(w, i), lang, 1) for i in range(60) for w, lang in [((EN, "en"), (FR, "fr"), (RU, "ru"))[i % 3]]]
    return ls.learn_languages(spark.createDataFrame(rows + [(99, None, "en", 1), (98, "x", None, 1)], "doc_id long, text string, lang string, score int"))


def test_whole_and_mixed_texts(spark, model):
    mixed = sentence(EN, 1) + ". " + sentence(FR, 2) + " " + sentence(RU, 3, 40)
    texts = [sentence(EN, 500), sentence(FR, 501), sentence(RU, 502), mixed, None, "", "123 — 😀 !", "the", sentence(EN, 7, 30_000), sentence(EN, 500)]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in ls.label_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(10)] == ["en", "fr", "ru", "ru", "und", "und", "und", "en", "en", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    spans = got[3].spans
    assert [s.lang for s in spans] == ["en", "fr", "ru"]
    assert mixed[spans[1].start:spans[1].end] == sentence(FR, 2) and spans[0].start == 0 and spans[2].end == len(mixed)
    assert ls.label_languages(docs.limit(0), model).count() == 0


def test_viterbi_equals_search_over_all_paths():
    rng = np.random.default_rng(3)
    from itertools import product
    first = np.array([0, 4, 4, 9, 10])
    emit = rng.normal(size=(10, 3)).astype(np.float32) * 3
    got = ls.viterbi(emit, first, 2.0)
    for a, b in zip(first, first[1:]):
        def value(path):
            return sum(emit[a + i, s] for i, s in enumerate(path)) - 2.0 * sum(x != y for x, y in zip(path, path[1:]))
        if b > a:
            assert value(got[a:b]) == pytest.approx(max(map(value, product(range(3), repeat=b - a))), abs=1e-4)


def test_no_labelled_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "some words", None)], "doc_id long, text string, lang string")
    for given in (docs, docs.limit(0)):
        got = ls.label_languages(given, ls.learn_languages(given))
        assert sorted(map(tuple, got.collect())) == [(i, "und", 0.0, []) for i in (1, 2)][:given.count()]
