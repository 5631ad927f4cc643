"""Text preparation and corpus statistics against their reference SQL, plus fixed cases."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from textlens.functions import text as T
from textlens.operators import lemmas


CLEANING_CASES = [
    ("Great film.<br /><br />Loved it!", "great filmloved it", ["great", "filmloved"]),
    ("I don't like it", "i dont like it", ["dont", "like"]),
    ("See http://x.io/a?b=1 or WWW.Foo.com now", "see or now", ["see"]),
    ("http://a.b<br />next word", "word", ["word"]),
    ("httpd and http alone", "and http alone", ["http", "alone"]),
    ("10/10 well-made", "wellmade", ["wellmade"]),
    ("café naïve", "caf nave", ["caf", "nave"]),
    ("good plot", "good plot", ["good", "plot"]),
    ("one\u001ctwo", "one two", ["one", "two"]),
    ("a < b and c > d", "a d", []),
    ("I <3 this", "i this", []),
    ("I cannot wanna gonna", "i cannot wanna gonna", ["wan", "gon"]),
    ("not bad", "not bad", ["bad"]),
    ("  \t\n ", "", []),
    (None, None, []),
]


def test_lemma_rules(spark):
    lex = spark.createDataFrame([(w,) for w in
                                 "film movie story box wolf woman child glass glasses running run".split()], "lemma string")
    exc = spark.createDataFrame([("children", "child")], "form string, lemma string")
    toks = spark.createDataFrame([(w,) for w in
                                  "films boxes wolves women movies stories children glasses running zzzs".split()], "token string")
    got = {r["token"]: r["lemma"] for r in lemmas.lemmatize_tokens(toks, lex, exc).collect()}
    assert got == {"films": "film", "boxes": "box", "wolves": "wolf", "women": "woman", "movies": "movie",
                   "stories": "story", "children": "child", "glasses": "glass", "running": "running", "zzzs": "zzzs"}


RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"), ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def plain_lemma(token, lexicon, exceptions):
    """The rule, one token at a time."""
    if token in exceptions:
        forms = [token, *sorted(exceptions[token])]
        return min((f for f in forms if f in lexicon), key=len, default=token)
    kept, forms = [token], [token]
    while forms:
        forms = [f[:len(f) - len(old)] + new for f in forms for old, new in RULES if f.endswith(old)]
        if found := [f for f in kept + forms if f in lexicon]:
            return min(found, key=len)
        kept = []
    return token


def test_lemmas_inside_token_lists(spark):
    lexicon = "film wolf roof box quiz church wish woman man story glass glas as boss bos ass sss series serie ox axis axe es sse x".split()
    exceptions = {"axes": ["axis", "axe"], "oxen": ["ox"], "films": ["filmy"], "mens": ["woman"]}
    dicts = lemmas.Lemmatizer(spark.createDataFrame([(w,) for w in lexicon], "lemma string"),
                              spark.createDataFrame([(f, x) for f, xs in exceptions.items() for x in xs], "form string, lemma string"))
    ends = ["", "s", "es", "ss", "ses", "sses", "sess", "seses", "ssss", "esess", "esesses", "sesesesss"]
    tokens = sorted({w[:len(w) - cut] + mid + e for w in lexicon for cut in (0, 1) for mid in ("", "ves", "ies", "men", "man") for e in ends} | set(exceptions))
    docs = spark.createDataFrame([(1, tokens), (2, []), (3, ["s" * 10_000, "films", "film" + "s" * 5_000, None]), (4, None)], "id int, tokens array<string>")
    got = {r.id: r.tokens for r in docs.select("id", F.transform("tokens", dicts.lemma).alias("tokens")).collect()}
    assert dict(zip(tokens, got[1])) == {t: plain_lemma(t, set(lexicon), exceptions) for t in tokens}
    assert got[2] == [] and got[3] == ["sss", "films", "film", None] and got[4] is None
    look_up = dicts.look_up()  # the same for one word at a time
    assert {t: look_up(t) for t in tokens} == dict(zip(tokens, got[1]))
    assert [look_up(t) for t in ("s" * 10_000, "films", "film" + "s" * 5_000)] == ["sss", "films", "film"]


def test_words_are_replaced_once_for_each_distinct_word():
    asked = []

    def replaced(word):
        asked.append(word)
        return {"cannot": ["can", "not"], "a": []}.get(word, [word])

    lists = pa.array([["x"], ["a", "cannot", "a", "b"], None, [], ["b", "cannot"]]).slice(1)
    assert T.replace_words(lists, replaced).to_pylist() == [["can", "not", "b"], [], [], ["b", "can", "not"]]
    assert sorted(asked) == ["a", "b", "cannot"]
