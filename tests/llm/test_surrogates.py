"""Surrogates of planted personal data. All people, numbers and addresses here are made up for the tests."""

import re

from textlens.llm import surrogates as s

TEXTS = [
    "Write to Jane.Doe7@mail.example.com or JANE.DOE7@mail.example.com, phone +1 (522) 555-2442.",
    "Call +1 522 555 2442 or +15225552442; card 4428 2497 6586 5943, host 59.20.164.155.",
    "Dr. Müller met Mary Smith and Иван Петров.", "nothing private, only 12 words", None, "", "x" * 100_000 + " a@b.example.org",
    "Write to Jane.Doe7@mail.example.com or JANE.DOE7@mail.example.com, phone +1 (522) 555-2442.",
]


def test_replaces_consistently(spark):
    docs = spark.createDataFrame([(i % 7, t, "e") for i, t in enumerate(TEXTS)], "doc_id long, text string, entity string")
    got = sorted(((r.doc_id, r.text, r.n_replaced) for r in s.replace_personal_data(docs, "key").collect()), key=lambda r: r[0])
    assert len(got) == len(TEXTS) and got[0] == got[1]
    out = {k: t for k, t, _ in got}
    assert [out[3], out[4], out[5]] == TEXTS[3:6]
    a = re.fullmatch(r"Write to (\S+@\S+\.com) or (\S+@\S+\.com), phone (\+\d \(\d{3}\) \d{3}-\d{4})\.", out[0])
    assert a and a[1].lower() == a[2].lower() != "jane.doe7@mail.example.com" and a[1][0].isupper()
    b = re.fullmatch(r"Call (\+\d \d{3} \d{3} \d{4}) or (\+\d{11}); card (\d{4} \d{4} \d{4} \d{4}), host (\d+\.\d+\.\d+\.\d+)\.", out[1])
    assert b and len({re.sub(r"\D", "", x) for x in (a[3], b[1], b[2])}) == 1 and "5552442" not in re.sub(r"\D", "", b[1])
    c = re.fullmatch(r"Dr\. (\w+) met (\w+) (\w+) and (\w+) (\w+)\.", out[2])
    assert c and c[1] != "Müller" and c[2] in s.GIVEN[1] and c[4] in s.GIVEN[2] and c[2] != "Mary" and c[4] != "Иван"
    assert c[3] != "Smith" and c[3].isascii() and c[5] != "Петров" and not c[5].isascii() and c[3].istitle() and c[5].istitle()
    assert s.replace_personal_data(docs.limit(0), "key").count() == 0


def test_distinct_entities_stay_distinct(spark):
    rows = [("surname", a + b + c) for a in "abcdefgh" for b in "aeiou" for c in "lmnrst"] + [("ip", f"10.0.{i // 250}.{i % 250}") for i in range(3000)]
    out = s.assign_surrogates(spark.createDataFrame(rows, "kind string, entity string"), "key").collect()
    assert len(out) == len(rows) == len({(r.kind, r.surrogate) for r in out})
    assert not {(r.kind, r.surrogate) for r in out} & set(rows)


def test_lone_names_get_the_surrogate_of_the_full_ones(spark):
    text = "Weber called. Herr Weber and James Smith met John Weber; James told Smith, not Smithson or McWeber: Weber's turn."
    docs = spark.createDataFrame([(1, text), (2, "Weber and James, without a title"), (None, text)], "doc_id long, text string")
    got = {r.doc_id: r for r in s.replace_personal_data(docs, "key").collect()}
    weber, james, smith, john = re.fullmatch(
        r"(\w+) called\. Herr \1 and (\w+) (\w+) met (\w+) \1; \2 told \3, not Smithson or McWeber: \1's turn\.", got[1].text).groups()
    assert weber != "Weber" and smith != "Smith" and james != john and james != "James" and got[1].n_replaced == 9
    assert got[2].text == "Weber and James, without a title" and got[2].n_replaced == 0 and got[None].text == got[1].text


def test_the_secret_stays_out_of_the_plan(spark, capsys):
    entities = spark.createDataFrame([("surname", "weber"), ("given", "james")], "kind string, entity string")
    drawn = s._with_secret(entities, "made-up-key").select(s._surrogate(s.F.col("kind"), s.F.col("entity"), s.F.lit(0)))
    drawn.explain("extended")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "made-up-key" not in shown
