"""The stored prepared corpus after several deliveries, against preparing everything anew."""

from __future__ import annotations

import pytest

from textlens.operators import prepared_corpus, text_prep
from textlens.operators.prepared_corpus import refresh
from textlens.sources.tables import Dictionaries

SCHEMA = "doc_id long, split string, label int, text string"
FIRST = [(1, "train", 0, "Two cats"), (2, "train", 1, None), (3, "test", 1, "dogs bark"), (4, None, None, ""), (5, "test", 0, "Cats")]
SECOND = [(1, "train", 0, "Two cats"), (2, "train", 1, ""), (4, None, None, ""), (5, "test", 1, "Cats"), (6, "test", 0, "old films")]


def anew(spark, delivery, dicts):
    df = spark.createDataFrame(delivery, SCHEMA)
    return sorted(map(tuple, text_prep.preprocess(df, dicts, keep=("split", "label")).collect()), key=str)


def test_a_delivery_updates_the_corpus(spark, odd, tmp_path):
    dicts, root = Dictionaries.load(spark, odd), str(tmp_path / "corpus")
    assert {r.change for r in refresh(spark, root, spark.createDataFrame(FIRST, SCHEMA), dicts).collect()} == {"added"}
    got = {r.doc_id: r for r in refresh(spark, root, spark.createDataFrame(SECOND, SCHEMA), dicts).collect()}
    assert {k: r.change for k, r in got.items()} == {1: "unchanged", 2: "changed", 3: "removed", 4: "unchanged", 5: "changed", 6: "added"}
    assert tuple(got[3])[2:] == (None,) * 4
    assert got[6].tokens == ["old", "film"] and got[6].clean_text == "old film"
    assert sorted(map(tuple, prepared_corpus.prepared_corpus(spark, root).collect()), key=str) == anew(spark, SECOND, dicts)


def test_a_stop_halfway_leaves_the_old_corpus(spark, odd, tmp_path, monkeypatch):
    dicts, root = Dictionaries.load(spark, odd), str(tmp_path / "corpus")
    refresh(spark, root, spark.createDataFrame(FIRST, SCHEMA), dicts)

    def stop(df):
        raise RuntimeError("stopped")

    monkeypatch.setattr(prepared_corpus, "table_writer", stop)
    with pytest.raises(RuntimeError):
        refresh(spark, root, spark.createDataFrame(SECOND, SCHEMA), dicts)
    assert sorted(map(tuple, prepared_corpus.prepared_corpus(spark, root).collect()), key=str) == anew(spark, FIRST, dicts)


def test_other_dictionaries_prepare_unchanged_reviews_again(spark, odd, tmp_path):
    dicts, root = Dictionaries.load(spark, odd), str(tmp_path / "corpus")
    refresh(spark, root, spark.createDataFrame(FIRST, SCHEMA), dicts)
    stricter = Dictionaries(dicts.stop.union(spark.createDataFrame([("bark",)], "word string")), dicts.lexicon, dicts.exceptions)
    got = {r.doc_id: r for r in refresh(spark, root, spark.createDataFrame(FIRST, SCHEMA), stricter).collect()}
    assert got[3].change == "unchanged" and got[3].tokens == ["dogs"]  # not in the lexicon


def test_an_empty_delivery_removes_everything(spark, odd, tmp_path):
    dicts, root = Dictionaries.load(spark, odd), str(tmp_path / "corpus")
    refresh(spark, root, spark.createDataFrame(FIRST, SCHEMA), dicts)
    assert {r.change for r in refresh(spark, root, spark.createDataFrame([], SCHEMA), dicts).collect()} == {"removed"}
    assert prepared_corpus.prepared_corpus(spark, root).isEmpty()
