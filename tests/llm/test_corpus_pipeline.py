"""The pipeline's stages over documents without ids and repeated rows. All texts and credentials here are made up for the tests."""

import corpus_pipeline as p


def test_rows_without_id_and_repeated_rows(spark, tmp_path):
    spark.createDataFrame([("b", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {"near the old mill the river bends twice and slows down token=abcdefgh1": [None],
             "a baker sells warm bread at dawn on the market square": [None, None, None],
             "nobody saw the grey cat leave the house last night": [5, 5, 5, 5],
             "seven sailors sang songs while the storm grew louder": [9, 8, None]}
    rows = [(i, t, "en", "web", len(t)) for t, ids in texts.items() for i in ids]
    docs = spark.createDataFrame(rows + [(None, "12 34", None, "web", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    counts = []
    for k, (_, stage) in enumerate(p.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage-{k}"))
        docs = spark.read.parquet(str(tmp_path / f"stage-{k}"))
        counts.append(docs.count())
    assert counts == [len(rows), 4, 4, 4]
    kept = {r.text: r.doc_id for r in docs.collect()}
    assert kept == {t.replace("token=abcdefgh1", "[SECRET]"): min((i for i in ids if i), default=None) for t, ids in texts.items()}
