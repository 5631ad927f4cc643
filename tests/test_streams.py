"""Streams: final tables equal the batch results, across restarts and redeliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from textlens.plans import inbox_jobs, inbox_sql, model_sql, stream_jobs
from textlens.sources.tables import Dictionaries
from textlens.streaming import inbox as streams
from textlens.streaming import reviews as review_streams
from textlens.streaming.epochs import epoch_ids

CHECKED = [
    ("ingest_inbox_stream", stream_jobs.ingest_inbox_stream, inbox_sql.INGEST_INBOX_STREAM_SQL),
    ("score_inbox_stream", stream_jobs.score_inbox_stream, inbox_sql.SCORE_INBOX_BATCH_SQL),
    ("explain_inbox_stream", stream_jobs.explain_inbox_stream, inbox_sql.EXPLAIN_INBOX_PREDICTIONS_SQL),
    ("stream_sentiment_counts", stream_jobs.stream_sentiment_counts, inbox_sql.STREAM_SENTIMENT_COUNTS_SQL),
    ("stream_top_words", stream_jobs.stream_top_words, inbox_sql.STREAM_TOP_WORDS_SQL),
    ("update_model_stream", stream_jobs.update_model_stream, model_sql.UPDATE_MODEL_STREAM_SQL),
    ("append_reviews_stream", stream_jobs.append_reviews_stream, inbox_sql.APPEND_REVIEWS_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,q", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, odd, duck_odd, name, job, q):
    assert_same_rows(job(spark, odd), duck_odd.execute(q).fetchall())


def _write_parts(df, folder, parts):
    """Split ``df`` into ``parts`` Parquet files by arrival position, redelivered copies included."""
    from pyspark.sql import Window
    ordered = df.withColumn("_i", F.row_number().over(Window.orderBy("received_at", "request_id")))
    n = ordered.count()
    for p in range(parts):
        lo, hi = p * n // parts, (p + 1) * n // parts
        ordered.where((F.col("_i") > lo) & (F.col("_i") <= hi)).drop("_i").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part{p:02d}")


def test_scoring_stream_survives_restarts(spark, odd, tmp_path):
    inbox = spark.read.parquet(f"{odd}/review_inbox.parquet")
    staged = tmp_path / "staged"
    _write_parts(inbox, str(staged), 4)
    source = tmp_path / "source"
    source.mkdir()
    model = inbox_jobs.load_scoring_model(spark, odd)
    dicts = Dictionaries.load(spark, odd)
    out = str(tmp_path / "out")
    import shutil
    # First run sees two files, one per batch; the restart sees the rest.
    for p in range(2):
        shutil.copytree(staged / f"part{p:02d}", source / f"part{p:02d}")
    first = streams.score(streams.InboxStream(spark, str(source) + "/*", out, max_files_per_trigger=1), model, dicts)
    assert first.count() > 0
    for p in range(2, 4):
        shutil.copytree(staged / f"part{p:02d}", source / f"part{p:02d}")
    job = streams.InboxStream(spark, str(source) + "/*", out, max_files_per_trigger=1)
    final = streams.score(job, model, dicts)
    again = streams.score(job, model, dicts)
    batch = inbox_jobs.ScoredInbox(spark, odd).scored()
    assert final.count() == final.select("request_id").distinct().count()
    assert_same_rows(final, [tuple(r) for r in batch.collect()])
    assert_same_rows(again, [tuple(r) for r in batch.collect()])


def test_compaction_keeps_every_row(spark, odd, tmp_path):
    import shutil
    _write_parts(spark.read.parquet(f"{odd}/review_inbox.parquet"), str(tmp_path / "staged"), 4)
    (tmp_path / "source").mkdir()
    model, dicts, out = inbox_jobs.load_scoring_model(spark, odd), Dictionaries.load(spark, odd), str(tmp_path / "out")

    def arrive(*parts):
        for p in parts:
            shutil.copytree(tmp_path / f"staged/part{p:02d}", tmp_path / f"source/part{p:02d}")
        job = streams.InboxStream(spark, f"{tmp_path}/source/*", out, max_files_per_trigger=1)
        return job, sorted(map(tuple, streams.score(job, model, dicts).collect()))

    job, scored = arrive(0, 1)
    assert len(epoch_ids(spark, job.table("scored"))) == 2
    assert sorted(map(tuple, streams.compact_scored(job).collect())) == scored
    assert epoch_ids(spark, job.table("scored")) == []
    job, scored = arrive(2, 3)  # the stream goes on after the compaction
    streams.write_epoch(spark.createDataFrame(scored[:5], streams.SCORED_SCHEMA), job.table("scored"), 1)  # an epoch written again after a restart
    for _ in range(2):
        assert sorted(map(tuple, streams.compact_scored(job).collect())) == scored
    assert_same_rows(streams.scored_table(job), [tuple(r) for r in inbox_jobs.ScoredInbox(spark, odd).scored().collect()])


def test_review_stream_resumes_without_duplicates(spark, odd, tmp_path):
    reviews = spark.read.parquet(f"{odd}/review_splits.parquet")
    source = tmp_path / "reviews"
    for i, part in enumerate(reviews.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(str(source / f"p{i}"))
    out = str(tmp_path / "corpus")
    corpus, quarantine = review_streams.append_reviews(spark, str(source) + "/*", out, max_files_per_trigger=1)
    corpus2, quarantine2 = review_streams.append_reviews(spark, str(source) + "/*", out, max_files_per_trigger=1)
    assert corpus2.count() == corpus.count() == corpus.select("doc_id").distinct().count()
    assert corpus.count() + quarantine.count() == reviews.count()
