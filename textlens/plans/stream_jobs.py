"""Streaming jobs over a tables folder: each reads its source as a stream to the end.

Outputs and checkpoints live together under the shared storage folder, so a
rerun resumes the same streams and returns the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.plans.inbox_jobs import DEFAULT_MODEL, load_scoring_model
from textlens.plans.model_jobs import TrainingData
from textlens.sources.tables import INBOX_LABELS, REVIEW_INBOX, REVIEW_SPLITS, Dictionaries, table_path
from textlens.storage import dataset_folder
from textlens.streaming import inbox as inbox_streams
from textlens.streaming import learning
from textlens.streaming import reviews as review_streams


def _inbox_job(spark: SparkSession, tables_dir: str, job: str) -> inbox_streams.InboxStream:
    source = table_path(tables_dir, REVIEW_INBOX)
    return inbox_streams.InboxStream(spark, source, dataset_folder(spark, f"streams/{job}", source))


def ingest_inbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed inbox, one row per request_id, texts as stored."""
    return inbox_streams.ingest(_inbox_job(spark, tables_dir, "ingest"))


def score_inbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed scored table; equals batch scoring of the inbox."""
    model = load_scoring_model(spark, tables_dir, DEFAULT_MODEL)
    return inbox_streams.score(_inbox_job(spark, tables_dir, "score"), model, Dictionaries.load(spark, tables_dir))


def explain_inbox_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streamed explanation table; equals the batch explanation."""
    model = load_scoring_model(spark, tables_dir, DEFAULT_MODEL)
    return inbox_streams.explain(_inbox_job(spark, tables_dir, "explain"), model, Dictionaries.load(spark, tables_dir))


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly predicted-sentiment counts over the streamed inbox, late arrivals included."""
    model = load_scoring_model(spark, tables_dir, DEFAULT_MODEL)
    return inbox_streams.sentiment_counts(_inbox_job(spark, tables_dir, "hourly"), model,
                                          Dictionaries.load(spark, tables_dir))


def stream_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent tokens over the streamed inbox, each request once."""
    return inbox_streams.top_words(_inbox_job(spark, tables_dir, "top_words"), Dictionaries.load(spark, tables_dir))


def append_reviews_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table fed by streaming the reviews; failing rows go to the quarantine."""
    source = table_path(tables_dir, REVIEW_SPLITS)
    out = dataset_folder(spark, "streams/append_reviews", source)
    corpus, _ = review_streams.append_reviews(spark, source, out)
    return corpus


def update_model_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive Bayes model of the training reviews, kept current with incoming texts and their labels."""
    paths = [table_path(tables_dir, name) for name in (REVIEW_INBOX, INBOX_LABELS)]
    root = dataset_folder(spark, "streams/update_model", table_path(tables_dir, REVIEW_SPLITS), *paths)
    if not learning.has_start(spark, root):
        data = TrainingData(spark, tables_dir)
        learning.save_start(spark, root, data.weights_of("train"), data.vocab, data.class_rows)
    return learning.learn(spark, root, *paths, Dictionaries.load(spark, tables_dir))
