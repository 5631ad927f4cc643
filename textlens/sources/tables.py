"""Readers for the tables the jobs work on.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
The folder is always an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators.lemmas import Lemmatizer

REVIEW_SPLITS = "review_splits"
REVIEW_INBOX = "review_inbox"
INBOX_LABELS = "inbox_labels"
MODEL_PREDICTIONS = "model_predictions"
RUN_REPORTS = "run_reports"
MODEL_WEIGHTS = "model_weights"
WORD_VECTORS = "word_vectors"
LEMMA_LEXICON = "lemma_lexicon"
LEMMA_EXCEPTIONS = "lemma_exceptions"
STOP_WORDS = "stop_words"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews: doc_id, split, movie_id, label, text."""
    return read_table(spark, tables_dir, REVIEW_SPLITS)


def inbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts sent for scoring: request_id, client_id, submitted_at, received_at, text."""
    return read_table(spark, tables_dir, REVIEW_INBOX)


def stop_words(spark: SparkSession, tables_dir: str, list_name: str = "tokens") -> DataFrame:
    """One stop list as a single ``word`` column."""
    return (read_table(spark, tables_dir, STOP_WORDS)
            .where(F.col("list") == list_name).select("word").where(F.col("word").isNotNull()))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEMMA_LEXICON).select("lemma")


def exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEMMA_EXCEPTIONS).select("form", "lemma")


class Dictionaries:
    """The stop list and lemma tables that text preparation needs."""

    def __init__(self, stop: DataFrame, lexicon: DataFrame, exceptions: DataFrame):
        self.stop = stop
        self.lexicon = lexicon
        self.exceptions = exceptions

    @cached_property
    def lemmatizer(self) -> Lemmatizer:
        return Lemmatizer(self.lexicon, self.exceptions)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Dictionaries":
        return cls(stop_words(spark, tables_dir), lexicon(spark, tables_dir),
                   exceptions(spark, tables_dir))
