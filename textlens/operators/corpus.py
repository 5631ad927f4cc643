"""Corpus assembly and checks: appending splits, sentiment labels, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import NON_BLANK

CORPUS_COLUMNS = ["doc_id", "split", "text", "label", "sentiment"]


def union_splits(*splits: DataFrame) -> DataFrame:
    """Append split tables by column name, keeping every row and duplicate."""
    out = splits[0]
    for s in splits[1:]:
        out = out.unionByName(s)
    return out


def sentiment_of(label) -> "F.Column":
    """'negative' for 0, 'positive' for 1, null for anything else."""
    label = F.col(label) if isinstance(label, str) else label
    return F.when(label == 0, "negative").when(label == 1, "positive")


def label_sentiment(df: DataFrame, label: str = "label") -> DataFrame:
    return df.withColumn("sentiment", sentiment_of(label))


def to_corpus(reviews: DataFrame) -> DataFrame:
    """The corpus layout: doc_id, split, text, label, sentiment."""
    return label_sentiment(reviews).select(*CORPUS_COLUMNS)


def failure_reason(text: str = "text", label: str = "label") -> "F.Column":
    """The first check a review fails, or null when it passes them all."""
    t, lab = F.col(text), F.col(label)
    return (F.when(t.isNull(), "null_text")
            .when(~t.rlike(NON_BLANK), "blank_text")
            .when(lab.isNull(), "null_label")
            .when(~lab.isin(0, 1), "bad_label"))


def validate(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into (passing rows, failing rows with ``reason``)."""
    checked = reviews.withColumn("reason", failure_reason())
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull())
    return passing, failing


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose label is 0 or 1: the rows that train and evaluate models."""
    return df.where(F.col(label).isin(0, 1))
