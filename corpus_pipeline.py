"""Turns a table of documents into tokenized training data, one stage after the other.

Every stage reads what the one before it kept. All but the last return the
columns of the documents table and ``row_id``, which the first stage gives each
row: document ids may be null, and rows may be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import decontamination, language_spans, ngram_join, sampled_segmentation, secret_ledger
from textlens.llm.tables import documents, stored
from textlens.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ROW = ("row_id", *COLUMNS)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """The documents with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*ROW)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, whose language cannot be told; fill in missing languages."""
    model = language_spans.learn_languages(docs)
    if model.languages:
        rest = F.struct(*[c for c in COLUMNS if c != "text"])  # a row takes its columns along, so nothing is joined back
        labelled = language_spans.label_languages(docs.select(rest.alias("row"), "text"), model, key="row", keep_text=True)
        known = (labelled.where(F.col("lang_pred") != language_spans.UNDETERMINED).select("row.*", "text", "lang_pred")
                 .withColumn("lang", F.coalesce("lang", "lang_pred")))
    else:
        known = docs.where(F.col("text").rlike(r"\p{L}"))
    return known.select(F.monotonically_increasing_id().alias("row_id"), *COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep one row: that with the smallest id, or without an id if none has one."""
    groups = ngram_join.join_similar(docs, key="row_id").join(docs.select("row_id", "doc_id"), "row_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    heads = groups.groupBy("component_id").agg(first.alias("head")).select("head.row_id")
    return docs.join(heads, "row_id", "left_semi").select(*ROW)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents of which no word is left."""
    found = decontamination.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), key="row_id")
    left = docs.join(found.where("n_hit = 0 or n_hit < n_words").select("row_id", "spans"), "row_id")
    return _with_text(left, decontamination.cut_spans(F.col("text"), F.col("spans")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    found = secret_ledger.findings(docs, stored(secret_ledger.scan_unseen(docs, key="row_id"), "secret-ledger"), key="row_id")
    return _with_text(docs.join(found, "row_id"), secret_ledger.redact(F.col("text"), F.col("secrets")))


def segment_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every text, by the model in the folder that TOKENIZER_DIR names."""
    return sampled_segmentation.encode_samples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("segmentation", segment_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
