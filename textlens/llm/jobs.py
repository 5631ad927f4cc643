"""Jobs over a folder of tables: each ``(spark, tables_dir) -> DataFrame`` runs one operator on its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.llm import (decontamination, language_spans, masked_lm, nearest_vectors, ngram_join,
                          sampled_segmentation, secret_ledger, simhash_groups, surrogates, token_records, toxicity)
from textlens.llm.tables import documents, stored
from textlens.sources.tables import read_table


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    ledger = stored(secret_ledger.scan_unseen(docs), "secret-ledger")
    found = secret_ledger.findings(docs, ledger)
    base = F.filter("secrets", lambda s: s["kind"].isin(*[r.kind for r in secret_ledger.BASE_RULES]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secret_ledger.BASE_RULES],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def _remainder(modulus: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = documents(spark, tables_dir)
    model = language_spans.learn_languages(docs.where(_remainder(4) != 2))
    return (language_spans.label_languages(docs, model)
            .select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "spans"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs = documents(spark, tables_dir)
    model = toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(_remainder(3) != 1))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "hits"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and the spans to remove."""
    found = decontamination.find_benchmark_text(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def find_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as binary token records, described as they are read back. The tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.token_record_digest(documents(spark, tables_dir), path)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return ngram_join.join_similar(documents(spark, tables_dir))


def group_documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most."""
    return simhash_groups.group_by_fingerprint(documents(spark, tables_dir))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a masked model of all documents."""
    return masked_lm.score_documents(documents(spark, tables_dir))


def sample_document_segmentations(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document. The model's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_segmentation.encode_samples(documents(spark, tables_dir), path)


def replace_document_personal_data(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Every document with surrogates for its personal data.

    The secret comes from the argument or the session's ``textlens.surrogate.secret``;
    without either, a new one is drawn and the surrogates of two runs differ.
    """
    secret = secret or spark.conf.get("textlens.surrogate.secret", None) or uuid.uuid4().hex
    return surrogates.replace_personal_data(documents(spark, tables_dir), secret)
