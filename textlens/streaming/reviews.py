"""Streaming ingestion of labelled reviews into the corpus, with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textlens.operators import corpus
from textlens.streaming.epochs import read_epochs, run_to_end, stream_source, write_epoch


def append_reviews(spark: SparkSession, source: str, out_dir: str,
                   max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate each batch; valid rows go to the corpus, failing rows to the quarantine.

    Returns (corpus, quarantine) after everything the source holds has been read.
    doc_id is unique in the source and a replayed batch rewrites its own
    epoch, so each passing doc_id is in the corpus exactly once.
    """
    out = out_dir.rstrip("/")
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(spark, source))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        passing, failing = corpus.validate(batch)
        write_epoch(corpus.to_corpus(passing), f"{out}/corpus", epoch)
        write_epoch(failing.select("doc_id", "split", "reason"), f"{out}/quarantine", epoch)
        batch.unpersist()

    run_to_end(spark, stream, handle, f"{out}/_checkpoints/corpus")
    corpus_schema = spark.createDataFrame([], "doc_id bigint, split string, text string, label int, sentiment string").schema
    quarantine_schema = spark.createDataFrame([], "doc_id bigint, split string, reason string").schema
    return read_epochs(spark, f"{out}/corpus", corpus_schema), read_epochs(spark, f"{out}/quarantine", quarantine_schema)
