"""Inbox streams: land, score, explain and count incoming texts as they arrive.

Every stream deduplicates on request_id with Spark's checkpointed state, so
a redelivered copy arriving in a later batch, or hours late, is dropped. The
per-batch work reuses the batch functions of ``textlens.operators.inbox`` on
the micro-batch, so a stream and a batch run give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import inbox as ops
from textlens.operators import stats
from textlens.sources.bundles import find_bundle, save_bundle, table_writer
from textlens.sources.tables import Dictionaries
from textlens.streaming.epochs import drop_epoch, epoch_ids, read_epochs, run_to_end, stream_source, write_epoch

SCORED_SCHEMA = ("request_id bigint, client_id bigint, submitted_at timestamp, clean_text string, "
                 "margin double, prediction int, sentiment string, probability double, confidence double")


class InboxStream:
    """A stream over a folder (or file) of inbox Parquet data, with its output folder."""

    def __init__(self, spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.source = source
        self.out = out_dir.rstrip("/")
        self.schema = spark.read.parquet(source).schema
        self.max_files = max_files_per_trigger
        self.scored_here: set[int] = set()  # epochs of the scored table that this object wrote

    def requests(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(stream_source(self.spark, self.source)).dropDuplicates([ops.KEY])

    def table(self, name: str) -> str:
        return f"{self.out}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.out}/_checkpoints/{name}"


def ingest(job: InboxStream) -> DataFrame:
    """Land each distinct request as it is; return the landed table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, job.table("landed"), epoch)

    run_to_end(job.spark, job.requests(), handle, job.checkpoint("landed"))
    return read_epochs(job.spark, job.table("landed"), job.schema)


def _scored_batches(job: InboxStream, model: DataFrame, dicts: Dictionaries, name: str, emit) -> None:
    """Score each batch's distinct requests and hand (scored, prepared, epoch) to ``emit``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        valid, blank = ops.split_blank(batch)
        write_epoch(blank, job.table(f"{name}_quarantine"), epoch)
        prepared = ops.prepare(valid, dicts).persist()
        emit(prepared, epoch)
        prepared.unpersist()
        batch.unpersist()

    run_to_end(job.spark, job.requests(), handle, job.checkpoint(name))


def score(job: InboxStream, model: DataFrame, dicts: Dictionaries) -> DataFrame:
    """The scored table keyed by request_id, equal to batch scoring once the input is read."""
    def emit(prepared: DataFrame, epoch: int) -> None:
        write_epoch(ops.score(prepared, model).select(*ops.SCORED_COLUMNS), job.table("scored"), epoch)
        job.scored_here.add(epoch)

    _scored_batches(job, model, dicts, "scored", emit)
    return scored_table(job)


def _scored_parts(job: InboxStream) -> tuple[DataFrame | None, list[int]]:
    """The compacted rows, if there are any, and the epochs written since."""
    found = find_bundle(job.spark, job.table("scored_compacted"))
    epochs = [e for e in epoch_ids(job.spark, job.table("scored")) if found is None or e > int(found.note)]
    return found.table("rows") if found else None, epochs


def _epoch_rows(job: InboxStream, epochs: list[int]) -> DataFrame:
    if not epochs:
        return job.spark.createDataFrame([], SCORED_SCHEMA)
    return job.spark.read.schema(SCORED_SCHEMA).parquet(*(f"{job.table('scored')}/epoch={e}" for e in epochs))


def scored_table(job: InboxStream) -> DataFrame:
    """All scored requests: those compacted and those of later epochs."""
    compacted, epochs = _scored_parts(job)
    later = _epoch_rows(job, epochs)
    return later if compacted is None else compacted.unionByName(later.join(compacted.select(ops.KEY), ops.KEY, "left_anti"))


def compact_scored(job: InboxStream, rows_per_file: int = 1_000_000) -> DataFrame:
    """Merge the epochs scored since the last compaction into one table with a row for each request.

    Readers see the new table only once it is complete, and until then the old
    one with its epochs; rows compacted before stay as they are. Epochs that
    ``job`` wrote itself are then deleted. Those of earlier runs are no longer
    read, and can be deleted by whoever keeps the folder.
    """
    _, epochs = _scored_parts(job)
    if epochs:
        rows = scored_table(job).dropDuplicates([ops.KEY]).persist()
        files = rows.count() // rows_per_file + 1
        save_bundle(job.spark, job.table("scored_compacted"), {"rows": table_writer(rows.repartition(files))}, note=str(epochs[-1]))
        rows.unpersist()
        for epoch in sorted(job.scored_here.intersection(epochs)):
            drop_epoch(job.spark, job.table("scored"), epoch)
    return scored_table(job)


def explain(job: InboxStream, model: DataFrame, dicts: Dictionaries) -> DataFrame:
    """The explanation table keyed by (request_id, rank)."""
    def emit(prepared: DataFrame, epoch: int) -> None:
        write_epoch(ops.explain(prepared, model), job.table("explained"), epoch)

    _scored_batches(job, model, dicts, "explained", emit)
    schema = "request_id bigint, rank int, term string, impact double, abs_impact double"
    return read_epochs(job.spark, job.table("explained"), _schema(job.spark, schema))


def sentiment_counts(job: InboxStream, model: DataFrame, dicts: Dictionaries) -> DataFrame:
    """window_start, sentiment, requests: hourly counts by submission time, late rows included.

    Each batch adds its partial counts; the result sums them, so there is no
    watermark and no row is ever too late.
    """
    def emit(prepared: DataFrame, epoch: int) -> None:
        scored = ops.score(prepared, model)
        part = (scored.groupBy(ops.utc_hour("submitted_at").alias("window_start"), "sentiment")
                .agg(F.count(F.lit(1)).alias("requests")))
        write_epoch(part, job.table("hourly"), epoch)

    _scored_batches(job, model, dicts, "hourly", emit)
    parts = read_epochs(job.spark, job.table("hourly"),
                        _schema(job.spark, "window_start timestamp, sentiment string, requests bigint"))
    return parts.groupBy("window_start", "sentiment").agg(F.sum("requests").cast("bigint").alias("requests"))


def top_words(job: InboxStream, dicts: Dictionaries, k: int = 50) -> DataFrame:
    """rank, word, freq: the running top ``k`` tokens over distinct non-blank requests."""
    def emit(prepared: DataFrame, epoch: int) -> None:
        write_epoch(stats.token_counts(prepared), job.table("token_counts"), epoch)

    _scored_batches(job, None, dicts, "token_counts", emit)
    parts = read_epochs(job.spark, job.table("token_counts"), _schema(job.spark, "word string, freq bigint"))
    return stats.rank_top(parts.groupBy("word").agg(F.sum("freq").cast("bigint").alias("freq")), k)


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
