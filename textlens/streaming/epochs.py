"""Exactly-once file sinks for ``foreachBatch`` streams.

Each micro-batch writes its rows to ``<table>/epoch=<id>`` with overwrite. A
batch replayed after a failure has the same id and the same input, so it
rewrites the same folder and nothing is counted twice. Keys are deduplicated
upstream by the stream's own checkpointed state, so a key lands in exactly
one epoch and the union of all epochs is the table, one row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from textlens.storage import exists


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder or a glob is used as it is. A single Parquet file is named through a glob
    that matches only it, because the stream source takes a plain path as
    the base folder of its partitions.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")


def epoch_ids(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the epochs that lie in ``table``."""
    if not exists(spark, table):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(int(name[6:]) for name in (f.getPath().getName() for f in found) if name.startswith("epoch="))


def drop_epoch(spark: SparkSession, table: str, epoch_id: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/epoch={epoch_id}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_epochs(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The union of every epoch written to ``table`` (empty with ``schema`` when none)."""
    if not exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(table)
    return df.select(*[f.name for f in schema.fields])


def run_to_end(spark: SparkSession, stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, name: str | None = None) -> None:
    """Process everything the source holds now, in as many batches as it takes, then stop.

    Progress and state live in ``checkpoint``, so a later run resumes where
    this one ended.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or checkpoint} failed: {query.exception()}")
