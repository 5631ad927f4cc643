"""Readers for the tables that the training-data jobs work on, and the folder they may write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.sources.tables import read_table
from textlens.storage import storage_root


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, "documents")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run inside the shared storage folder."""
    return f"{storage_root(spark)}/textlens/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: the lineage ends there, whatever executor is lost."""
    path = fresh_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def look_up(rows: DataFrame, table: DataFrame, key: str, frequent: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row for each ``key``.

    The most frequent keys of ``rows``, ``frequent`` at most, are broadcast with
    what the table says of them. Every other key has less than one in
    ``frequent`` of all rows, so no task receives much more than its share.
    """
    top = rows.groupBy(key).count().orderBy(F.desc("count"), key).limit(frequent).select(key, F.lit(True).alias("_frequent"))
    known = top.join(F.broadcast(table.join(F.broadcast(top.select(key)), key)), key, "left")
    marked = rows.join(F.broadcast(known), key, "left")
    added = [c for c in table.columns if c != key]
    rare = marked.where("_frequent is null").select(*rows.columns).join(table, key, "left")
    return marked.where("_frequent").select(*rows.columns, *added).union(rare.select(*rows.columns, *added))
