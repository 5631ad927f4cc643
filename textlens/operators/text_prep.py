"""Text preparation over a table of documents: clean, tokenise, lemmatise.

The same functions serve training data, incoming texts and micro-batches of
a stream, so a text always gets the same tokens wherever it comes from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import clean_text, tokenize
from textlens.operators.stats import token_counts
from textlens.sources.tables import Dictionaries
from textlens.storage import collect_bounded

# A stop list is a dictionary; anything larger than this is not one.
STOP_LIST_LIMIT = 100_000


def stop_list(stop: DataFrame) -> list[str]:
    """The stop words as a Python list, for an ``IN`` filter compiled into the plan."""
    return sorted({r["word"] for r in collect_bounded(stop.select("word").distinct(), STOP_LIST_LIMIT, "stop list")})


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by ``key`` when the scan gives fewer tasks than the cluster has cores.

    Large inputs arrive in many file splits and keep them; a table stored as
    a single row group would otherwise put all the regex work in one task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def clean_reviews(df: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """key and ``cleaned``: the normalised text, null for a null text."""
    return spread(df, key).select(key, clean_text(text_col).alias("cleaned"))


def tokenize_reviews(df: DataFrame, stop: list[str], key: str = "doc_id",
                     text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """key, ``keep`` columns and ``tokens`` before lemmatising."""
    return spread(df, key).select(key, *keep, tokenize(clean_text(text_col), stop).alias("tokens"))


def lemma_tokens(text: Column | str, stop: list[str], dicts: Dictionaries, tags: bool = False, links: bool = False) -> Column:
    """The lemmatised tokens of a text, for use in any projection."""
    return tokenize(clean_text(text, tags, links), stop, final=dicts.lemmatizer.look_up())


def lemma_counts(df: DataFrame, dicts: Dictionaries, by: tuple[str, ...] = ()) -> DataFrame:
    """*by, word, freq: occurrences of each lemma. Words are counted as written first, so each is looked up once."""
    written = token_counts(tokenize_reviews(df, stop_list(dicts.stop), keep=by), by)
    return written.groupBy(*by, dicts.lemmatizer.lemma(F.col("word")).alias("word")).agg(F.sum("freq").alias("freq"))


def preprocess(df: DataFrame, dicts: Dictionaries, key: str = "doc_id", text_col: str = "text",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """key, ``keep`` columns, ``clean_text`` and lemmatised ``tokens``: one projection of ``df``."""
    out = spread(df, key).select(key, *keep, lemma_tokens(text_col, stop_list(dicts.stop), dicts).alias("tokens"))
    return out.select(key, *keep, F.array_join("tokens", " ").alias("clean_text"), "tokens")
