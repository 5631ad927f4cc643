"""Joins of word occurrences with word tables, where a few words hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_words(rows: DataFrame, words: DataFrame, on: list[str], frequency: str, limit: int) -> DataFrame:
    """Inner join of ``rows`` with ``words``, which has one row per ``on`` and is materialised.

    The ``limit`` most frequent words are broadcast, so their rows never meet in
    one task. All others go through a shuffle; each of them holds at most one
    ``limit``-th of the rows that ``frequency`` counts.
    """
    if words.count() <= limit:
        return rows.join(F.broadcast(words), on)
    common = words.orderBy(F.desc(frequency), *on).limit(limit)
    named = F.broadcast(common.select(*on))
    rare = rows.join(named, on, "left_anti").join(words.join(named, on, "left_anti"), on)
    return rows.join(F.broadcast(common), on).unionByName(rare)
