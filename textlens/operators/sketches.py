"""Bounded-memory approximate aggregates: frequent items and distinct counts.

All of them are Spark's mergeable sketch aggregates, so each task keeps one
fixed-size sketch and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.functions.text import elements
from textlens.operators.stats import rank_top

# Frequent-items sketches bound the count error by about 3.5 / map size of
# the stream length; the map holds maxItemsTracked / 0.75 slots.
_ITEMS_ERROR_FACTOR = 3.5 * 0.75
# Larger demands are spread over several sketches by a hash of the item.
ITEMS_PER_SKETCH = 50_000
# HLL sketch with 2^14 registers: relative standard error about 0.8%.
HLL_LG_K = 14


def items_tracked_for(error: float) -> int:
    """maxItemsTracked that bounds the count error by ``error`` times the stream length."""
    return max(1_000, math.ceil(_ITEMS_ERROR_FACTOR / error))


def approx_top(items: DataFrame, k: int, error: float, by: tuple[str, ...] = (), item: str = "word",
               value: str = "freq") -> DataFrame:
    """*by, rank, item, value: top-k items by estimated count from a frequent-items sketch.

    ``error`` bounds each estimate as a share of the group's item count.
    """
    return _top_tracked(items, k, items_tracked_for(error), by, item, value)


def _top_tracked(items: DataFrame, k: int, tracked: int, by: tuple[str, ...], item: str, value: str) -> DataFrame:
    wanted = max(k, 1) * 4
    sk = F.expr(f"approx_top_k({item}, {wanted}, {max(tracked, wanted)})")
    grouped = items.groupBy(*by).agg(sk.alias("_top")) if by else items.agg(sk.alias("_top"))
    est = grouped.select(*by, F.explode("_top").alias("e")).select(
        *by, F.col("e.item").alias(item), F.col("e.count").cast("bigint").alias(value))
    return rank_top(est, k, by, value=value, item=item)


def approx_top_words_by_label(docs: DataFrame, k: int = 30, error: float = 0.001) -> DataFrame:
    """label, rank, word, freq with estimated counts for labels 0 and 1."""
    words = elements(docs.where(F.col("label").isin(0, 1)), "tokens", "word", "label")
    return approx_top(words, k, error, ("label",))


def _estimate(sketch: Column) -> Column:
    """Distinct count of a sketch; no sketch means no items."""
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("bigint"), F.lit(0).cast("bigint")).alias("distinct_tokens")


def approx_distinct_tokens(docs: DataFrame) -> DataFrame:
    """label, distinct_tokens: HLL estimates for label 0, label 1 and (label null) every row.

    One pass: a sketch per label value, then the sketches are merged for the
    overall row.
    """
    per = (elements(docs, "tokens", "t", "label")
           .groupBy("label").agg(F.hll_sketch_agg("t", HLL_LG_K).alias("s"))).persist()
    labels = docs.sparkSession.range(2).select(F.col("id").cast("int").alias("label"))
    by_label = labels.join(per, "label", "left").select("label", _estimate(F.col("s")))
    overall = per.agg(F.hll_union_agg("s").alias("s")).select(F.lit(None).cast("int").alias("label"), _estimate(F.col("s")))
    return by_label.unionByName(overall)


def approx_document_frequency(pairs: DataFrame, n_docs: int, k: int = 1000, error: float = 0.001) -> DataFrame:
    """rank, term, est_df from (doc, term) pairs, each pair once.

    Each estimate is within ``error * n_docs``. A sketch's error grows with the
    pairs it has seen, so terms are hashed to several sketches, each sized for
    the fullest one. A sketch as large as its stream is exact.
    """
    def needed(n: int) -> int:
        return min(n, math.ceil(_ITEMS_ERROR_FACTOR * n / (error * max(n_docs, 1))))

    sketches = needed(pairs.count()) // ITEMS_PER_SKETCH + 1
    placed = pairs.select("term", F.pmod(F.xxhash64("term"), F.lit(sketches)).alias("sketch"))
    fullest = placed.groupBy("sketch").count().agg(F.max("count")).first()[0] or 0
    tops = _top_tracked(placed, k, needed(fullest), ("sketch",), "term", "est_df")
    return rank_top(tops.select("term", "est_df"), k, (), value="est_df", item="term")
