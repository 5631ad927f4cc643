"""Word-cloud terms: words plus significant two-word collocations, per class.

Counting works on (label, word) and (label, pair) aggregates. A pair scores
by Dunning's log-likelihood ratio of its count against its words' counts;
a pair above the threshold becomes a term and its count is taken from both
words. Pairs are adjacent tokens of one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import elements
from textlens.operators.joins import join_words
from textlens.operators.stats import rank_top
from textlens.storage import checkpointed

# This many of the most frequent words are broadcast to the pairs that hold them.
COMMON_WORDS = 50_000


def _fold_plurals(counts: DataFrame, item: str) -> DataFrame:
    """Map an item ending in 's' (not 'ss') onto its form without the 's' when that form occurs.

    Returns by, item, std (the standard form) for every item.
    """
    singular = F.expr(f"substr({item}, 1, length({item}) - 1)")
    plural = F.col(item).endswith("s") & ~F.col(item).endswith("ss")
    cand = counts.select("label", item, F.when(plural, singular).alias("_single"))
    present = counts.select("label", F.col(item).alias("_single"), F.lit(True).alias("_present"))
    std = cand.join(present, ["label", "_single"], "left").select(
        "label", item, F.when(F.col("_present"), F.col("_single")).otherwise(F.col(item)).alias("std"))
    return std


def _l(k: Column, n: Column, x: Column) -> Column:
    return k * F.log(F.greatest(x, F.lit(1e-10))) + (n - k) * F.log(F.greatest(F.lit(1.0) - x, F.lit(1e-10)))


def collocation_score(k: Column, a: Column, b: Column, n: Column) -> Column:
    """Dunning's log-likelihood score of a pair of count k with word counts a, b among n words."""
    kd, ad, bd, nd = (c.cast("double") for c in (k, a, b, n))
    p, p1, p2 = bd / nd, kd / ad, (bd - kd) / (nd - ad)
    s = _l(kd, ad, p) + _l(bd - kd, nd - ad, p) - _l(kd, ad, p1) - _l(bd - kd, nd - ad, p2)
    return F.when((n <= a) | (n <= b), F.lit(0.0)).otherwise(F.lit(-2.0) * s)


def cloud_terms(docs: DataFrame, stop: list[str], k: int = 200, threshold: float = 30.0) -> DataFrame:
    """label, rank, term, count, weight for labels 0 and 1.

    ``docs`` holds label and tokens; ``stop`` is the cloud stop list.
    """
    rows = checkpointed(docs.where(F.col("label").isin(0, 1)).select("label", "tokens"))
    stopped = F.array(*[F.lit(w) for w in sorted(set(stop))]).cast("array<string>")

    def is_stop(t: Column) -> Column:
        return F.array_contains(stopped, t)

    words = elements(rows, F.filter("tokens", lambda t: ~is_stop(t)), "word", "label")
    n = F.size("tokens")
    pairs_arr = F.when(n > 1, F.filter(
        F.zip_with(F.slice("tokens", 1, n - 1), F.slice("tokens", 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: ~is_stop(p["a"]) & ~is_stop(p["b"])))
    pairs = elements(rows, pairs_arr, "p", "label").select(
        "label", F.concat(F.col("p.a"), F.lit(" "), F.col("p.b")).alias("pair"))

    # The per-class word and pair tables are small and each is read several
    # times, so each is materialised once.
    raw_words = checkpointed(words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("c")))
    word_std = checkpointed(_fold_plurals(raw_words, "word"))
    word_counts = checkpointed(raw_words.join(word_std, ["label", "word"]).groupBy("label", "std")
                               .agg(F.sum("c").alias("count")).withColumnRenamed("std", "word"))
    totals = raw_words.groupBy("label").agg(F.sum("c").alias("n_words"))

    raw_pairs = checkpointed(pairs.groupBy("label", "pair").agg(F.count(F.lit(1)).alias("c")))
    pair_std = _fold_plurals(raw_pairs, "pair")
    pair_counts = checkpointed(raw_pairs.join(pair_std, ["label", "pair"]).groupBy("label", "std")
                               .agg(F.sum("c").alias("k")).withColumnRenamed("std", "pair"))
    parts = F.split("pair", " ")
    known = checkpointed(word_std.join(word_counts.withColumnRenamed("word", "std"), ["label", "std"]))
    first, second = (known.select("label", F.col("word").alias(f"_{w}"), F.col("std").alias(w), F.col("count").alias(n))
                     for w, n in (("w1", "a"), ("w2", "b")))
    scored = pair_counts.withColumn("_w1", parts[0]).withColumn("_w2", parts[1])
    scored = join_words(scored, first, ["label", "_w1"], "a", COMMON_WORDS)
    scored = join_words(scored, second, ["label", "_w2"], "b", COMMON_WORDS).join(F.broadcast(totals), "label")
    colloc = checkpointed(
        scored.where(collocation_score(F.col("k"), F.col("a"), F.col("b"), F.col("n_words")) > threshold)
        .select("label", "pair", "w1", "w2", "k"))
    discount = (colloc.select("label", F.explode(F.array("w1", "w2")).alias("word"), "k")
                .groupBy("label", "word").agg(F.sum("k").alias("minus")))
    adjusted = (word_counts.join(discount, ["label", "word"], "left")
                .select("label", F.col("word").alias("term"),
                        (F.col("count") - F.coalesce("minus", F.lit(0))).alias("count")))
    all_terms = adjusted.unionByName(colloc.select("label", F.col("pair").alias("term"), F.col("k").alias("count")))
    top = rank_top(all_terms.where(F.col("count") > 0), k, ("label",), value="count", item="term")
    top = top.select("label", "rank", "term", F.col("count").cast("bigint").alias("count"))
    largest = F.max(F.when(F.col("rank") == 1, F.col("count"))).over(Window.partitionBy("label"))
    return top.withColumn("weight", F.col("count") / largest)
