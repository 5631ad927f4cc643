"""Reproducible stratified hold-out split, calibration folds and sampling.

Rows are ordered within each label by the MD5 of '<seed>:<doc_id>', then by
doc_id. The exact rank of every row is computed without putting a class in
one task: rows are counted per (label, hash bucket), the small table of
bucket counts gives each bucket's offset, and rows are ranked inside their
bucket only. MD5 spreads rows evenly over buckets whatever the data.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.metrics import seeded_md5
from textlens.storage import collect_bounded

# Hex digits of the hash that name a bucket: 16^4 = 65,536 buckets per label.
BUCKET_DIGITS = 4
_MAX_LABELS = 1_000


def ranked_within_label(df: DataFrame, seed: int = 42, key: str = "doc_id",
                        label: str = "label") -> DataFrame:
    """Adds ``rank`` (1-based, per label, by md5 then key) to every row."""
    h = df.withColumn("_h", seeded_md5(F.col(key), seed)).withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS))
    sizes = h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_b", F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_off"))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (h.join(F.broadcast(offsets), [label, "_b"])
              .withColumn("rank", F.row_number().over(w) + F.col("_off")))
    return ranked.drop("_h", "_b", "_off")


def test_quotas(class_counts: dict[int, int], test_size: float = 0.2) -> dict[int, int]:
    """Test rows per label: T = ceil(test_size * N) shared by largest remainder.

    Each label gets floor(T * n_c / N); the rows still missing go one each to
    the labels with the largest remainder, ties to the smaller label. The
    arithmetic is exact, on integers and fractions.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    share = Fraction(str(test_size))
    t = math.ceil(share * n)
    quota = {c: (t * k) // n for c, k in class_counts.items()}
    remainder = {c: (t * k) % n for c, k in class_counts.items()}
    missing = t - sum(quota.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:missing]:
        quota[c] += 1
    return quota


def _quotas(df: DataFrame, test_size: float, label: str) -> dict[int, int]:
    counts = {r[label]: r["n"] for r in collect_bounded(
        df.groupBy(label).agg(F.count(F.lit(1)).alias("n")), _MAX_LABELS, "class counts")}
    return test_quotas(counts, test_size)


def is_test(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "doc_id", label: str = "label") -> Column:
    """Whether a row is a test row of ``stratified_split``, from its key and label alone.

    Counts per label and hash bucket tell in which bucket a label's last test row
    lies and in which place. Only the hashes of those few buckets are sorted;
    every row is then compared with the last test row of its label.
    """
    quota = {c: k for c, k in _quotas(df, test_size, label).items() if k}
    h = seeded_md5(F.col(key), seed)
    rows = df.select(F.col(label).alias("c"), F.col(key).alias("k"), h.alias("h"), F.substring(h, 1, BUCKET_DIGITS).alias("b"))
    sizes = rows.groupBy("c", "b").agg(F.count(F.lit(1)).alias("n"))
    end = F.sum("n").over(Window.partitionBy("c").orderBy("b"))
    wanted = F.lit(0)
    for c, k in quota.items():
        wanted = F.when(F.col("c") == c, k).otherwise(wanted)
    last = sizes.withColumn("end", end).where((wanted > F.col("end") - F.col("n")) & (wanted <= F.col("end")))
    places = last.select("c", "b", (wanted - F.col("end") + F.col("n")).alias("place"))
    ranked = rows.join(F.broadcast(places), ["c", "b"]).withColumn("rank", F.row_number().over(Window.partitionBy("c").orderBy("h", "k")))
    test = F.lit(False)
    for r in ranked.where("rank = place").collect():  # one row for each label
        test = F.when(F.col(label) == r.c, (h < r.h) | ((h == r.h) & (F.col(key) <= r.k))).otherwise(test)
    return test


def with_subset(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "doc_id", label: str = "label") -> DataFrame:
    """Adds the ``subset`` of ``stratified_split`` without moving a row."""
    return df.withColumn("subset", F.when(is_test(df, test_size, seed, key, label), "test").otherwise("train"))


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42, key: str = "doc_id",
                     label: str = "label") -> DataFrame:
    """Adds ``subset`` ('train' or 'test') and ``rank`` to the rows of ``df``.

    The first quota rows of each label are test rows. Ranking shuffles the rows;
    where ``subset`` is enough, use ``with_subset``.
    """
    quota = _quotas(df, test_size, label)
    q = F.lit(0)
    for c, k in quota.items():
        q = F.when(F.col(label) == c, F.lit(k)).otherwise(q)
    ranked = ranked_within_label(df, seed, key, label).withColumn("_quota", q)
    return (ranked.withColumn("subset", F.when(F.col("rank") <= F.col("_quota"), "test").otherwise("train"))
            .withColumn("rank", F.col("rank") - F.when(F.col("subset") == "train", F.col("_quota")).otherwise(0))
            .drop("_quota"))


def calibration_folds(split: DataFrame, folds: int = 3) -> DataFrame:
    """Training rows with ``fold`` = (k - 1) mod folds, k the row's rank among its label's training rows."""
    return (split.where(F.col("subset") == "train")
            .withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")))


def sample(df: DataFrame, n: int = 500, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """The ``n`` rows with the smallest md5 of '<seed>:<key>', ties by key; all rows if fewer."""
    h = seeded_md5(F.col(key), seed)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
