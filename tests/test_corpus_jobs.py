"""Corpus, split and sample jobs against their reference SQL, plus split properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from textlens.operators import split


@pytest.mark.parametrize("counts", [{0: 11, 1: 76}, {0: 5, 1: 5}, {0: 1, 1: 1}, {0: 3, 1: 4}, {0: 0, 1: 7}])
def test_quotas_are_exact(counts):
    q = split.test_quotas(counts)
    n = sum(counts.values())
    assert sum(q.values()) == math.ceil(n / 5)
    assert all(0 <= q[c] <= counts[c] for c in counts)


def test_split_ignores_partitioning(spark, odd):
    from textlens.sources.tables import reviews
    base = reviews(spark, odd).where(F.col("label").isin(0, 1)).select("doc_id", "label")
    a = {tuple(r) for r in split.stratified_split(base).select("doc_id", "subset").collect()}
    b = {tuple(r) for r in split.stratified_split(base.repartition(13)).select("doc_id", "subset").collect()}
    assert a == b
