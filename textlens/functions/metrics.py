"""Numeric helpers shared by scoring and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int = 4) -> Column:
    """Round half up: floor(x * 10^d + 0.5) / 10^d, the same in every engine."""
    scale = float(10 ** digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def seeded_md5(key: Column, seed: int = 42) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>', a reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
