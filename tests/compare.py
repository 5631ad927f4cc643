"""Row comparison between a Spark result and a DuckDB result, ignoring order."""

from __future__ import annotations

import datetime
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (tuple, list)) else str(x)) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, digits: int = 6):
    """Same multiset of rows, doubles rounded to ``digits`` decimals."""
    got = normalise([tuple(r) for r in spark_df.collect()], digits)
    want = normalise(duck_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
