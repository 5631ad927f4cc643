"""Accuracy, drift and sentiment drivers against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from textlens.plans import monitor_jobs as jobs
from textlens.plans import monitor_sql as sql

CHECKED = [
    ("online_model_accuracy", jobs.online_model_accuracy, sql.ONLINE_MODEL_ACCURACY_SQL),
    ("model_drift_by_day", jobs.model_drift_by_day, sql.MODEL_DRIFT_BY_DAY_SQL),
    ("movie_sentiment_drivers", jobs.movie_sentiment_drivers, sql.MOVIE_SENTIMENT_DRIVERS_SQL),
]


@pytest.mark.parametrize("name,job,q", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, odd, duck_odd, name, job, q):
    assert_same_rows(job(spark, odd), duck_odd.execute(q).fetchall())
