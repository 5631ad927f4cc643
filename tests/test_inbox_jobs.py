"""Inbox scoring with saved models and its reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from textlens.plans import inbox_jobs as jobs
from textlens.plans import inbox_sql as sql

CHECKED = [
    ("load_scoring_model", jobs.load_scoring_model, sql.LOAD_SCORING_MODEL_SQL),
    ("score_inbox_batch", jobs.score_inbox_batch, sql.SCORE_INBOX_BATCH_SQL),
    ("score_inbox_margin_model", jobs.score_inbox_margin_model, sql.SCORE_INBOX_MARGIN_MODEL_SQL),
    ("explain_inbox_predictions", jobs.explain_inbox_predictions, sql.EXPLAIN_INBOX_PREDICTIONS_SQL),
    ("inbox_token_preview", jobs.inbox_token_preview, sql.INBOX_TOKEN_PREVIEW_SQL),
    ("inbox_daily_sentiment", jobs.inbox_daily_sentiment, sql.INBOX_DAILY_SENTIMENT_SQL),
    ("inbox_top_words_by_sentiment", jobs.inbox_top_words_by_sentiment, sql.INBOX_TOP_WORDS_BY_SENTIMENT_SQL),
    ("saved_model_evaluation", jobs.saved_model_evaluation, sql.SAVED_MODEL_EVALUATION_SQL),
]


@pytest.mark.parametrize("name,job,q", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, odd, duck_odd, name, job, q):
    assert_same_rows(job(spark, odd), duck_odd.execute(q).fetchall())


def test_missing_model_fails(spark, odd):
    with pytest.raises(ValueError, match="missing or incomplete"):
        jobs.load_scoring_model(spark, odd, "tfidf_no_such_model")


def test_incomplete_model_fails(spark):
    from textlens.sources import models
    rows = [("m", 0, "a", 1.0, 0.5, 0.1), ("m", 2, "b", 1.0, 0.5, 0.1)]
    df = spark.createDataFrame(rows, "model string, term_id int, term string, idf double, coef double, intercept double")
    with pytest.raises(ValueError, match="term_id"):
        models.validated_weights(df, "m")
    dup = spark.createDataFrame([("m", 0, "a", 1.0, 0.5, 0.1), ("m", 1, "a", 1.0, 0.5, 0.2)], df.schema)
    with pytest.raises(ValueError, match="repeats"):
        models.validated_weights(dup, "m")
