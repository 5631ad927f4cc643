"""Scoring incoming texts with a saved linear TF-IDF model.

The same functions run on a whole table and on each micro-batch of a stream:
deduplicate by request, quarantine blank texts, prepare the text exactly as
the training corpus was prepared, and score it against the model's terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.functions.metrics import sigmoid
from textlens.functions.text import has_text
from textlens.operators import features, scoring, text_prep
from textlens.operators.corpus import sentiment_of
from textlens.sources.tables import Dictionaries

KEY = "request_id"
SCORED_COLUMNS = ["request_id", "client_id", "submitted_at", "clean_text", "margin", "prediction",
                  "sentiment", "probability", "confidence"]


def distinct_requests(inbox: DataFrame) -> DataFrame:
    """One row per request_id; redelivered copies are equal, so any copy will do."""
    return inbox.dropDuplicates([KEY])


def split_blank(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests with text, request_id of null or blank texts)."""
    ok = has_text("text")
    return requests.where(ok), requests.where(~F.coalesce(ok, F.lit(False))).select(KEY)


def prepare(requests: DataFrame, dicts: Dictionaries, keep: tuple[str, ...] = ("client_id", "submitted_at")) -> DataFrame:
    """request_id, ``keep`` columns, clean_text and tokens."""
    return text_prep.preprocess(requests, dicts, key=KEY, keep=keep)


def term_weights(prepared: DataFrame, model: DataFrame) -> DataFrame:
    """request_id, term_id, term, weight over the model's terms only."""
    w = features.weight_rows(features.weight_lists(prepared, model, key=KEY), KEY)
    return w.join(F.broadcast(model.select("term_id", "term")), "term_id")


def score(prepared: DataFrame, model: DataFrame, with_probability: bool = True,
          keep: tuple[str, ...] = ("client_id", "submitted_at", "clean_text")) -> DataFrame:
    """The scored layout: margin, prediction, sentiment, probability (or null) and confidence."""
    m = scoring.list_margins(features.weight_lists(prepared, model, key=KEY, keep=keep), model, KEY, *keep)
    prob = sigmoid(F.col("margin")) if with_probability else F.lit(None).cast("double")
    pred = (F.col("margin") > 0).cast("int")
    return m.select(*m.columns, pred.alias("prediction"), sentiment_of(pred).alias("sentiment"),
                    prob.alias("probability"), scoring.margin_confidence().alias("confidence"))


def explain(prepared: DataFrame, model: DataFrame, k: int = 10) -> DataFrame:
    """request_id, rank, term, impact, abs_impact of each request's strongest model terms."""
    return scoring.explain_terms(term_weights(prepared, model), model, k, key=KEY)


def utc_day(ts: str) -> "F.Column":
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str) -> "F.Column":
    """A timestamp truncated to its UTC hour."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(hour)) * F.lit(hour))
