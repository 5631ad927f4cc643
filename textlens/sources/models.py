"""Saved model state: linear weight tables, vocabularies, word vectors and Spark ML models.

A linear TF-IDF model is stored as rows (model, term_id, term, idf, coef,
intercept), one per vocabulary term; names are ``tfidf_<name>`` or
``w2v_<name>`` in lower case with underscores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMNS = ["term_id", "term", "idf", "coef", "intercept"]


def model_key(display_name: str) -> str:
    """'TF-IDF + Logistic Regression' -> 'tfidf_logistic_regression'."""
    feats, _, model = display_name.partition(" + ")
    prefix = {"TF-IDF": "tfidf", "Word2Vec": "w2v"}.get(feats, feats.lower())
    return f"{prefix}_{model.lower().replace(' ', '_')}"


def save_table(df: DataFrame, folder: str, name: str) -> str:
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def save_weights(weights: DataFrame, folder: str, name: str) -> str:
    """Store a linear model's weight table under ``name``."""
    return save_table(weights.select(F.lit(name).alias("model"), *WEIGHT_COLUMNS), folder, name)


def validated_weights(weights: DataFrame, name: str = "tfidf_logistic_regression") -> DataFrame:
    """The rows of model ``name`` after checking they form a complete linear model.

    Raises ValueError when the name has no rows, term_id is not exactly
    0..V-1 once each, a term repeats, a value is null, or the intercept varies.
    """
    rows = weights.where(F.col("model") == name).select(*WEIGHT_COLUMNS)
    any_null = None
    for c in WEIGHT_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("term_id").alias("ids"),
        F.min("term_id").alias("lo"), F.max("term_id").alias("hi"),
        F.count_distinct("term").alias("terms"), F.count_if(any_null).alias("nulls"),
        F.count_distinct("intercept").alias("intercepts")).collect()[0]
    problems = []
    if s["n"] == 0:
        problems.append("no rows")
    else:
        if s["nulls"]:
            problems.append(f"{s['nulls']} rows with nulls")
        if not (s["ids"] == s["n"] and s["lo"] == 0 and s["hi"] == s["n"] - 1):
            problems.append("term_id is not 0..V-1 once each")
        if s["terms"] != s["n"]:
            problems.append("a term repeats")
        if s["intercepts"] > 1:
            problems.append("the intercept differs between rows")
    if problems:
        raise ValueError(f"model {name!r} is missing or incomplete: " + "; ".join(problems))
    return rows
