"""Multinomial naive Bayes fitted by aggregation over TF-IDF weights.

For label c and term t, with S[c, t] the summed weight of t over the training
rows of c and V the vocabulary size:
theta[c, t] = ln((S[c, t] + alpha) / (sum_t S[c, t] + alpha * V)) and the log
prior is ln(n_c / n). The fit is one grouped sum; the model is V x 2 values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit(weights: DataFrame, vocab: DataFrame, class_rows: DataFrame, alpha: float = 0.1,
        labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """label, term_id, term, theta, log_prior for every label and vocabulary term.

    ``weights`` holds label, term_id, weight of training rows; ``class_rows``
    holds label and n (training rows per label, empty rows included).
    """
    return from_sums(weight_sums(weights), vocab, class_rows, alpha, labels)


def weight_sums(weights: DataFrame) -> DataFrame:
    """label, term_id, s: all that the model needs to know of its examples' terms. Sums of several batches add up."""
    return weights.groupBy("label", "term_id").agg(F.sum("weight").alias("s"))


def from_sums(sums: DataFrame, vocab: DataFrame, class_rows: DataFrame, alpha: float = 0.1,
              labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """As ``fit``, from the summed weights."""
    grid = vocab.select("term_id", "term", F.explode(F.array(*[F.lit(c) for c in labels])).alias("label"))
    v = vocab.count()
    per = grid.join(sums, ["label", "term_id"], "left").withColumn("s", F.coalesce("s", F.lit(0.0)))
    total = F.sum("s").over(Window.partitionBy("label"))
    n_all = F.sum("n").over(Window.partitionBy())
    priors = class_rows.select("label", F.log(F.col("n").cast("double") / n_all).alias("log_prior"))
    return (per.withColumn("theta", F.log((F.col("s") + alpha) / (total + F.lit(alpha * v))))
            .join(F.broadcast(priors), "label")
            .select("label", "term_id", "term", "theta", "log_prior"))


def linear_weights(model: DataFrame, vocab: DataFrame) -> DataFrame:
    """term_id, term, idf, coef = theta(1) - theta(0), intercept = log_prior(1) - log_prior(0)."""
    pos = model.where(F.col("label") == 1).select("term_id", F.col("theta").alias("t1"), F.col("log_prior").alias("p1"))
    neg = model.where(F.col("label") == 0).select("term_id", F.col("theta").alias("t0"), F.col("log_prior").alias("p0"))
    return (vocab.select("term_id", "term", "idf").join(pos, "term_id").join(neg, "term_id")
            .select("term_id", "term", "idf", (F.col("t1") - F.col("t0")).alias("coef"),
                    (F.col("p1") - F.col("p0")).alias("intercept")))
