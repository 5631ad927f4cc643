"""Scoring and explaining documents with a linear model over TF-IDF terms.

A linear model is a small table (term_id or term, coef, intercept), so it is
broadcast to the sparse weights: the margin of a document is its intercept plus
the sum of weight times coefficient.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions.metrics import sigmoid
from textlens.storage import collect_bounded


# A linear model has far fewer terms than this.
MODEL_LIMIT = 1_000_000


def intercept_of(model: DataFrame) -> float:
    """The intercept stored on every row of a linear weight table."""
    rows = collect_bounded(model.select("intercept").distinct(), 1, "intercept values")
    if not rows:
        raise ValueError("the linear model has no rows")
    return float(rows[0]["intercept"])


def margins(weights: DataFrame, model: DataFrame, docs: DataFrame, key: str = "doc_id",
            keep: tuple[str, ...] = (), on: str = "term_id") -> DataFrame:
    """key, ``keep`` columns, margin for every row of ``docs``; no terms gives the intercept."""
    b = intercept_of(model)
    coefs = F.broadcast(model.select(on, "coef"))
    dots = weights.join(coefs, on).groupBy(key).agg(F.sum(F.col("weight") * F.col("coef")).alias("_dot"))
    return (docs.select(key, *keep).join(dots, key, "left")
            .select(key, *keep, (F.lit(b) + F.coalesce("_dot", F.lit(0.0))).alias("margin")))


def list_margins(lists: DataFrame, model: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and margin of every row of ``features.weight_lists``, added up where the row lies."""
    b = intercept_of(model)
    rows = collect_bounded(model.select("term_id", "coef"), MODEL_LIMIT, "linear model")
    coefs = np.zeros(max((r["term_id"] for r in rows), default=-1) + 1)
    coefs[[r["term_id"] for r in rows]] = [r["coef"] for r in rows]
    known = lists.sparkSession.sparkContext.broadcast(coefs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pc.list_parent_indices(batch["term_ids"]).to_numpy()
            parts = known.value[batch["term_ids"].flatten().to_numpy()] * batch["weights"].flatten().to_numpy()
            margin = b + np.bincount(row, parts, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(margin)], [*keep, "margin"])

    rows = lists.select(*keep, "term_ids", "weights")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-2], T.StructField("margin", T.DoubleType())]))


def with_probability(scored: DataFrame) -> DataFrame:
    """Adds probability = sigmoid(margin), prediction = margin > 0, confidence = max class probability."""
    p = sigmoid(F.col("margin"))
    return (scored.withColumn("probability", p)
            .withColumn("prediction", (F.col("margin") > 0).cast("int"))
            .withColumn("confidence", F.greatest(F.col("probability"), F.lit(1.0) - F.col("probability"))))


def margin_confidence(margin: str = "margin") -> "F.Column":
    """Confidence from a margin alone: sigmoid(|margin|)."""
    return sigmoid(F.abs(F.col(margin)))


def explain_terms(weights: DataFrame, model: DataFrame, k: int = 10, key: str = "doc_id",
                  on: str = "term_id") -> DataFrame:
    """key, rank, term, impact, abs_impact: a document's k terms of largest |coef|.

    Impact is the raw coefficient. Ranking is a window per document; on
    document-partitioned input Spark keeps only k rows per document per task.
    """
    cols = ["term", "coef"] if on == "term" else [on, "term", "coef"]
    joined = weights.select(key, on).join(F.broadcast(model.select(*cols)), on)
    w = Window.partitionBy(key).orderBy(F.abs("coef").desc(), F.col("term").asc())
    return (joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(key, "rank", "term", F.col("coef").alias("impact"), F.abs("coef").alias("abs_impact")))
