"""Model evaluation from (label, prediction) rows: confusion matrices, scores, reports.

Everything derives from one aggregate, the four confusion counts per
evaluated model, so a table of predictions is read once whatever report is
asked for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from textlens.functions.metrics import ratio, round_half_up
from textlens.storage import checkpointed

# The seven models of a training run, in the order they are fitted and reported.
MODEL_ORDER = [
    "TF-IDF + Naive Bayes",
    "TF-IDF + Logistic Regression",
    "TF-IDF + SVM",
    "TF-IDF + Random Forest",
    "Word2Vec + Logistic Regression",
    "Word2Vec + SVM",
    "Word2Vec + Random Forest",
]

METRIC_NAMES = [("accuracy", "Accuracy"), ("precision", "Precision"), ("recall", "Recall"), ("f1_score", "F1-Score")]


def model_order(model: str = "model") -> "F.Column":
    """1-7 for the seven known model names, null otherwise."""
    expr = None
    for i, name in enumerate(MODEL_ORDER, start=1):
        expr = F.when(F.col(model) == name, i) if expr is None else expr.when(F.col(model) == name, i)
    return expr.cast("int")


def confusion_counts(scored: DataFrame, by: tuple[str, ...] = ("run_id", "model"),
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group; a partial aggregate, so hot groups cost nothing extra."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"))


def confusion_cells(counts: DataFrame, by: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """The zero-filled 2x2 matrix as rows: *by, label, prediction, reviews."""
    cells = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(c).alias("reviews"))
        for a, b, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*by, F.explode(cells).alias("c")).select(*by, "c.label", "c.prediction", "c.reviews")


def _class_scores(counts: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    out = counts.select(
        "*",
        (tn + fp + fn + tp).alias("_n"),
        (tn + fp).alias("_s0"), (fn + tp).alias("_s1"),
        ratio(tn, tn + fn).alias("_p0"), ratio(tp, tp + fp).alias("_p1"),
        ratio(tn, tn + fp).alias("_r0"), ratio(tp, tp + fn).alias("_r1"))
    def f1(p, r):
        return ratio(F.lit(2.0) * F.col(p) * F.col(r), F.col(p) + F.col(r))

    return out.withColumn("_f0", f1("_p0", "_r0")).withColumn("_f1", f1("_p1", "_r1"))


def _weighted(a: str, b: str) -> "F.Column":
    return ratio(F.col(a) * F.col("_s0") + F.col(b) * F.col("_s1"), F.col("_n"))


def scores(counts: DataFrame, by: tuple[str, ...] = ("run_id", "model"), digits: int | None = 4) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group, rounded half up."""
    s = _class_scores(counts)
    cols = {
        "accuracy": ratio(F.col("tn") + F.col("tp"), F.col("_n")),
        "precision": _weighted("_p0", "_p1"),
        "recall": _weighted("_r0", "_r1"),
        "f1_score": _weighted("_f0", "_f1"),
    }
    if digits is not None:
        cols = {k: round_half_up(v, digits) for k, v in cols.items()}
    return s.select(*by, *[v.alias(k) for k, v in cols.items()])


def leaderboard(counts: DataFrame, by: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """One row per run and model: model_order and the four rounded scores."""
    board = scores(counts, by)
    return board.select(*by[:-1], "model", model_order().alias("model_order"),
                        "accuracy", "precision", "recall", "f1_score")


def classification_report(counts: DataFrame, by: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows, unrounded; support as a double."""
    s = _class_scores(counts)
    acc = ratio(F.col("tn") + F.col("tp"), F.col("_n"))
    n = F.col("_n").cast("double")

    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), sup.cast("double").alias("support"))

    def half(a, b):
        return (F.col(a) + F.col(b)) / F.lit(2.0)

    rows = F.array(
        row("0", F.col("_p0"), F.col("_r0"), F.col("_f0"), F.col("_s0")),
        row("1", F.col("_p1"), F.col("_r1"), F.col("_f1"), F.col("_s1")),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", half("_p0", "_p1"), half("_r0", "_r1"), half("_f0", "_f1"), n),
        row("weighted avg", _weighted("_p0", "_p1"), _weighted("_r0", "_r1"), _weighted("_f0", "_f1"), n))
    return (s.select(*by, F.explode(rows).alias("r"))
            .select(*by, "r.row_name", "r.precision", "r.recall", "r.f1_score", "r.support"))


def metrics_long(board: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Leaderboard unpivoted to (model_short, metric, score) with short model names."""
    short = F.regexp_replace(F.regexp_replace("model", "^TF-IDF \\+ ", "TFIDF: "), "^Word2Vec \\+ ", "W2V: ")
    named = board.select(*by, short.alias("model_short"),
                         *[F.col(c).alias(label) for c, label in METRIC_NAMES])
    return named.unpivot([*by, "model_short"], [label for _, label in METRIC_NAMES], "metric", "score")


def best_models(board: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: the model of highest rounded F1, ties to model_order then name."""
    order = F.struct((-F.col("f1_score")).alias("f"), F.coalesce("model_order", F.lit(1 << 30)).alias("o"),
                     F.col("model").alias("m"))
    pick = F.struct(F.col("model").alias("best_model"), "f1_score", "accuracy")
    return board.groupBy(by).agg(F.min_by(pick, order).alias("b")).select(by, "b.*")


def evaluation_documents(board: DataFrame, counts: DataFrame, report: DataFrame) -> DataFrame:
    """One JSON evaluation report per run: run_id, json.

    Each model maps to its scores, its confusion matrix [[tn, fp], [fn, tp]]
    and its classification report, in model order.
    """
    def cls(name):
        r = F.col(f"rep.`{name}`")
        return F.struct(r.precision.alias("precision"), r.recall.alias("recall"),
                        r.f1_score.alias("f1-score"), r.support.alias("support")).alias(name)

    rep = (report.groupBy("run_id", "model")
           .agg(F.map_from_entries(F.collect_list(F.struct("row_name", F.struct("precision", "recall", "f1_score", "support"))))
                .alias("m")))
    rep = rep.select("run_id", "model", F.struct(*[F.col("m")[k].alias(k) for k in ("0", "1", "accuracy", "macro avg", "weighted avg")]).alias("rep"))
    body = (board.join(counts, ["run_id", "model"]).join(rep, ["run_id", "model"])
            .select("run_id", "model", "model_order", F.struct(
                "accuracy", "precision", "recall", "f1_score",
                F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
                F.struct(cls("0"), cls("1"), F.col("rep.accuracy.precision").alias("accuracy"),
                         cls("macro avg"), cls("weighted avg")).alias("classification_report")).alias("v")))
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("model_order", F.lit(1 << 30)).alias("o"), "model", "v")))
    return (body.groupBy("run_id")
            .agg(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["model"], e["v"]))).alias("m"))
            .select("run_id", F.to_json("m").alias("json")))


def probability_quality(predictions: DataFrame, by: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """*by, scored, roc_auc, brier_score of the rows with a label of 0 or 1 and a probability from 0 to 1.

    Equal probabilities of a model become one row with its class counts. These
    rows are cut into ranges, so that counting the negatives below each one
    takes a running sum inside every range and another over the range totals,
    and no task sees a whole model.
    """
    p, ranges = F.col("p"), [*by, "range"]
    usable = F.col("label").isin(0, 1) & F.col("probability").between(0, 1)
    values = (predictions.withColumn("p", F.when(usable, F.col("probability"))).groupBy(*by, "p")
              .agg(F.count_if(p.isNotNull() & (F.col("label") == 1)).alias("ones"),
                   F.count_if(p.isNotNull() & (F.col("label") == 0)).alias("zeros")))
    cut = checkpointed(values.repartitionByRange(*by, "p").withColumn("range", F.spark_partition_id()))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(*ranges).agg(F.sum("zeros").alias("inside"))
               .select(*[F.col(c).alias(f"_{c}") for c in ranges], F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("offset")))
    same = F.lit(True)
    for c in ranges:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    lower = Window.partitionBy(*ranges).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("offset") + F.coalesce("lower", F.lit(0)) + F.col("zeros") / 2
    ones, zeros = F.sum("ones"), F.sum("zeros")
    return (cut.withColumn("lower", F.sum("zeros").over(lower)).join(offsets, same).groupBy(*by)
            .agg((ones + zeros).alias("scored"),
                 F.try_divide(F.sum(F.col("ones") * below), ones.cast("double") * zeros).alias("roc_auc"),
                 F.try_divide(F.sum(F.col("ones") * (1 - p) * (1 - p) + F.col("zeros") * p * p), ones + zeros).alias("brier_score")))


@F.pandas_udf(DoubleType())
def sign_test(a: pd.Series, b: pd.Series) -> pd.Series:
    """Chance of a split at least as uneven as ``a`` to ``b`` if both sides were equally likely to win each time."""
    def chance(a: int, b: int) -> float:
        n, k = a + b, min(a, b)
        if not n:
            return 1.0
        largest = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) - n * math.log(2)
        i = np.arange(k, max(0, k - 40 * math.isqrt(n) - 100), -1, dtype=float)  # smaller terms add nothing to a double
        return min(1.0, 2 * math.exp(largest) * (1 + float(np.exp(np.cumsum(np.log(i / (n - i + 1)))).sum())))
    return pd.Series([chance(int(x), int(y)) for x, y in zip(a, b)])


def compare_pairs(predictions: DataFrame) -> DataFrame:
    """run_id, model_a, model_b, reviews, only_a_right, only_b_right, p_value for each two models of a run.

    A review has one row for each model, so joining a run with itself on the
    review gives few pairs for each, whatever the number of reviews.
    """
    right = predictions.select("run_id", "doc_id", "model", (F.col("prediction") == F.col("label")).alias("right"))
    a = right.select("run_id", "doc_id", F.col("model").alias("model_a"), F.col("right").alias("a"))
    b = right.select("run_id", "doc_id", F.col("model").alias("model_b"), F.col("right").alias("b"))
    pairs = a.join(b, ["run_id", "doc_id"]).where("model_a < model_b").groupBy("run_id", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.expr("a and not b")).alias("only_a_right"), F.count_if(F.expr("b and not a")).alias("only_b_right"))
    return pairs.withColumn("p_value", sign_test("only_a_right", "only_b_right"))
