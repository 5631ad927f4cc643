"""Evaluation jobs over stored holdout predictions and stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import evaluation as ev
from textlens.sources import reports
from textlens.sources.tables import MODEL_PREDICTIONS, RUN_REPORTS, read_table, reviews, table_path
from textlens.storage import dataset_folder


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_counts(read_table(spark, tables_dir, MODEL_PREDICTIONS))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, model, label, prediction, reviews: zero-filled 2x2 counts per model."""
    return ev.confusion_cells(_counts(spark, tables_dir))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded accuracy and weighted precision, recall and F1 per run and model."""
    return ev.leaderboard(_counts(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and summary rows of precision, recall, F1 and support, unrounded."""
    return ev.classification_report(_counts(spark, tables_dir))


def metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard as (run_id, model_short, metric, score) rows."""
    return ev.metrics_long(model_leaderboard(spark, tables_dir))


def best_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run the best model by rounded F1; also written as best_model_info JSON."""
    best = ev.best_models(model_leaderboard(spark, tables_dir))
    folder = dataset_folder(spark, "reports", table_path(tables_dir, MODEL_PREDICTIONS))
    docs = best.select("run_id", F.to_json(F.struct("best_model", "f1_score", "accuracy")).alias("json"))
    reports.write_json_documents(docs, f"{folder}/{reports.BEST_MODEL}", partition="run_id")
    return best


def best_model_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classification report rows of each run's best model."""
    best = ev.best_models(model_leaderboard(spark, tables_dir)).select("run_id", F.col("best_model").alias("model"))
    return classification_report(spark, tables_dir).join(best, ["run_id", "model"])


def evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and confusion matrix per run and model; writes one evaluation JSON per run."""
    counts = _counts(spark, tables_dir).persist()
    board = ev.leaderboard(counts)
    docs = ev.evaluation_documents(board, counts, ev.classification_report(counts))
    folder = dataset_folder(spark, "reports", table_path(tables_dir, MODEL_PREDICTIONS))
    reports.write_json_documents(docs, f"{folder}/{reports.EVALUATION}", partition="run_id")
    out = board.join(counts, ["run_id", "model"]).select(
        "run_id", "model", "accuracy", "precision", "recall", "f1_score",
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"))
    return out


def misclassified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions that differ from the label, with the review text."""
    wrong = read_table(spark, tables_dir, MODEL_PREDICTIONS).where(F.col("prediction") != F.col("label"))
    texts = reviews(spark, tables_dir).select("doc_id", "text")
    return wrong.join(texts, "doc_id", "left").select(
        "run_id", "model", "doc_id", "label", "prediction", "probability", "text")


def load_evaluation_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored evaluation reports as one row per run and model; records unreadable runs."""
    scores, bad = reports.evaluation_scores(read_table(spark, tables_dir, RUN_REPORTS))
    folder = dataset_folder(spark, "report_checks", table_path(tables_dir, RUN_REPORTS))
    bad.write.mode("overwrite").parquet(f"{folder}/unreadable_evaluation_reports")
    return scores


def load_best_model_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored best-model reports, latest version per run."""
    return reports.best_models(read_table(spark, tables_dir, RUN_REPORTS))


def load_dataset_stats_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored corpus statistics, latest version per run."""
    return reports.dataset_stats(read_table(spark, tables_dir, RUN_REPORTS))


def load_top_words_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored top-word lists as ranked rows in document order."""
    return reports.top_word_lists(read_table(spark, tables_dir, RUN_REPORTS))


def movie_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, model, movie_id, reviews, errors, error_rate: holdout errors of each model per movie.

    Shows whether a model's mistakes concentrate on a few movies. The join
    to reviews is on doc_id; the per-movie aggregate is partial, so a movie
    holding a large share of the reviews costs one row per task.
    """
    preds = read_table(spark, tables_dir, MODEL_PREDICTIONS).select("run_id", "model", "doc_id", "label", "prediction")
    movies = reviews(spark, tables_dir).where(F.col("movie_id").isNotNull()).select("doc_id", "movie_id")
    per = (preds.join(movies, "doc_id").groupBy("run_id", "model", "movie_id")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.count_if(F.col("label") != F.col("prediction")).alias("errors")))
    return per.withColumn("error_rate", F.col("errors") / F.col("reviews"))


def probability_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, model, scored, roc_auc, brier_score: how well stored probabilities rank reviews, and how far they are off."""
    return ev.probability_quality(read_table(spark, tables_dir, MODEL_PREDICTIONS))


def compare_model_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one model of a run is really better than another, from the reviews that only one of them got right."""
    return ev.compare_pairs(read_table(spark, tables_dir, MODEL_PREDICTIONS))
