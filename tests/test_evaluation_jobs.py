"""Evaluation and stored-report jobs against their reference SQL, plus published matrices."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from textlens.operators import evaluation as ev
from textlens.plans import evaluation_jobs as jobs
from textlens.plans import evaluation_sql as sql

CHECKED = [
    ("confusion_matrix", jobs.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    ("model_leaderboard", jobs.model_leaderboard, sql.MODEL_LEADERBOARD_SQL),
    ("classification_report", jobs.classification_report, sql.CLASSIFICATION_REPORT_SQL),
    ("metrics_long", jobs.metrics_long, sql.METRICS_LONG_SQL),
    ("best_model_report", jobs.best_model_report, sql.BEST_MODEL_REPORT_SQL),
    ("best_model_classification_report", jobs.best_model_classification_report,
     sql.BEST_MODEL_CLASSIFICATION_REPORT_SQL),
    ("evaluation_report", jobs.evaluation_report, sql.EVALUATION_REPORT_SQL),
    ("misclassified_reviews", jobs.misclassified_reviews, sql.MISCLASSIFIED_REVIEWS_SQL),
    ("load_evaluation_reports", jobs.load_evaluation_reports, sql.LOAD_EVALUATION_REPORTS_SQL),
    ("load_best_model_reports", jobs.load_best_model_reports, sql.LOAD_BEST_MODEL_REPORTS_SQL),
    ("load_dataset_stats_reports", jobs.load_dataset_stats_reports, sql.LOAD_DATASET_STATS_REPORTS_SQL),
    ("load_top_words_reports", jobs.load_top_words_reports, sql.LOAD_TOP_WORDS_REPORTS_SQL),
    ("movie_error_rates", jobs.movie_error_rates, sql.MOVIE_ERROR_RATES_SQL),
    ("probability_quality", jobs.probability_quality, sql.PROBABILITY_QUALITY_SQL),
]


@pytest.mark.parametrize("name,job,q", CHECKED, ids=[c[0] for c in CHECKED])
def test_matches_reference_sql(spark, odd, duck_odd, name, job, q):
    assert_same_rows(job(spark, odd), duck_odd.execute(q).fetchall())


# Published confusion matrices (tn, fp, fn, tp) with their published scores
# (accuracy, precision, recall, f1), plus an unbalanced case that divides by zero.
PUBLISHED = [
    ("TF-IDF + Naive Bayes", (4289, 711, 587, 4413), (0.8702, 0.8704, 0.8702, 0.8702)),
    ("TF-IDF + Logistic Regression", (4420, 580, 473, 4527), (0.8947, 0.8949, 0.8947, 0.8947)),
    ("TF-IDF + SVM", (4446, 554, 504, 4496), (0.8942, 0.8942, 0.8942, 0.8942)),
    ("TF-IDF + Random Forest", (4169, 831, 650, 4350), (0.8519, 0.8524, 0.8519, 0.8519)),
    ("Word2Vec + Logistic Regression", (4369, 631, 544, 4456), (0.8825, 0.8826, 0.8825, 0.8825)),
    ("Word2Vec + SVM", (4390, 610, 544, 4456), (0.8846, 0.8847, 0.8846, 0.8846)),
    ("Word2Vec + Random Forest", (4135, 865, 686, 4314), (0.8449, 0.8453, 0.8449, 0.8449)),
]


def test_published_scores_and_winner(spark):
    counts = spark.createDataFrame([(1, m, *c) for m, c, _ in PUBLISHED],
                                   "run_id long, model string, tn long, fp long, fn long, tp long")
    board = {r["model"]: r for r in ev.leaderboard(counts).collect()}
    for m, _, want in PUBLISHED:
        r = board[m]
        assert (r["accuracy"], r["precision"], r["recall"], r["f1_score"]) == want
    best = ev.best_models(ev.leaderboard(counts)).collect()[0]
    assert best["best_model"] == "TF-IDF + Logistic Regression" and best["f1_score"] == 0.8947


def test_zero_division_case(spark):
    counts = spark.createDataFrame([(1, "x", 0, 12, 0, 68)], "run_id long, model string, tn long, fp long, fn long, tp long")
    r = ev.leaderboard(counts).collect()[0]
    assert (r["accuracy"], r["precision"], r["recall"], r["f1_score"]) == (0.85, 0.7225, 0.85, 0.7811)
    macro = [x for x in ev.classification_report(counts).collect() if x["row_name"] == "macro avg"][0]
    assert round(macro["f1_score"], 4) == 0.4595
