"""Batch scoring of the inbox with saved models, and reports on the scored texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.text import token_preview
from textlens.operators import evaluation, features, inbox as ops, stats, text_prep
from textlens.plans.corpus_jobs import split_reviews
from textlens.sources import models as model_io
from textlens.sources.tables import MODEL_WEIGHTS, Dictionaries, inbox, read_table, table_path
from textlens.storage import checkpointed, collect_bounded, dataset_folder

DEFAULT_MODEL = "tfidf_logistic_regression"
MARGIN_MODEL = "tfidf_svm"


def load_scoring_model(spark: SparkSession, tables_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """term_id, term, idf, coef, intercept of a saved model; fails when it is missing or incomplete."""
    return checkpointed(model_io.validated_weights(read_table(spark, tables_dir, MODEL_WEIGHTS), name))


class ScoredInbox:
    """The distinct requests of an inbox table, prepared and scored with one saved model."""

    def __init__(self, spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL, model: DataFrame | None = None,
                 dicts: Dictionaries | None = None, job: str = "inbox_scores"):
        self.spark = spark
        self.model = model if model is not None else load_scoring_model(spark, tables_dir, model_name)
        self.model_name = model_name
        requests = ops.distinct_requests(inbox(spark, tables_dir))
        self.valid, self.blank = ops.split_blank(requests)
        prepared = ops.prepare(self.valid, dicts or Dictionaries.load(spark, tables_dir))
        self.prepared = checkpointed(prepared)
        self.folder = dataset_folder(spark, job, table_path(tables_dir, "review_inbox"))

    def scored(self, with_probability: bool = True) -> DataFrame:
        return ops.score(self.prepared, self.model, with_probability).select(*ops.SCORED_COLUMNS)

    def write(self, scored: DataFrame) -> DataFrame:
        """Store the quarantine and the scored table keyed by request_id; return the stored rows."""
        self.blank.write.mode("overwrite").parquet(f"{self.folder}/{self.model_name}/quarantine")
        path = f"{self.folder}/{self.model_name}/scored"
        scored.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def score_inbox_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-blank request scored with the saved logistic regression."""
    job = ScoredInbox(spark, tables_dir)
    return job.write(job.scored())


def score_inbox_margin_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-blank request scored with the saved linear SVM; confidence from the margin."""
    job = ScoredInbox(spark, tables_dir, MARGIN_MODEL)
    return job.write(job.scored(with_probability=False))


def explain_inbox_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, rank, term, impact, abs_impact: up to ten strongest model terms per request."""
    job = ScoredInbox(spark, tables_dir)
    return ops.explain(job.prepared, job.model)


def inbox_token_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_id, preview for scored requests that contain no model term."""
    job = ScoredInbox(spark, tables_dir)
    with_terms = ops.term_weights(job.prepared, job.model).select(ops.KEY).distinct()
    return (job.prepared.join(with_terms, ops.KEY, "left_anti")
            .select(ops.KEY, token_preview("tokens").alias("preview")))


def inbox_daily_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """day, sentiment, requests, share, mean_confidence of the scored requests."""
    scored = ScoredInbox(spark, tables_dir).scored()
    daily = (scored.groupBy(ops.utc_day("submitted_at").alias("day"), "sentiment")
             .agg(F.count(F.lit(1)).alias("requests"), F.avg("confidence").alias("mean_confidence")))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("day"))
    return daily.select("day", "sentiment", "requests", share.alias("share"), "mean_confidence")


def inbox_top_words_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sentiment, rank, word, freq: the 30 most frequent tokens per predicted sentiment."""
    job = ScoredInbox(spark, tables_dir)
    scored = ops.score(job.prepared, job.model, keep=("tokens",))
    return stats.rank_top(stats.token_counts(scored, ("sentiment",)), 30, ("sentiment",))


def saved_model_names(weights: DataFrame) -> list[str]:
    """Names of all saved models, each checked to be complete."""
    names = [r["model"] for r in collect_bounded(weights.select("model").distinct(), 10_000, "saved models")]
    for name in names:
        model_io.validated_weights(weights, name)
    return names


def predict_with_each(prepared: DataFrame, weights: DataFrame, names: list[str], key: str) -> DataFrame:
    """model, label, prediction of every prepared text under every saved model.

    All models are scored in one pass: term weights are computed per
    (text, model) against each model's own idf, and a text without terms
    gets its model's intercept.
    """
    counts = features.ngram_counts(prepared, key=key)
    model_terms = F.broadcast(weights.select("model", "term", "idf", "coef"))
    raw = (counts.join(model_terms, "term")
           .select(key, "model", "coef",
                   ((F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key, "model")))
    dots = (raw.select(key, "model", (F.col("raw") / norm * F.col("coef")).alias("c"))
            .groupBy(key, "model").agg(F.sum("c").alias("dot")))
    intercepts = F.broadcast(weights.groupBy("model").agg(F.first("intercept").alias("intercept")))
    grid = prepared.select(key, "label", F.explode(F.array(*[F.lit(n) for n in names])).alias("model"))
    return (grid.join(dots, [key, "model"], "left").join(intercepts, "model")
            .select("model", "label",
                    ((F.col("intercept") + F.coalesce("dot", F.lit(0.0))) > 0).cast("int").alias("prediction")))


def saved_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, test_rows and the four rounded scores of every saved model on the current test rows."""
    weights = checkpointed(read_table(spark, tables_dir, MODEL_WEIGHTS))
    names = saved_model_names(weights)
    test = split_reviews(spark, tables_dir, carry=("text",)).where(F.col("subset") == "test")
    prepared = text_prep.preprocess(test.select("doc_id", "label", "text"), Dictionaries.load(spark, tables_dir),
                                    keep=("label",))
    scored = predict_with_each(prepared, weights, names, "doc_id")
    counts4 = evaluation.confusion_counts(scored, by=("model",))
    board = evaluation.scores(counts4, by=("model",))
    n = (counts4.select("model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows")))
    return board.join(n, "model").select("model", "test_rows", "accuracy", "precision", "recall", "f1_score")
