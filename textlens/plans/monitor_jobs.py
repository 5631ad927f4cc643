"""How saved models do on texts that keep arriving: accuracy, drift, and what drives sentiment per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.text import has_text
from textlens.operators import evaluation, inbox as ops
from textlens.plans.corpus_jobs import split_reviews
from textlens.plans.inbox_jobs import ScoredInbox, load_scoring_model, predict_with_each, saved_model_names
from textlens.sources.tables import INBOX_LABELS, MODEL_WEIGHTS, Dictionaries, inbox, read_table, reviews
from textlens.storage import checkpointed

DRIFT_LIMIT = 3.0
TOP_DRIVERS = 10


def online_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """model, requests and the four rounded scores of every saved model on the incoming texts that readers labelled."""
    weights = checkpointed(read_table(spark, tables_dir, MODEL_WEIGHTS))
    names = saved_model_names(weights)
    labels = read_table(spark, tables_dir, INBOX_LABELS).where(F.col("label").isin(0, 1)).select(ops.KEY, "label").distinct()
    requests, _ = ops.split_blank(ops.distinct_requests(inbox(spark, tables_dir).select(ops.KEY, "text").join(labels, ops.KEY)))
    prepared = checkpointed(ops.prepare(requests, Dictionaries.load(spark, tables_dir), keep=("label",)))
    counts = evaluation.confusion_counts(predict_with_each(prepared, weights, names, ops.KEY), by=("model",))
    requests_of = counts.select("model", (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("requests"))
    models = weights.select("model").distinct()
    return (models.join(requests_of, "model", "left").join(evaluation.scores(counts, by=("model",)), "model", "left")
            .select("model", "requests", "accuracy", "precision", "recall", "f1_score").fillna(0))


def model_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean margin and positive share of incoming texts against the test reviews.

    A z score says how many standard errors a day lies from the baseline; a
    day beyond three, either way, has drifted.
    """
    job = ScoredInbox(spark, tables_dir)
    test = split_reviews(spark, tables_dir, carry=("text",)).where((F.col("subset") == "test") & has_text("text"))
    prepared = checkpointed(ops.prepare(test.select(F.col("doc_id").alias(ops.KEY), "text"), Dictionaries.load(spark, tables_dir), keep=()))
    base = ops.score(prepared, job.model, keep=()).agg(
        F.avg("margin").alias("margin"), F.stddev_pop("margin").alias("spread"), F.avg("prediction").alias("share")).first()
    margin, spread, share = (F.lit(base[c]).cast("double") for c in ("margin", "spread", "share"))
    days = job.scored().groupBy(ops.utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("margin").alias("mean_margin"), F.avg("prediction").alias("positive_share"))
    margin_z = F.try_divide(F.col("mean_margin") - margin, spread / F.sqrt("requests"))
    share_z = F.try_divide(F.col("positive_share") - share, F.sqrt(share * (1 - share) / F.col("requests")))
    beyond = [F.coalesce(F.abs(c) > DRIFT_LIMIT, F.lit(False)) for c in ("margin_z", "share_z")]
    return (days.select("*", margin.alias("baseline_margin"), share.alias("baseline_share"), margin_z.alias("margin_z"), share_z.alias("share_z"))
            .withColumn("drifted", beyond[0] | beyond[1]))


def movie_sentiment_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """movie_id, rank, term, reviews, lift: the terms that set a movie's predicted sentiment apart from all reviews.

    Contributions are summed per movie and term first; the means over all
    reviews come from those sums, so the reviews are scored once.
    """
    model = load_scoring_model(spark, tables_dir)
    texts = reviews(spark, tables_dir).where(has_text("text")).select(F.col("doc_id").alias(ops.KEY), "movie_id", "text")
    prepared = checkpointed(ops.prepare(texts, Dictionaries.load(spark, tables_dir), keep=("movie_id",)))
    parts = (ops.term_weights(prepared, model).join(F.broadcast(model.select("term_id", "coef")), "term_id")
             .join(prepared.select(ops.KEY, "movie_id"), ops.KEY))
    sums = checkpointed(parts.groupBy("movie_id", "term").agg(F.sum(F.col("weight") * F.col("coef")).alias("total"), F.count(F.lit(1)).alias("reviews")))
    overall = sums.groupBy("term").agg((F.sum("total") / F.lit(prepared.count())).alias("usual"))
    sizes = prepared.groupBy("movie_id").agg(F.count(F.lit(1)).alias("size"))
    lifts = (sums.join(sizes, "movie_id").join(F.broadcast(overall), "term")  # one row for each term of the model
             .withColumn("lift", F.col("total") / F.col("size") - F.col("usual")))
    strongest = Window.partitionBy("movie_id").orderBy(F.round(F.abs("lift"), 9).desc(), "term")
    return (lifts.withColumn("rank", F.row_number().over(strongest).cast("int")).where(F.col("rank") <= TOP_DRIVERS)
            .select("movie_id", "rank", "term", "reviews", "lift"))


def next_texts_to_label(spark: SparkSession, tables_dir: str, n: int = 500) -> DataFrame:
    """rank, request_id, text, margin, requests: the incoming texts on which the saved model is least sure.

    Requests with the same cleaned text are one text, and a text of which a reader
    has seen any request is left out. Texts without a term of the model say
    nothing about it and are left out too.
    """
    job = ScoredInbox(spark, tables_dir)
    known = ops.term_weights(job.prepared, job.model).select(ops.KEY).distinct()
    read = read_table(spark, tables_dir, INBOX_LABELS).select(ops.KEY, F.lit(True).alias("read")).distinct()
    texts = (job.scored().join(known, ops.KEY, "left_semi").join(read, ops.KEY, "left").groupBy("clean_text")
             .agg(F.min(F.struct(ops.KEY, "margin")).alias("first"), F.count(F.lit(1)).alias("requests"), F.max("read").alias("read")))
    order = [F.round(F.abs("margin"), 9), F.col(ops.KEY)]
    top = texts.where("read is null").select("first.*", "requests").orderBy(*order).limit(n)
    return (job.valid.select(ops.KEY, "text").join(F.broadcast(top), ops.KEY)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), ops.KEY, "text", "margin", "requests"))
