"""Training jobs: TF-IDF features, naive Bayes, linear models, forest, word vectors.

Every job fits on the training rows of the stratified split and evaluates on
its test rows. The prepared corpus, the vocabulary and the TF-IDF weights are
checkpointed once per job, because every model reads them several times.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.functions import array_to_vector

from textlens.operators import corpus, evaluation, features, linear, models, naive_bayes, scoring, split, text_prep
from textlens.operators import sketches, word2vec
from textlens.plans import corpus_jobs, text_jobs
from textlens.sources import bundles, reports
from textlens.sources import models as model_io
from textlens.sources.tables import WORD_VECTORS, Dictionaries, read_table, reviews, table_path
from textlens.storage import checkpointed, dataset_folder


class TrainingData:
    """The labelled corpus of one tables folder, split, tokenised and featurised."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.dicts = Dictionaries.load(spark, tables_dir)
        self.models_dir = dataset_folder(spark, "models", table_path(tables_dir, "review_splits"))

    @cached_property
    def split(self) -> DataFrame:
        """doc_id, label, subset, rank of every labelled review."""
        labelled = corpus.labelled(reviews(self.spark, self.tables_dir)).select("doc_id", "label")
        return checkpointed(split.stratified_split(labelled))

    @cached_property
    def docs(self) -> DataFrame:
        """doc_id, label, subset, tokens of every labelled review."""
        labelled = corpus.labelled(reviews(self.spark, self.tables_dir)).select("doc_id", "label", "text")
        prepared = text_prep.preprocess(split.with_subset(labelled), self.dicts, keep=("label", "subset"))
        return checkpointed(prepared.select("doc_id", "label", "subset", "tokens"))

    def rows(self, subset: str) -> DataFrame:
        return self.docs.where(F.col("subset") == subset)

    @cached_property
    def class_rows(self) -> DataFrame:
        """label, n: training rows per label, empty documents included."""
        return checkpointed(self.rows("train").groupBy("label").agg(F.count(F.lit(1)).alias("n")))

    @cached_property
    def n_train(self) -> int:
        return int(sum(r["n"] for r in self.class_rows.collect()))

    @cached_property
    def n_test(self) -> int:
        return self.rows("test").count()

    @cached_property
    def counts(self) -> DataFrame:
        """doc_id, label, subset, term, tf. Many times larger than the token lists, so it is never stored."""
        return features.ngram_counts(self.docs, keep=("label", "subset"))

    @cached_property
    def vocab(self) -> DataFrame:
        vocab = checkpointed(features.fit_vocabulary(self.rows("train"), self.n_train))
        if vocab.isEmpty():
            raise ValueError("empty vocabulary: no term passes the document-frequency cuts")
        return vocab

    @cached_property
    def vocab_size(self) -> int:
        return self.vocab.count()

    @cached_property
    def weight_lists(self) -> DataFrame:
        """doc_id, label, subset, term_ids, weights of every labelled review."""
        return checkpointed(features.weight_lists(self.docs, self.vocab, keep=("label", "subset")))

    @property
    def weights(self) -> DataFrame:
        """doc_id, label, subset, term_id, weight of every labelled review."""
        return features.weight_rows(self.weight_lists, "doc_id", "label", "subset")

    def weights_of(self, subset: str) -> DataFrame:
        return features.weight_rows(self.weight_lists.where(F.col("subset") == subset), "doc_id", "label", "subset")

    def vectors(self, subset: str) -> DataFrame:
        """doc_id, label, features (sparse) of one subset; empty rows are zero vectors."""
        return features.list_vectors(self.weight_lists.where(F.col("subset") == subset), self.vocab_size, "doc_id", "label")

    @cached_property
    def naive_bayes(self) -> DataFrame:
        return checkpointed(naive_bayes.fit(self.weights_of("train"), self.vocab, self.class_rows))

    @cached_property
    def naive_bayes_linear(self) -> DataFrame:
        return checkpointed(naive_bayes.linear_weights(self.naive_bayes, self.vocab))

    def score_linear(self, model: DataFrame, subset: str = "test") -> DataFrame:
        """doc_id, label, margin, probability, prediction, confidence for one subset."""
        lists = self.weight_lists.where(F.col("subset") == subset)
        return scoring.with_probability(scoring.list_margins(lists, model, "doc_id", "label"))


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, term, tf: unigram and bigram counts of every review."""
    prepared = text_prep.preprocess(reviews(spark, tables_dir), Dictionaries.load(spark, tables_dir))
    return features.ngram_counts(prepared).select("doc_id", "term", "tf")


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term_id, term, df, cf, idf fitted on the training rows; saved for scoring."""
    data = TrainingData(spark, tables_dir)
    model_io.save_table(data.vocab, data.models_dir, "vocabulary")
    return data.vocab


def tfidf_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, term_id, weight of every labelled review."""
    return TrainingData(spark, tables_dir).weights.select("doc_id", "term_id", "weight")


def naive_bayes_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label, term_id, term, theta, log_prior of the fitted naive Bayes model."""
    return TrainingData(spark, tables_dir).naive_bayes


def naive_bayes_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, label, prediction, probability, confidence of every test review."""
    data = TrainingData(spark, tables_dir)
    return data.score_linear(data.naive_bayes_linear).select(
        "doc_id", "label", "prediction", "probability", "confidence")


def naive_bayes_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: train_rows, test_rows and the four rounded weighted scores of naive Bayes."""
    data = TrainingData(spark, tables_dir)
    scored = data.score_linear(data.naive_bayes_linear)
    counts = evaluation.confusion_counts(scored, by=())
    return evaluation.scores(counts, by=()).select(
        F.lit(data.n_train).cast("bigint").alias("train_rows"), F.lit(data.n_test).cast("bigint").alias("test_rows"),
        "accuracy", "precision", "recall", "f1_score")


def naive_bayes_linear_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term_id, term, idf, coef, intercept; saved as the tfidf_naive_bayes model."""
    data = TrainingData(spark, tables_dir)
    model_io.save_weights(data.naive_bayes_linear, data.models_dir, "tfidf_naive_bayes")
    return data.naive_bayes_linear


def explain_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, rank, term, impact, abs_impact: the ten strongest naive Bayes terms per test review."""
    data = TrainingData(spark, tables_dir)
    return scoring.explain_terms(data.weights_of("test"), data.naive_bayes_linear)


# ---------------------------------------------------------------- fitted models

class ModelRun(TrainingData):
    """TrainingData plus the fitted classifiers of both feature sets."""

    @cached_property
    def folds(self) -> DataFrame:
        return split.calibration_folds(self.split).select("doc_id", "fold")

    @cached_property
    def train_vectors(self) -> DataFrame:
        return checkpointed(self.vectors("train").join(self.folds, "doc_id"))

    @cached_property
    def test_vectors(self) -> DataFrame:
        return checkpointed(self.vectors("test"))

    @cached_property
    def logistic(self) -> DataFrame:
        """Coefficient table of the TF-IDF logistic regression."""
        coef, b = linear.fit_logistic(self.train_vectors, self.n_train)
        return checkpointed(models.coefficient_table(self.spark, self.vocab, coef, b))

    @cached_property
    def svm(self) -> DataFrame:
        """Coefficient table of the TF-IDF squared-hinge SVM fitted on all training rows."""
        coef, b = linear.fit_squared_hinge_svm(linear.svm_rows(self.train_vectors), self.vocab_size)
        return checkpointed(models.coefficient_table(self.spark, self.vocab, coef, b))

    def calibrated_svm_scores(self, warm_start: bool = False) -> DataFrame:
        """Test scores of the calibrated SVM; ``warm_start`` starts each fold from the full-data SVM."""
        start = None
        if warm_start:
            rows = self.svm.orderBy("term_id").select("coef", "intercept").collect()
            start = np.array([r["coef"] for r in rows] + [rows[0]["intercept"]])
        self.svm_folds: list = []
        return models.calibrated_svm(self.train_vectors, self.test_vectors, self.vocab_size,
                                     start=start, fold_models=self.svm_folds)

    def forest(self):
        return models.random_forest(self.train_vectors, self.test_vectors)

    # Word2Vec features
    @cached_property
    def word2vec(self):
        return word2vec.fit(self.rows("train"))

    @cached_property
    def word_vectors(self) -> DataFrame:
        return checkpointed(word2vec.vectors(self.word2vec))

    @cached_property
    def pooled(self) -> DataFrame:
        pooled = features.document_vectors(self.docs, self.word_vectors.withColumnRenamed("vector", "vec"),
                                           word2vec.VECTOR_SIZE, keep=("label", "subset"))
        return checkpointed(pooled.select("doc_id", "label", "subset",
                                          array_to_vector("features").alias("features")))

    @cached_property
    def w2v_train(self) -> DataFrame:
        return checkpointed(self.pooled.where(F.col("subset") == "train").drop("subset").join(self.folds, "doc_id"))

    @cached_property
    def w2v_test(self) -> DataFrame:
        return checkpointed(self.pooled.where(F.col("subset") == "test").drop("subset"))

    def w2v_scores(self) -> dict[str, DataFrame]:
        """Test predictions (doc_id, label, prediction) of the three word-vector models."""
        coef, b = linear.fit_logistic(self.w2v_train, self.n_train)
        lr = scoring.with_probability(models.linear_margins(coef, b, self.w2v_test))
        self.w2v_svm_folds: list = []
        svm = models.calibrated_svm(self.w2v_train, self.w2v_test, word2vec.VECTOR_SIZE,
                                    fold_models=self.w2v_svm_folds)
        rf_model, rf = models.random_forest(self.w2v_train, self.w2v_test)
        self.w2v_forest_model = rf_model
        self.w2v_linear = (coef, b)
        return {"Word2Vec + Logistic Regression": lr, "Word2Vec + SVM": svm, "Word2Vec + Random Forest": rf}


def _score_rows(scores: dict[str, DataFrame]) -> DataFrame:
    """model, model_order and the four rounded scores for each named prediction table."""
    parts = [s.select(F.lit(name).alias("model"), "label", "prediction") for name, s in scores.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    board = evaluation.leaderboard(evaluation.confusion_counts(union, by=("model",)), by=("model",))
    return board.select("model", "model_order", "accuracy", "precision", "recall", "f1_score")


def logistic_regression_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term_id, term, coef, intercept of the TF-IDF logistic regression; saved for scoring."""
    run = ModelRun(spark, tables_dir)
    model_io.save_weights(run.logistic, run.models_dir, "tfidf_logistic_regression")
    return run.logistic.select("term_id", "term", "coef", "intercept")


def logistic_regression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, label, margin, probability, prediction, confidence of every test review."""
    run = ModelRun(spark, tables_dir)
    return run.score_linear(run.logistic).select("doc_id", "label", "margin", "probability", "prediction", "confidence")


def linear_svm_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """term_id, term, coef, intercept of the squared-hinge SVM on all training rows."""
    run = ModelRun(spark, tables_dir)
    model_io.save_weights(run.svm, run.models_dir, "tfidf_svm")
    return run.svm.select("term_id", "term", "coef", "intercept")


def calibrated_svm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, label, probability, prediction of the 3-fold calibrated SVM on the test rows."""
    return ModelRun(spark, tables_dir).calibrated_svm_scores()


def random_forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, label, probability, prediction of the 200-tree forest on the test rows."""
    _, scored = ModelRun(spark, tables_dir).forest()
    return scored


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, features: every review's mean saved word vector."""
    prepared = text_prep.preprocess(reviews(spark, tables_dir), Dictionaries.load(spark, tables_dir))
    vectors = read_table(spark, tables_dir, WORD_VECTORS)
    return features.document_vectors(prepared, vectors, features.vector_dimension(vectors) or word2vec.VECTOR_SIZE)


def train_word2vec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """word, vector: skip-gram vectors of the training tokens; saved with the model bundle."""
    run = ModelRun(spark, tables_dir)
    model_io.save_table(run.word_vectors, run.models_dir, "word_vectors")
    return run.word_vectors


def word2vec_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three word-vector models' scores on the test rows."""
    return _score_rows(ModelRun(spark, tables_dir).w2v_scores())


def approx_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, term, est_df: the 1,000 most widespread training terms from a frequent-items sketch."""
    data = TrainingData(spark, tables_dir)
    pairs = data.counts.where(F.col("subset") == "train").select("doc_id", "term")
    return sketches.approx_document_frequency(pairs, data.n_train)


def train_all_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training run: both feature sets, seven models, reports and saved models.

    Saves the vocabulary, lemma tables, word vectors, each model as
    tfidf_<name> or w2v_<name>, the evaluation, best-model and dataset
    statistics reports and the 500-row sample, and returns the leaderboard.
    """
    run = ModelRun(spark, tables_dir)
    scores: dict[str, DataFrame] = {}
    scores["TF-IDF + Naive Bayes"] = run.score_linear(run.naive_bayes_linear)
    scores["TF-IDF + Logistic Regression"] = run.score_linear(run.logistic)
    scores["TF-IDF + SVM"] = run.calibrated_svm_scores(warm_start=True)
    rf_model, scores["TF-IDF + Random Forest"] = run.forest()
    scores.update(run.w2v_scores())
    predictions = [s.select(F.lit(name).alias("model"), "doc_id", "label", "prediction") for name, s in scores.items()]
    union = predictions[0]
    for p in predictions[1:]:
        union = union.unionByName(p)
    union = checkpointed(union)
    _save_run(run, rf_model, union)
    board = evaluation.leaderboard(evaluation.confusion_counts(union, by=("model",)), by=("model",))
    return board.select("model", "model_order", "accuracy", "precision", "recall", "f1_score")


def runs_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where training runs over these tables keep their models."""
    return dataset_folder(spark, "models", table_path(tables_dir, "review_splits")) + "/runs"


def _save_run(run: "ModelRun", rf_model, predictions: DataFrame) -> None:
    """Save all that the run's models need, as one bundle, then its reports."""
    def weights(model: DataFrame, name: str) -> DataFrame:
        return model.select(F.lit(name).alias("model"), *model_io.WEIGHT_COLUMNS)

    coef, b = run.w2v_linear
    dense = run.spark.createDataFrame([(i, float(c), float(b)) for i, c in enumerate(coef)], "dim int, coef double, intercept double")
    tables = {
        "vocabulary": run.vocab, "lemma_lexicon": run.dicts.lexicon, "lemma_exceptions": run.dicts.exceptions,
        "stop_words": run.dicts.stop, "word_vectors": run.word_vectors,
        "tfidf_naive_bayes": weights(run.naive_bayes_linear, "tfidf_naive_bayes"),
        "tfidf_logistic_regression": weights(run.logistic, "tfidf_logistic_regression"),
        "tfidf_svm": models.fold_table(run.spark, run.svm_folds),
        "w2v_logistic_regression": dense, "w2v_svm": models.fold_table(run.spark, run.w2v_svm_folds),
    }
    forests = {"tfidf_random_forest": rf_model, "w2v_random_forest": run.w2v_forest_model}
    bundles.save_bundle(run.spark, runs_folder(run.spark, run.tables_dir),
                        {name: bundles.table_writer(t) for name, t in tables.items()} | {name: f.save for name, f in forests.items()})
    d = run.models_dir
    with_run = predictions.withColumn("run_id", F.lit(0).cast("bigint"))
    counts = evaluation.confusion_counts(with_run).persist()
    board = evaluation.leaderboard(counts)
    docs = evaluation.evaluation_documents(board, counts, evaluation.classification_report(counts))
    reports.write_json_documents(docs.select("json"), f"{d}/reports/{reports.EVALUATION}")
    best = evaluation.best_models(board).select(F.to_json(F.struct("best_model", "f1_score", "accuracy")).alias("json"))
    reports.write_json_documents(best, f"{d}/reports/{reports.BEST_MODEL}")
    text_jobs.corpus_statistics(run.spark, run.tables_dir)
    corpus_jobs.export_review_sample(run.spark, run.tables_dir)
    counts.unpersist()
