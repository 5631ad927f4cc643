"""A naive Bayes model that keeps learning from texts and labels as they arrive.

The model is a function of sums: weight per label and term, examples per label.
The sums of the reviews it was trained on are stored once; each micro-batch adds
its own, so old reviews are never read again. Vocabulary and IDF stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.functions.text import has_text
from textlens.operators import features, naive_bayes, text_prep
from textlens.operators.inbox import KEY
from textlens.sources.bundles import find_bundle, load_bundle, save_bundle, table_writer
from textlens.sources.models import WEIGHT_COLUMNS
from textlens.sources.tables import Dictionaries
from textlens.streaming.epochs import read_epochs, run_to_end, stream_source, write_epoch

MODEL = "tfidf_naive_bayes_streamed"
SUMS = "label int, term_id int, s double"
EXAMPLES = "label int, n long"


def has_start(spark: SparkSession, root: str) -> bool:
    return find_bundle(spark, f"{root}/start") is not None


def save_start(spark: SparkSession, root: str, weights: DataFrame, vocab: DataFrame, class_rows: DataFrame) -> None:
    """Store what training saw: its vocabulary, the summed ``weights`` and the examples of each label."""
    save_bundle(spark, f"{root}/start", {"vocabulary": table_writer(vocab), "sums": table_writer(naive_bayes.weight_sums(weights)),
                                         "examples": table_writer(class_rows)})


def labelled_requests(spark: SparkSession, texts: str, labels: str, max_files: int | None = None) -> DataFrame:
    """A stream of request_id, text and label: each request once, as soon as both have arrived.

    Either may come first and any time before the other, so Spark's checkpointed
    state keeps all of them; use the RocksDB state store for long streams.
    """
    def arriving(source: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(source).schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(stream_source(spark, source))

    known = arriving(labels).where(F.col("label").isin(0, 1)).select(KEY, "label").dropDuplicates([KEY])
    return arriving(texts).where(has_text("text")).select(KEY, "text").dropDuplicates([KEY]).join(known, KEY)


def learn(spark: SparkSession, root: str, texts: str, labels: str, dicts: Dictionaries, max_files: int | None = None) -> DataFrame:
    """label, term_id, term, theta, log_prior and examples after everything that has arrived.

    ``texts`` and ``labels`` are folders or files of Parquet data. Progress and
    sums lie under ``root``, next to what ``save_start`` stored; the next call
    goes on from there. The model is also saved for scoring.
    """
    start = load_bundle(spark, f"{root}/start", ("vocabulary", "sums", "examples"))
    vocab = start.table("vocabulary")

    def add(batch: DataFrame, epoch: int) -> None:
        docs = text_prep.preprocess(batch.persist(), dicts, key=KEY, keep=("label",)).persist()
        weights = features.tfidf(features.ngram_counts(docs, key=KEY, keep=("label",)), vocab, key=KEY, keep=("label",))
        write_epoch(naive_bayes.weight_sums(weights), f"{root}/sums", epoch)
        write_epoch(docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")), f"{root}/examples", epoch)
        docs.unpersist()
        batch.unpersist()

    run_to_end(spark, labelled_requests(spark, texts, labels, max_files), add, f"{root}/_checkpoints/learn")
    sums, examples = (start.table(name).select(*schema.fieldNames()).union(read_epochs(spark, f"{root}/{name}", schema))
                      for name, schema in (("sums", _schema(spark, SUMS)), ("examples", _schema(spark, EXAMPLES))))
    counted = examples.groupBy("label").agg(F.sum("n").alias("n"))
    added = sums.groupBy("label", "term_id").agg(F.sum("s").alias("s"))
    model = naive_bayes.from_sums(added, vocab, counted).join(F.broadcast(counted.withColumnRenamed("n", "examples")), "label")
    weights = naive_bayes.linear_weights(model, vocab).select(F.lit(MODEL).alias("model"), *WEIGHT_COLUMNS)
    saved = save_bundle(spark, f"{root}/model", {"classes": table_writer(model), "weights": table_writer(weights)})
    return saved.table("classes").select("label", "term_id", "term", "theta", "log_prior", "examples")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema
