"""A stored corpus of prepared reviews that follows its source from delivery to delivery.

Preparing a text costs far more than reading its tokens back, so a delivery is
first compared with what is stored, and only new and changed reviews are
prepared. The comparison moves ids and digests, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens.operators import text_prep
from textlens.sources.bundles import find_bundle, save_bundle, table_writer
from textlens.sources.tables import Dictionaries
from textlens.storage import checkpointed

STATE = ("split", "label", "text_digest")
STORED = "doc_id long, split string, label int, text_digest string, clean_text string, tokens array<string>"
PREPARED = ("doc_id", "split", "label", "clean_text", "tokens")


def dictionary_digest(dicts: Dictionaries) -> str:
    """Equal for equal stop words, lemmas and exceptions, in whatever order they are stored."""
    tables = (dicts.stop, dicts.lexicon, dicts.exceptions)
    sums = [t.distinct().agg(F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)")).alias("digest")) for t in tables]
    return " ".join(str(r.digest) for s in sums for r in s.collect())


def compare(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """doc_id and change: added, removed, changed or unchanged. Nulls equal each other."""
    old, new = (df.select("doc_id", F.struct(*STATE).alias(name)) for df, name in ((stored, "old"), (delivered, "new")))
    same = reduce(lambda a, b: a & b, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in STATE))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(same, "unchanged").otherwise("changed"))
    return old.join(new, "doc_id", "full").select("doc_id", change.alias("change"))


def refresh(spark: SparkSession, root: str, reviews: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Bring the corpus stored under ``root`` up to date with ``reviews`` (doc_id, split, label, text).

    Returns doc_id, change, split, label, clean_text and tokens for every review
    that is stored now or was before; removed ones have nulls. The first delivery
    is all added. Ids must be unique and not null. With other dictionaries than
    last time, unchanged reviews are prepared again too.

    The new corpus becomes current once it is written whole, so a run that stops
    halfway leaves the old one in use.
    """
    delivered = reviews.select("doc_id", "split", "label", "text", F.sha2("text", 256).alias("text_digest"))
    before, rules = find_bundle(spark, root), dictionary_digest(dicts)
    stored = before.table("reviews") if before else spark.createDataFrame([], STORED)
    changes = checkpointed(compare(stored, delivered))
    stale = ("added", "changed") if before is None or before.note == rules else ("added", "changed", "unchanged")
    to_prepare = text_prep.spread(delivered, "doc_id").join(changes.where(F.col("change").isin(*stale)), "doc_id", "left_semi")
    tokens = text_prep.lemma_tokens("text", text_prep.stop_list(dicts.stop), dicts)
    prepared = (to_prepare.select("doc_id", *STATE, tokens.alias("tokens"))
                .select("doc_id", *STATE, F.array_join("tokens", " ").alias("clean_text"), "tokens"))
    if "unchanged" not in stale:
        prepared = prepared.unionByName(stored.join(changes.where("change = 'unchanged'"), "doc_id", "left_semi"))
    parts = {"reviews": table_writer(prepared), "changes": table_writer(changes)}
    saved = save_bundle(spark, root, parts, note=rules)
    return (saved.table("changes").join(saved.table("reviews"), "doc_id", "left")
            .select("doc_id", "change", *PREPARED[1:]))


def prepared_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus: doc_id, split, label, clean_text and tokens of each review."""
    found = find_bundle(spark, root)
    if found is None:
        raise ValueError(f"no prepared corpus under {root}")
    return found.table("reviews").select(*PREPARED)
