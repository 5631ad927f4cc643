"""Features: n-gram counts, the TF-IDF vocabulary and weights, pooled word vectors.

Terms are counted and weighted where their document lies, without a shuffle.
The vocabulary is capped by ``max_features``, so it is always broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textlens.functions.text import elements
from textlens.storage import checkpointed, collect_bounded

# Word vectors broadcast to every task take at most this much memory.
BROADCAST_VECTOR_BYTES = 128 << 20
# Shorter tokens are no terms.
MIN_LETTERS = 2
# Documents whose terms are counted at a time.
COUNTED_ROWS = 1_000
# Word vectors that are copied at a time to be added up.
POOLED_TOKENS = 1 << 14
# ``build_vocabulary`` keeps far fewer terms than this.
VOCABULARY_LIMIT = 1_000_000


def _occurrences(tokens: pa.Array, pairs: bool) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row of each term's occurrence, its place among the distinct terms, and these.

    Terms are tokens of at least ``MIN_LETTERS`` letters and, with ``pairs``, every
    two neighbours among them. Pairs are numbers until each is known only once.
    """
    row, found = pc.list_parent_indices(tokens).to_numpy().astype(np.int64), tokens.flatten().dictionary_encode()
    words, place = found.dictionary, found.indices.fill_null(-1).to_numpy().astype(np.int64)
    keep = np.append(pc.utf8_length(words).to_numpy() >= MIN_LETTERS, False)[place]
    row, place, size = row[keep], place[keep], max(len(words), 1)
    code = place
    if pairs:
        near = row[1:] == row[:-1]
        code = np.concatenate([place, (place[:-1] + 1)[near] * size + place[1:][near]])
        row = np.concatenate([row, row[1:][near]])
    found = pa.array(code).dictionary_encode()
    codes = found.dictionary.to_numpy()
    order = np.argsort(codes >= size, kind="stable")  # single words come first
    first, second = np.divmod(codes[order], size)
    single = int(np.count_nonzero(codes < size))
    both = pc.binary_join_element_wise(words.take(pa.array(first[single:] - 1)), words.take(pa.array(second[single:])), " ")
    return row, np.argsort(order)[found.indices.to_numpy()], pa.concat_arrays([words.take(pa.array(second[:single])), both])


class _Terms:
    """A vocabulary's terms as numbers: texts are searched for them without a string for any pair of words."""

    def __init__(self, terms: list[str], pairs: bool):
        split = [t.split(" ", 1) for t in terms]
        self.words = sorted({w for parts in split for w in parts if len(w) >= MIN_LETTERS})
        number = {w: i for i, w in enumerate(self.words)}
        code = np.full(len(terms), -1, np.int64)  # a word's number, or that of a pair beyond all words
        for i, parts in enumerate(split):
            if all(w in number for w in parts) and (pairs or len(parts) == 1):
                code[i] = number[parts[0]] if len(parts) == 1 else (number[parts[0]] + 1) * len(number) + number[parts[1]]
        self.place = np.argsort(code, kind="stable")[np.count_nonzero(code < 0):]
        self.codes, self.pairs = code[self.place], pairs

    def find(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The row and the place in the vocabulary of each occurrence of a term."""
        row, found = pc.list_parent_indices(tokens).to_numpy().astype(np.int64), tokens.flatten().dictionary_encode()
        long = pc.utf8_length(found.dictionary).to_numpy() >= MIN_LETTERS
        number = pc.index_in(found.dictionary, pa.array(self.words, pa.string())).fill_null(-1).to_numpy().astype(np.int64)
        place = found.indices.fill_null(-1).to_numpy()
        keep = np.append(long, False)[place]
        row, word = row[keep], number[place[keep]]
        code = word
        if self.pairs:
            near = (row[1:] == row[:-1]) & (word[1:] >= 0) & (word[:-1] >= 0)
            code = np.concatenate([word, (word[:-1][near] + 1) * len(self.words) + word[1:][near]])
            row = np.concatenate([row, row[1:][near]])
        if not len(self.codes):
            return row[:0], code[:0]
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        hit = self.codes[at] == code
        return row[hit], self.place[at[hit]]


def ngram_counts(docs: DataFrame, key: str = "doc_id", keep: tuple[str, ...] = (), pairs: bool = True) -> DataFrame:
    """One row per (key, term) occurring in the row's tokens, with ``tf``; ``key`` tells the rows apart.

    A document lies in one row, so its terms are counted there and never shuffled or spilled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, COUNTED_ROWS):
                part = batch.slice(low, COUNTED_ROWS)
                row, term, names = _occurrences(part["tokens"], pairs)
                cell, tf = np.unique(row * max(len(names), 1) + term, return_counts=True)
                row, term = np.divmod(cell, max(len(names), 1))
                yield pa.RecordBatch.from_arrays([*[c.take(pa.array(row)) for c in part.columns[:-1]], names.take(pa.array(term)), pa.array(tf, pa.int64())],
                                                 [key, *keep, "term", "tf"])

    rows = docs.select(key, *keep, "tokens")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:-1], T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))


def term_totals(docs: DataFrame, pairs: bool = True) -> DataFrame:
    """term, df, cf: in how many rows each term occurs, and how often. Terms are counted in each batch of rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, term, names = _occurrences(batch["tokens"], pairs)
            once = np.unique(row * max(len(names), 1) + term, return_counts=True)[0] % max(len(names), 1)  # sorts, which is much faster than hashing
            yield pa.RecordBatch.from_arrays([names, *[pa.array(np.bincount(t, minlength=len(names)), pa.int64()) for t in (once, term)]], ["term", "df", "cf"])

    return docs.select("tokens").mapInArrow(run, "term string, df long, cf long").groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf"))


def fit_vocabulary(docs: DataFrame, n_docs: int, pairs: bool = True) -> DataFrame:
    """``build_vocabulary`` for the terms of the rows' tokens."""
    return _vocabulary(term_totals(docs, pairs), n_docs)


def build_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 5, max_df: float = 0.95,
                     max_features: int = 10_000) -> DataFrame:
    """term_id, term, df, cf, idf: the fitted TF-IDF vocabulary.

    Keeps terms with min_df <= df <= max_df * n, then the ``max_features``
    largest by total count (ties by term), numbered in term order.
    idf = ln((1 + n) / (1 + df)) + 1.
    """
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))
    return _vocabulary(stats, n_docs, min_df, max_df, max_features)


def _vocabulary(stats: DataFrame, n_docs: int, min_df: int = 5, max_df: float = 0.95, max_features: int = 10_000) -> DataFrame:
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(max_features)
    w = Window.orderBy("term")
    vocab = top.select((F.row_number().over(w) - 1).cast("int").alias("term_id"), "term", "df", "cf",
                       (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
                       .alias("idf"))
    return vocab


def tfidf(counts: DataFrame, vocab: DataFrame, key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """key, term_id, weight: sublinear TF times IDF, L2-normalised per document.

    Terms outside the vocabulary are ignored; a document without any term has
    no rows and stands for a zero vector.
    """
    v = F.broadcast(vocab.select("term", "term_id", "idf"))
    raw = (counts.join(v, "term")
           .select(key, *keep, "term_id", ((F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, *keep, "term_id", (F.col("raw") / norm).alias("weight"))


def weight_lists(docs: DataFrame, vocab: DataFrame, key: str = "doc_id", keep: tuple[str, ...] = (),
                 pairs: bool = True) -> DataFrame:
    """key, ``keep`` columns, ``term_ids`` and ``weights``: the rows of ``tfidf`` as two lists per document.

    Each document's terms are looked up where it lies, so neither its n-grams nor
    its weights are shuffled. Documents without any known term have empty lists.
    """
    known = sorted(collect_bounded(vocab.select("term", "term_id", "idf"), VOCABULARY_LIMIT, "vocabulary"))
    terms = _Terms([r["term"] for r in known], pairs)
    model = docs.sparkSession.sparkContext.broadcast(
        (terms, np.array([r["term_id"] for r in known], np.int64), np.array([r["idf"] for r in known], float)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, ids, idf = model.value
        by_id = np.zeros(ids.max(initial=-1) + 1)
        by_id[ids] = idf
        for batch in batches:
            row, place = terms.find(batch.columns[-1])
            cell, tf = np.unique(row * len(by_id) + ids[place], return_counts=True)
            row, term = np.divmod(cell, max(len(by_id), 1))
            raw = (1.0 + np.log(tf)) * by_id[term]
            norm = np.sqrt(np.bincount(row, raw * raw, batch.num_rows))
            first = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(first, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(first, pa.array(raw / norm[row], pa.float64()))], [key, *keep, "term_ids", "weights"])

    rows = docs.select(key, *keep, "tokens")
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("term_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema)


def weight_rows(lists: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns, term_id, weight: one row per entry of ``weight_lists``."""
    entry = F.explode(F.arrays_zip("term_ids", "weights")).alias("e")
    return lists.select(*keep, entry).select(*keep, F.col("e.term_ids").alias("term_id"), F.col("e.weights").alias("weight"))


_VECTOR_JSON = T.StructType([T.StructField("v", VectorUDT())])


def list_vectors(lists: DataFrame, size: int, *keep: str) -> DataFrame:
    """``keep`` columns and ``features``, the sparse ML vector of each row of ``weight_lists``."""
    return lists.select(*keep, _sparse_vector(F.col("term_ids"), F.col("weights"), size))


def _sparse_vector(indices: Column, values: Column, size: int) -> Column:
    """The vector, decoded from its JSON form inside the JVM."""
    vec = F.struct(F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                            indices.alias("indices"), values.alias("values")).alias("v"))
    return F.from_json(F.to_json(vec), _VECTOR_JSON)["v"].alias("features")


def document_vectors(docs: DataFrame, vectors: DataFrame, dim: int, key: str = "doc_id",
                     keep: tuple[str, ...] = (), word: str = "word", vec: str = "vec") -> DataFrame:
    """key, ``keep`` columns, ``features``: the mean vector of each row's known tokens.

    Repeats count; unknown tokens are skipped and not counted; rows with no
    known token get ``dim`` zeros. Vectors are broadcast and added up where the
    document lies. If those of all words that occur don't fit a broadcast, the
    most frequent words' do, and only the others are dealt out by word.
    """
    table = vectors.select(F.col(word).alias("token"), F.col(vec).cast("array<double>").alias("_v"))
    limit = BROADCAST_VECTOR_BYTES // (8 * max(dim, 1))
    docs = docs.select(key, *keep, "tokens")
    rest = F.lit(None).cast("array<double>").alias("_sum"), F.lit(0).cast("long").alias("_n")
    if vectors.count() > limit:
        docs = checkpointed(docs)
        tokens = elements(docs, "tokens", "token", key)
        table = checkpointed(table.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_uses")), "token"))
        if table.count() > limit:
            common = checkpointed(table.orderBy(F.desc("_uses"), "token").limit(limit))
            rare = table.join(F.broadcast(common.select("token")), "token", "left_anti")
            sums = tokens.join(rare, "token").groupBy(key).agg(
                vector_to_array(Summarizer.sum(array_to_vector("_v"))).alias("_sum"), F.count(F.lit(1)).alias("_n"))
            docs, table, rest = docs.join(sums, key, "left"), common, ("_sum", F.coalesce("_n", F.lit(0)).alias("_n"))
    return _mean_vectors(docs.select(key, *keep, "tokens", *rest), table.select("token", "_v"), dim)


def _mean_vectors(docs: DataFrame, table: DataFrame, dim: int) -> DataFrame:
    """The mean over the tokens found in ``table`` and ``_n`` others, whose vectors add up to ``_sum``."""
    known = table.toArrow().combine_chunks()
    matrix = known["_v"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
    model = docs.sparkSession.sparkContext.broadcast((known["token"].to_pylist(), matrix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vectors = model.value
        words = pa.array(words, pa.string())
        for batch in batches:
            place = pc.index_in(batch["tokens"].flatten(), words, skip_nulls=True)
            row = pc.list_parent_indices(batch["tokens"]).to_numpy()[place.is_valid().to_numpy(zero_copy_only=False)]
            place = place.drop_null().to_numpy()
            total, added = np.zeros((batch.num_rows, dim)), batch["_sum"]
            total[added.is_valid().to_numpy(zero_copy_only=False)] = added.flatten().to_numpy().reshape(-1, dim)
            for low in range(0, len(row), POOLED_TOKENS):
                part = row[low:low + POOLED_TOKENS]
                first = np.flatnonzero(np.diff(part, prepend=-1))
                total[part[first]] += np.add.reduceat(vectors[place[low:low + POOLED_TOKENS]], first)
            count = np.bincount(row, minlength=batch.num_rows) + batch["_n"].to_numpy()
            mean = pa.array((total / np.maximum(count, 1)[:, None]).ravel())
            offsets = pa.array(np.arange(batch.num_rows + 1) * dim, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], pa.ListArray.from_arrays(offsets, mean)], [*batch.schema.names[:-3], "features"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields[:-3], T.StructField("features", T.ArrayType(T.DoubleType()))]))


def vector_dimension(vectors: DataFrame, vec: str = "vec") -> int:
    """Length of the stored word vectors (all have the same length)."""
    row = collect_bounded(vectors.select(F.size(vec).alias("d")).limit(1), 1, "vector sample")
    return int(row[0]["d"]) if row else 0
