"""Documents scored by a masked language model: how well do both sides of each word predict it?

A small network sees two words on each side of a masked position and predicts
the word's number there, first its class and then the number within it. The
most frequent words have numbers of their own; all others share some, and which
of them stands in a place follows from counts: how often each word occurs, and
how often between such neighbours. These counts grow with the corpus and stay
dealt out by word over the cluster; only the network, of fixed size, is
broadcast. A position's own occurrence is left out of the counts, as it is
masked. The sum of the log-probabilities of all positions is the document's
pseudo-likelihood.

Counts and training cover every document: each task trains on its own rows from
a common start, and the results are averaged, weighted by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.tables import stored
from textlens.llm.wordgrid import NON_SPACE, Texts, Words, mix, slices

CLASSES = 32
WORDS = CLASSES * CLASSES
SHARED = 256  # numbers that the rarer words share
OWN = WORDS - SHARED
STATES = 256  # kinds of neighbours that the counts of rarer words tell apart
SIDE = 2
WIDTH, HIDDEN = 8, 24
BATCH = 8192
CHUNK = 1 << 12
PARTS = 256  # arrays that one group adds up at first
UNSEEN = 0.1  # occurrences granted to every word beforehand
PRIOR = 4.0  # weight, in occurrences, of a word's frequency against its counts between such neighbours


@dataclass
class Vocabulary:
    own: np.ndarray  # ids of the words with numbers of their own, sorted
    number: np.ndarray  # their numbers
    occurrences: np.ndarray  # per shared number: how often its words occur
    distinct: np.ndarray  # per shared number: how many words share it


@dataclass
class Model:
    vocabulary: Vocabulary
    network: np.ndarray
    between: np.ndarray  # per shared number and kind of neighbours: occurrences


def _shapes() -> list[tuple[int, ...]]:
    return [(WORDS + 1, WIDTH), (2 * SIDE * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,), (CLASSES, HIDDEN, CLASSES), (CLASSES, CLASSES)]


def _split(flat: np.ndarray) -> list[np.ndarray]:
    out, at = [], 0
    for shape in _shapes():
        size = int(np.prod(shape))
        out.append(flat[at:at + size].reshape(shape))
        at += size
    return out


def start(seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([(rng.normal(size=s) * (0.3 if len(s) > 1 else 0)).astype(np.float32).ravel() for s in _shapes()])


def _ids(words: Words) -> np.ndarray:
    """56-bit word ids; a slot is such an id followed by a byte for the kind of neighbours."""
    return (words.hash >> np.uint64(8)).astype(np.int64)


def _windows(words: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's slot and number, and the numbers around it; places outside the text hold the number ``WORDS``."""
    word = _ids(words)
    number = OWN + word % SHARED
    if len(vocabulary.own):
        at = np.minimum(np.searchsorted(vocabulary.own, word), len(vocabulary.own) - 1)
        number = np.where(vocabulary.own[at] == word, vocabulary.number[at], number)
    around = np.full((len(number), 2 * SIDE), WORDS)
    place = np.arange(len(number)) - words.first[words.row]
    left = words.counts[words.row] - place - 1
    for step in range(1, SIDE + 1):
        around[step:, SIDE - step] = np.where(place[step:] >= step, number[:-step], WORDS)
        around[:-step, SIDE + step - 1] = np.where(left[:-step] >= step, number[step:], WORDS)
    beside = around[:, SIDE - 1] * (WORDS + 1) + around[:, SIDE]
    state = mix(beside.astype(np.uint64) + np.uint64(1)) % np.uint64(STATES)
    return word << 8 | state.astype(np.int64), number, around


def _cells(slot: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Shared number and kind of neighbours of the rarer words, as one number."""
    rare = number >= OWN
    return (number[rare] - OWN) * STATES + (slot[rare] & 255)


def _soft(logits: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place. Logits are cut at 80, so that no sum overflows."""
    np.clip(logits, -80, 80, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], logits.dtype))[:, None]
    return logits


def forward(parts: list[np.ndarray], number: np.ndarray, around: np.ndarray, grads: list[np.ndarray] | None = None) -> np.ndarray:
    """Log-probability of each word given its surroundings; adds mean gradients of its negative to ``grads``."""
    embed, w, b, wc, bc, wm, bm = parts
    order = np.argsort(number.astype(np.int16), kind="stable")  # words of a class lie side by side
    number, around = number[order], around[order]
    x = embed[around].reshape(len(number), -1)
    h = np.tanh(x @ w + b)
    group, member = number // CLASSES, number % CLASSES
    rows = np.arange(len(number))
    edges = np.searchsorted(group, np.arange(CLASSES + 1))
    pc, pm = _soft(h @ wc + bc), np.empty((len(number), CLASSES), h.dtype)
    for c in range(CLASSES):
        own = slice(edges[c], edges[c + 1])
        np.matmul(h[own], wm[c], out=pm[own])
        pm[own] += bm[c]
    _soft(pm)
    out = np.empty(len(number), h.dtype)
    out[order] = np.log(pc[rows, group] + 1e-12) + np.log(pm[rows, member] + 1e-12)
    if grads is not None:
        pc[rows, group] -= 1
        pm[rows, member] -= 1
        pc /= len(number)
        pm /= len(number)
        grads[3] += h.T @ pc
        grads[4] += pc.sum(0)
        dh = pc @ wc.T
        for c in range(CLASSES):
            own = slice(edges[c], edges[c + 1])
            grads[5][c] += h[own].T @ pm[own]
            grads[6][c] += pm[own].sum(0)
            dh[own] += pm[own] @ wm[c].T
        dh *= 1 - h * h
        grads[1] += x.T @ dh
        grads[2] += dh.sum(0)
        dx = (dh @ w.T).reshape(-1, WIDTH)
        flat = around.ravel()
        for k in range(WIDTH):
            grads[0][:, k] += np.bincount(flat, dx[:, k], WORDS + 1)
    return out


class Trainer:
    """Adam over the flat parameters."""

    def __init__(self, flat: np.ndarray, rate: float):
        self.flat, self.rate, self.steps = flat.copy(), rate, 0
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)

    def step(self, number: np.ndarray, around: np.ndarray) -> None:
        grad = np.zeros_like(self.flat)
        forward(_split(self.flat), number, around, _split(grad))
        self.steps += 1
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        scale = np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-7
        self.flat -= self.rate * (self.mean / (1 - 0.9 ** self.steps)) / scale


def _summed(rows: DataFrame, size: int) -> np.ndarray:
    """Element-wise sum of arrays that tasks sent in chunks: first over ``PARTS`` tasks at a time, then over those sums."""
    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(len(group["values"][0].as_py()) // 8)
        for v in group["values"]:
            total += np.frombuffer(v.as_py(), np.float64)
        return pa.table({"chunk": group["chunk"].slice(0, 1), "values": pa.array([total.tobytes()], pa.binary())})

    some = (rows.withColumn("part", F.floor(F.spark_partition_id() / PARTS)).groupBy("chunk", "part")
            .applyInArrow(add, "chunk int, values binary"))
    out = np.zeros(size)
    for r in some.groupBy("chunk").applyInArrow(add, "chunk int, values binary").collect():
        part = np.frombuffer(r["values"], np.float64)
        out[r.chunk * CHUNK:r.chunk * CHUNK + len(part)] = part
    return out


def _chunks(values: np.ndarray) -> pa.RecordBatch:
    parts = [values[i:i + CHUNK].tobytes() for i in range(0, len(values), CHUNK)]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), pa.array(parts, pa.binary())], ["chunk", "values"])


def count_words(docs: DataFrame) -> Vocabulary:
    """Numbers for the ``OWN`` most frequent words of all documents; the others share ``SHARED`` numbers by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                word, n = np.unique(_ids(Words(Texts(part.column("_text")), NON_SPACE)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    counts = stored(docs.select("_text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(OWN).collect()
    occurrences, distinct = np.zeros(SHARED), np.zeros(SHARED)
    for r in counts.groupBy((F.col("word") % SHARED).alias("shared")).agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        occurrences[r.shared], distinct[r.shared] = r.n, r.words
    own = np.array([r.word for r in top], np.int64)
    np.subtract.at(occurrences, own % SHARED, [r.n for r in top])
    np.subtract.at(distinct, own % SHARED, 1)
    order = np.argsort(own)
    return Vocabulary(own[order], order, occurrences, distinct)


def learn(docs: DataFrame, text: str = "text", rounds: int = 2, rate: float = 0.01) -> Model:
    """The model of all documents.

    The network is averaged ``rounds`` times; each round trains on its share of
    the documents, so all are used once.
    """
    docs = docs.select(F.col(text).alias("_text")).where("_text is not null")
    vocabulary = count_words(docs)
    context = docs.sparkSession.sparkContext
    shared, flat, between = context.broadcast(vocabulary), start(), np.zeros(SHARED * STATES)
    for turn in range(rounds):
        begin = context.broadcast(flat)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer, seen, cells = Trainer(begin.value, rate), 0, np.zeros(SHARED * STATES)
            for batch in batches:
                for part in slices(batch, "_text"):
                    slot, number, around = _windows(Words(Texts(part.column("_text")), NON_SPACE), shared.value)
                    order = np.random.default_rng(len(number)).permutation(len(number))
                    for low in range(0, len(order), BATCH):
                        some = order[low:low + BATCH]
                        trainer.step(number[some], around[some])
                    seen += len(number)
                    cells += np.bincount(_cells(slot, number), minlength=len(cells))
            yield _chunks(np.concatenate([trainer.flat.astype(np.float64) * seen, [seen], cells]))

        mine = docs.where(F.pmod(F.xxhash64("_text"), F.lit(rounds)) == turn)
        size = len(flat)
        total = _summed(mine.mapInArrow(run, "chunk int, values binary"), size + 1 + len(between))
        between += total[size + 1:]
        if total[size]:
            flat = (total[:size] / total[size]).astype(np.float32)
    return Model(vocabulary, flat, between)


def _rare_words(positions: DataFrame, model: Model) -> DataFrame:
    """Adds ``rare``: the log-probability of each slot's word among those that share its number, given its neighbours.

    Words with numbers of their own are not among them, so none of these words
    has more than one in ``OWN`` of all positions, and no task much more than its share.
    """
    vocabulary = model.vocabulary
    cell = np.arange(SHARED * STATES)
    cells = positions.sparkSession.createDataFrame(pa.table({
        "cell": cell, "n_between": model.between,
        "n_shared": vocabulary.occurrences[cell // STATES], "n_distinct": vocabulary.distinct[cell // STATES]}))
    word = F.shiftrightunsigned("slot", 8)
    seen = F.count(F.when(F.col("n_words").isNull(), 1))
    counted = (positions.repartition(word).withColumn("word", word)
               .withColumn("n_here", seen.over(Window.partitionBy("word", "slot")))
               .withColumn("n_word", seen.over(Window.partitionBy("word")))
               .withColumn("cell", F.col("word") % SHARED * STATES + F.col("slot").bitwiseAND(255)))
    usual = (F.col("n_word") - 1 + UNSEEN) / (F.col("n_shared") - 1 + UNSEEN * F.col("n_distinct"))
    here = (F.col("n_here") - 1 + PRIOR * usual) / (F.col("n_between") - 1 + PRIOR)
    return counted.join(F.broadcast(cells), "cell").withColumn("rare", F.when(F.col("n_words").isNull(), F.log(here)))


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", model: Model | None = None) -> DataFrame:
    """Per row: ``key``, ``n_words``, ``log_likelihood`` (sum over its words) and ``score`` (their mean).

    ``model`` must come from ``learn`` on these documents, as it does by default.
    Null, empty and blank texts have no words, likelihood 0 and a null score.
    Keys may be null or repeated; other columns are ignored.
    """
    model = model or learn(docs, text)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.network))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A line for each row, with what the network says, and one for each of its rarer words."""
        vocabulary, flat = shared.value
        parts, names = _split(flat), ["row", "slot", "key", "n_words", "network"]
        for batch in batches:
            for part in slices(batch, "_text"):
                words = Words(Texts(part.column("_text")), NON_SPACE)
                slot, number, around = _windows(words, vocabulary)
                logs = np.zeros(len(number))
                for low in range(0, len(number), BATCH):
                    logs[low:low + BATCH] = forward(parts, number[low:low + BATCH], around[low:low + BATCH])
                row, rare = part.column("row").to_numpy(), number >= OWN
                spread = mix(row.astype(np.uint64)).view(np.int64)  # deals the rows' own lines out evenly
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(spread), part.column("key"), pa.array(words.counts),
                                                  pa.array(np.bincount(words.row, logs, part.num_rows).astype(np.float64))], names)
                n = int(rare.sum())
                yield pa.RecordBatch.from_arrays([pa.array(row[words.row[rare]]), pa.array(slot[rare]), pa.nulls(n, part.column("key").type),
                                                  pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64())], names)

    positions = rows.mapInArrow(run, f"row long, slot long, key {kind}, n_words long, network double")
    return (_rare_words(positions, model).groupBy("row")
            .agg(F.first("key", ignorenulls=True).alias(key), F.max("n_words").alias("n_words"),
                 F.sum(F.coalesce("network", "rare")).alias("log_likelihood"))
            .select(key, "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("score")))
