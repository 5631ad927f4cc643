"""Language of each document, and of each stretch inside it.

A word's script narrows the languages it can belong to. Its character trigrams
then give a log-likelihood per language, and a Viterbi pass over the words with
a penalty for each switch labels whole stretches instead of single words. The
trigram table is learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.llm.wordgrid import WORD_BYTES, Texts, Words, mix, slices
from textlens.storage import collect_bounded

UNDETERMINED = "und"
GRAM_BITS = 16
MAX_LANGUAGES = 500

# First UTF-8 byte of a character beyond ASCII, by script: Latin, Greek, Cyrillic, Armenian and
# Hebrew, Arabic, Indic to Ethiopic, symbols and punctuation, kana and Han, Hangul, the rest.
SCRIPT_BYTES = ((0xC2, 0xCC), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE2, 0xE2),
                (0xE3, 0xE9), (0xEA, 0xED), (0xEE, 0xF4))
_SCRIPT = np.zeros(256, np.uint8)
for _k, (_low, _high) in enumerate(SCRIPT_BYTES):
    _SCRIPT[_low:_high + 1] = _k
_LETTERS = WORD_BYTES.copy()
_LETTERS[0x30:0x3A] = False


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # trigram bucket x language: log-probability
    allowed: np.ndarray  # script x language: whether the language uses the script


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Trigram bucket of every byte of every word (with a blank on both sides), and each word's first one."""
    data = words.texts.data
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    inside = _LETTERS[data]
    lower[~inside] = 0
    before, after = np.roll(lower, 1), np.roll(lower, -1)
    before[words.start], after[words.end - 1] = 0, 0
    grams = (mix((before << np.uint64(16)) | (lower << np.uint64(8)) | after) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)
    first = np.cumsum(words.end - words.start) - (words.end - words.start)
    return grams[inside], first


def _scripts(words: Words) -> np.ndarray:
    """Script of each word: that of its last character outside the Latin range, if any."""
    if not len(words):
        return np.zeros(0, np.int64)
    return np.maximum.reduceat(_SCRIPT[words.texts.data[_LETTERS[words.texts.data]]],
                               np.cumsum(words.end - words.start) - (words.end - words.start)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    per_language: int = 2000, smoothing: float = 0.5) -> LanguageModel:
    """Count trigrams in about ``per_language`` labelled documents of each language, chosen by a hash of the key.

    Rows without text or language are left out. A model without any labelled row knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sizes = {r.lang: r["count"] for r in collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "the set of languages")}
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros((len(SCRIPT_BYTES), 0), bool))
    languages = sorted(sizes)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(per_language / sizes[name])).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_003)) / 1_000_003.0 < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), (1 << GRAM_BITS) + len(SCRIPT_BYTES)), np.int64)
        number = {name: i for i, name in enumerate(languages)}
        for batch in batches:
            for part in slices(batch):
                words = Words(Texts(part.column("text")), _LETTERS)
                buckets, first = _grams(words)
                of_row = np.array([number[x] for x in part.column("lang").to_pylist()])
                of_word = of_row[words.row]
                of_gram = np.repeat(of_word, words.end - words.start)
                np.add.at(grams, (of_gram, buckets), 1)
                np.add.at(grams, (of_word, _scripts(words) + (1 << GRAM_BITS)), 1)
        lang_id, bucket = np.nonzero(grams)
        yield pa.RecordBatch.from_arrays([pa.array(lang_id), pa.array(bucket), pa.array(grams[lang_id, bucket])], ["l", "b", "n"])

    counts = (sample.mapInArrow(count, "l long, b long, n long").groupBy("l", "b").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((len(languages), (1 << GRAM_BITS) + len(SCRIPT_BYTES)))
    table[counts["l"], counts["b"]] = counts["n"]
    grams, scripts = table[:, :1 << GRAM_BITS].T, table[:, 1 << GRAM_BITS:].T
    scores = np.log((grams + smoothing) / (grams.sum(0) + smoothing * len(grams)))
    allowed = scripts > 0.001 * np.maximum(scripts.sum(0), 1)
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, scores.astype(np.float32), allowed)


def viterbi(emit: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of each word for every row at once; ``emit`` is word x label, ``first`` the rows' first words."""
    n, k = emit.shape
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    back = np.zeros((n, k), np.uint16 if k > 256 else np.uint8)
    labels = np.zeros(n, np.int64)
    if not n:
        return labels
    active = np.searchsorted(-length, -np.arange(length[0]) - 1, side="right")  # rows that have a word at this place
    best = emit[begin[:active[0]]].copy()
    last = np.zeros(len(length), np.int64)
    for t in range(1, length[0]):
        m = active[t]
        if m < len(best):
            last[m:len(best)] = best[m:].argmax(1)
            best = best[:m]
        top = best.argmax(1)
        jump = best[np.arange(m), top][:, None] - penalty
        stay = best >= jump
        at = begin[:m] + t
        back[at] = np.where(stay, np.arange(k), top[:, None])
        best = np.where(stay, best, jump) + emit[at]
    last[:len(best)] = best.argmax(1)
    state = last
    for t in range(length[0] - 1, -1, -1):
        m = active[t]
        at = begin[:m] + t
        labels[at] = state[:m]
        if t:
            state[:m] = back[at, state[:m]]
    return labels


def _label(part: pa.RecordBatch, model: LanguageModel, penalty: float) -> list[pa.Array]:
    texts = Texts(part.column("_text"))
    words = Words(texts, _LETTERS)
    rows, k = len(texts), len(model.languages)
    buckets, first = _grams(words)
    emit = np.zeros((len(words), k), np.float32)
    if len(words):
        for j in range(k):
            emit[:, j] = np.add.reduceat(model.scores[buckets, j], first)
        emit[~model.allowed[_scripts(words)]] -= 1e4
    labels = viterbi(emit, words.first, penalty)
    weight = np.bincount(words.row * k + labels, words.end - words.start, rows * k).reshape(rows, k)
    best = weight.argmax(1)
    share = weight.max(1) / np.maximum(weight.sum(1), 1)
    total = np.zeros((rows, k))
    np.add.at(total, words.row, emit)
    total -= total.max(1, keepdims=True)
    sure = np.exp(total[np.arange(rows), best]) / np.exp(total).sum(1)
    names = np.array([*model.languages, UNDETERMINED], object)
    score = share * np.maximum(sure, 1 / k) ** 0.1

    # runs of one label, in characters of the text
    new = np.ones(len(words), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (words.row[1:] != words.row[:-1])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(words)) - 1 if len(words) else begin
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    base = chars[texts.offsets[:-1]][words.row[begin]]
    ascii_letters = np.concatenate([[0], np.cumsum(_LETTERS[texts.data] & (texts.data < 0x80))])
    unsure = np.flatnonzero(ascii_letters[texts.offsets[1:]] == ascii_letters[texts.offsets[:-1]])
    for i in unsure:  # no ASCII letter: what lies beyond ASCII may be signs only
        if not any(c.isalpha() for c in texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")):
            best[i], score[i] = k, 0.0
    spans_of = np.concatenate([[0], np.cumsum(np.bincount(words.row[begin], minlength=rows))]).astype(np.int32)
    spans = pa.ListArray.from_arrays(pa.array(spans_of), pa.StructArray.from_arrays([
        pa.array((chars[words.start[begin]] - base).astype(np.int32)), pa.array((chars[words.end[end]] - base).astype(np.int32)),
        pa.array(names[labels[begin]], pa.string())], ["start", "end", "lang"]))
    return [pa.array(names[best], pa.string()), pa.array(score), spans]


def label_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
                    switch_penalty: float = 25.0, keep_text: bool = False) -> DataFrame:
    """Per row: ``key``, ``lang_pred``, ``score`` and ``spans`` (start, end, lang in characters), and ``text`` if it is to be kept.

    The prediction is the language that holds most letters. The score is its
    share of them, lowered where the languages are hard to tell apart. A null
    text or one without letters is ``und`` with score 0, and so is every text if
    the model knows no language. Rows are independent:
    repeated rows repeat in the result, and other columns are ignored.
    """
    if not model.languages:
        none = F.array().cast("array<struct<start:int,end:int,lang:string>>")
        return docs.select(key, *[text] * keep_text, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), none.alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part.column("key"), *[part.column("_text")] * keep_text, *_label(part, shared.value, switch_penalty)],
                                                 ["key", *["_text"] * keep_text, "lang_pred", "score", "spans"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
            .mapInArrow(run, f"key {kind}, {'_text string, ' * keep_text}lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>")
            .withColumnsRenamed({"key": key, "_text": text}))
