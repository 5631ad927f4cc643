"""Benchmark passages in training documents, found with an FM-index per shard of text.

Words outside the benchmark's vocabulary cannot be part of a match, so a shard
keeps only its runs of benchmark words. Their Burrows-Wheeler transform lies in
a wavelet matrix. Backward search counts every benchmark window in the shard at
once, sampled suffix positions locate the occurrences, and overlapping ones
merge into spans to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.wordgrid import WORD_BYTES, Texts, Words, slices

SHARD_BYTES = 8 << 20
WORD_SLICE_BYTES = 1 << 18  # words are found in so much text at a time, which takes some fifty times its size
BLOCK_CHARS = 32 << 20
SAMPLE_EVERY = 8


class Bits:
    """Bits of a sequence, 64 to a word, and how many are set before any place: a fifth of a byte for each bit."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        ones = np.cumsum(np.bitwise_count(self.words), dtype=np.int32)
        self.before = np.concatenate([np.zeros(1, np.int32), ones[:-1]])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below).astype(np.int64)


class FMIndex:
    """FM-index of a sequence of symbols from 1 up; 0 ends each run, and no match crosses it.

    A shard has over a million symbols and each executor several tasks, so all
    that has an entry for every symbol is packed or as narrow as it can be.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.ends = int((symbols == 0).sum())
        order = self._suffixes(symbols)
        transform = symbols[order - 1].astype(np.int32)
        counts = np.bincount(symbols, minlength=2)
        self.first = np.cumsum(counts) - counts
        self.bits, self.zeros = [], []
        level = transform
        for shift in range(max(int(symbols.max()).bit_length(), 1) - 1, -1, -1):
            bit = (level >> shift & 1).astype(bool)
            self.bits.append(Bits(bit))
            self.zeros.append(n - int(bit.sum()))
            level = np.concatenate([level[~bit], level[bit]])
        self.base = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        kept = (order % SAMPLE_EVERY == 0) | (transform == 0)  # a walk never needs to cross the start of a run
        self.sampled = Bits(kept)
        self.position = order[kept]
        self.size = n

    def _suffixes(self, symbols: np.ndarray) -> np.ndarray:
        """Suffix array by doubling; every run end counts as a symbol of its own, so repeats end with their run."""
        n = len(symbols)
        rank = symbols.astype(np.int32) + np.int32(self.ends)
        rank[symbols == 0] = np.arange(self.ends)
        width = 1
        while True:
            key = rank.astype(np.int64)
            key *= max(n, int(rank.max())) + 2
            key[:-width] += rank[width:]
            key[:-width] += 1
            order = np.argsort(key, kind="stable").astype(np.int32)
            key = key[order]
            fresh = np.zeros(n, np.int32)
            np.cumsum(key[1:] != key[:-1], out=fresh[1:])
            rank[order] = fresh
            width *= 2
            if fresh[-1] == n - 1 or width >= n:
                return order

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow each symbol's bits down the wavelet matrix from place ``at``."""
        for k, (bits, zeros) in enumerate(zip(self.bits, self.zeros)):
            bit = symbol >> (len(self.bits) - 1 - k) & 1
            rank = bits.rank(at)
            at = np.where(bit, zeros + rank, at - rank)
        return at

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol in the transform before place ``at``."""
        return self._descend(symbol, at) - self.base[symbol]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of each pattern; patterns are rows of symbols, filled up with zeros. All are read from their last symbol."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for step in range(patterns.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            if not len(live):
                break
            symbol = patterns[live, lengths[live] - 1 - step]
            known = symbol < len(self.first)
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self._rank(symbol, low[live])
            high[live] = self.first[symbol] + self._rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the sequence of each row: walk back to the nearest sampled suffix."""
        rows, out = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            done = self.sampled[rows[open_]] == 1
            out[open_[done]] += self.position[self.sampled.rank(rows[open_[done]])]
            open_ = open_[~done]
            at, symbol = rows[open_], np.zeros(len(open_), np.int64)
            for bits, zeros in zip(self.bits, self.zeros):
                bit, rank = bits[at], bits.rank(at)
                symbol = symbol * 2 + bit
                at = np.where(bit, zeros + rank, at - rank)
            rows[open_] = self.first[symbol] + at - self.base[symbol]
            out[open_] += 1
        return out


@dataclass
class Phrases:
    """A block of benchmark items: its vocabulary and the windows to look for."""

    items: list[str | None]
    vocabulary: np.ndarray  # sorted word hashes
    windows: np.ndarray  # window x word, as vocabulary numbers from 1, filled up with zeros
    lengths: np.ndarray
    item: np.ndarray  # item of each window

    @classmethod
    def of(cls, items: list[str | None], texts: list[str | None], window: int) -> Phrases:
        words = Words(Texts(pa.array(texts, pa.string())), WORD_BYTES)
        vocabulary = np.unique(words.hash)
        ids = np.searchsorted(vocabulary, words.hash) + 1
        lengths = np.minimum(words.counts, window)
        many = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        item = np.repeat(np.arange(len(items)), many)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many) + words.first[:-1][item]
        lengths = lengths[item]
        place = np.arange(window)
        windows = np.where(place < lengths[:, None], ids[np.minimum(begin[:, None] + place, max(len(ids) - 1, 0))], 0) if len(ids) else np.zeros((0, window), int)
        return cls(items, vocabulary, windows, lengths, item)


def _match(hashes: np.ndarray, row: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, set[tuple[int, int]]]:
    """Which words lie in an occurrence of a window, and the (row, item) pairs with one."""
    hit, pairs = np.zeros(len(hashes), bool), set()
    if not len(phrases.windows) or not len(hashes):
        return hit, pairs
    ids = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1).astype(np.int32)
    known = phrases.vocabulary[ids] == hashes
    edge = np.ones(len(hashes), bool)
    edge[1:] = (known[1:] != known[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(edge)
    size = np.diff(np.append(begin, len(hashes)))
    keep = known[begin] & (size >= phrases.lengths.min())
    begin, size = begin[keep], size[keep]
    if not len(begin):
        return hit, pairs
    gap = np.arange(len(begin))
    start = np.cumsum(size) - size + gap  # runs in the indexed sequence, one end sign after each
    shift = np.repeat((begin - start).astype(np.int32), size + 1)  # from a place there to the word here
    word = np.arange(len(shift), dtype=np.int32) + shift
    symbols = ids[np.minimum(word, len(ids) - 1)] + np.int32(1)
    symbols[start + size] = 0
    del ids, known, edge, shift
    index = FMIndex(symbols)
    low, high = index.search(phrases.windows, phrases.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
    at = word[index.locate(rows)]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[found], -1)
    both = np.unique(row[at].astype(np.int64) * len(phrases.items) + phrases.item[found])
    return np.cumsum(cover[:-1]) > 0, {(int(b) // len(phrases.items), int(b) % len(phrases.items)) for b in both}


def _located_words(shard: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Hash, start and end of every word, in bytes from where its text begins, and the number of words of each text."""
    hashes, starts, ends, counts = [], [], [], []
    for part in slices(shard, "_text", WORD_SLICE_BYTES):
        words = Words(Texts(part.column("_text")), WORD_BYTES)
        begin = words.texts.offsets[words.row]
        hashes.append(words.hash)
        starts.append((words.start - begin).astype(np.int32))
        ends.append((words.end - begin).astype(np.int32))
        counts.append(words.counts)
    return tuple(np.concatenate(x) for x in (hashes, starts, ends, counts))


def _blocks(benchmark: DataFrame, item: str, text: str, window: int, block_chars: int) -> list:
    """The benchmark as broadcast blocks of a bounded size; the driver holds one block at a time."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = int(size // block_chars) + 1
    out = []
    for k in range(n):
        block = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        out.append(benchmark.sparkSession.sparkContext.broadcast(Phrases.of([r.item for r in block], [r.text for r in block], window)))
    return out


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                        window: int = 10, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``n_hit``, ``items`` and ``spans`` to remove.

    A word is hit when it lies in an occurrence of ``window`` consecutive words
    of a benchmark text, or of a whole shorter one. Case of A-Z and everything
    between words is ignored. Spans are in characters, end exclusive. Null and
    empty texts have no words; an empty benchmark hits nothing; other columns
    are ignored. A large benchmark is searched in blocks of ``block_chars``.
    """
    blocks = _blocks(benchmark, item, text, window, block_chars)
    kind = docs.schema[key].dataType.simpleString()
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slices(batch, "_text", SHARD_BYTES):
                hashes, start, end, counts = _located_words(shard)
                row = np.repeat(np.arange(shard.num_rows, dtype=np.int32), counts)
                hit, items = np.zeros(len(hashes), bool), [set() for _ in range(shard.num_rows)]
                for block in blocks:
                    more, pairs = _match(hashes, row, block.value)
                    hit |= more
                    for r, i in pairs:
                        items[r].add(block.value.items[i])
                spans = [[] for _ in range(shard.num_rows)]
                edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
                if hit.any():
                    new_row = np.flatnonzero(np.diff(row)) + 1
                    both = new_row[hit[new_row] & hit[new_row - 1]]
                    begins = np.sort(np.concatenate([np.flatnonzero(edge == 1), both]))
                    ends = np.sort(np.concatenate([np.flatnonzero(edge == -1), both]))
                    texts, last = Texts(shard.column("_text")), -1
                    for a, b in zip(begins, ends):
                        if row[a] != last:
                            last = row[a]
                            chars = np.concatenate([[0], np.cumsum((texts.data[texts.offsets[last]:texts.offsets[last + 1]] & 0xC0) != 0x80)])
                        spans[last].append((int(chars[start[a]]), int(chars[end[b - 1]])))
                yield pa.RecordBatch.from_arrays([
                    shard.column(0), pa.array(counts),
                    pa.array(np.bincount(row[hit], minlength=shard.num_rows)),
                    pa.array([sorted(x for x in i if x is not None) for i in items], pa.list_(pa.string())),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], span_type)],
                    ["key", "n_words", "n_hit", "items", "spans"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
            .mapInArrow(run, f"key {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>")
            .withColumnRenamed("key", key))


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the spans; a line break stands where one was."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start,
        lambda s, x: F.struct(x["end"].alias("at"), F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("\n")).alias("out")),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))
