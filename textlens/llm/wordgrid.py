"""Words of a batch of texts as NumPy arrays, read straight from Arrow's UTF-8 buffer.

Python tasks over billions of words cannot afford a string object per word.
Here a batch stays one byte array; words are (start, end) positions in it with
a 64-bit hash each, and a text is only sliced out where an operator needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20_24).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# a byte's lower-case form for A-Z; other bytes stay
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """256 booleans, true for the bytes in the inclusive ranges."""
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low:high + 1] = True
    return out


# everything but space and tab to carriage return
NON_SPACE = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
# letters and digits of ASCII, and every character beyond ASCII
WORD_BYTES = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


class Texts:
    """A run of rows of one text column: the bytes and where each row's text begins and ends. Null is empty."""

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = column.fill_null("")
        wide = pa.types.is_large_string(column.type)
        n = len(column)
        _, offsets, data = column.buffers()
        self.offsets = np.zeros(n + 1, np.int64)
        if n:
            self.offsets[:] = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1]
        low, high = self.offsets[0], self.offsets[-1]
        self.data = np.frombuffer(data, np.uint8)[low:high] if data is not None and high > low else np.zeros(0, np.uint8)
        self.offsets -= low

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words:
    """Maximal runs of word bytes: ``start``, ``end``, ``row`` and ``hash`` per word, in text order."""

    def __init__(self, texts: Texts, word_bytes: np.ndarray, fold: np.ndarray = FOLD_ASCII):
        data, offsets = texts.data, texts.offsets
        inside = word_bytes[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        first[begins] = inside[begins]
        last[ends] = inside[ends]
        self.texts = texts
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.start, offsets)  # index of each row's first word, and the total
        self.counts = np.diff(self.first)
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.hash = span_hash(fold[data], self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def text(self, i: int) -> bytes:
        return self.texts.data[self.start[i]:self.end[i]].tobytes()


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to the 64-bit hash of each byte span, the same wherever the span lies."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", _BASE, max(n, 1))[:n], out=sums[1:])
    down = _power("down", _INVERSE, n + 1)
    return lambda start, end: mix((sums[end] - sums[start]) * down[start])


def span_hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte span; see ``span_hasher``."""
    return span_hasher(data)(start, end)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``n``-word window and its row; a row of fewer words gives one window of them all."""
    h, size = words.hash, len(words)
    sized = np.minimum(words.counts, n)
    windows = np.where(words.counts > 0, words.counts - sized + 1, 0)
    row = np.repeat(np.arange(len(windows)), windows)
    begin = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[:-1][row]
    out = np.zeros(len(row), np.uint64)
    width = sized[row]
    for k in range(n):
        part = h[np.minimum(begin + k, size - 1)] if size else out
        out = np.where(k < width, mix(out * _BASE + part), out)
    return out, row


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes of text, so memory does not depend on the batch."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    cut = np.cumsum(lengths.astype(np.int64)) // limit
    edges = [0, *(np.flatnonzero(np.diff(cut)) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield batch.slice(low, high - low)
