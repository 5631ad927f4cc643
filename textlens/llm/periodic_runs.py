"""Stretches of words that repeat with a fixed period, as templates, lists and broken generators leave them.

Places to look at come from harmonic grids: a stretch of period p that repeats
three times covers two neighbouring multiples of p at which the word p places
on is the same, so only those grid points can lie in one. How far a stretch then
reaches to both sides is read off a run-length grammar of the texts.

The grammar is made by recompression: blocks of one symbol become one symbol,
then pairs do, in turns, until one symbol is left. Equal stretches are cut alike
everywhere, so two places are compared by whole symbols of growing size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.wordgrid import NON_SPACE, Texts, Words, mix, slices

SHORTEST = 24  # words of a run at least
REPEATS = 3  # and periods
POINTS = 1 << 20  # grid points looked at together

_BLOCK, _PAIR, _ENDS = np.random.default_rng(5).integers(1, 1 << 62, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
AS_WRITTEN = np.arange(256, dtype=np.uint8)


class Grammar:
    """Tells how far two places of a sequence agree; symbols are 64-bit hashes.

    Each level keeps its symbols, where each symbol of the next level begins
    among them, which of those each belongs to, and whether it joins blocks.
    """

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        rounds, turn = [], 0
        while len(symbols) > 1:
            blocks = turn % 2 == 0
            if blocks:
                joined = symbols[1:] == symbols[:-1]
            else:  # every symbol is a left or a right one, whichever way makes more pairs
                right = (mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
                one, other = ~right[:-1] & right[1:], right[:-1] & ~right[1:]
                joined = one if np.count_nonzero(one) >= np.count_nonzero(other) else other
            turn += 1
            if not joined.any():
                continue
            first = np.flatnonzero(np.concatenate([[True], ~joined]))
            size = np.diff(np.append(first, len(symbols)))
            lead = symbols[first]
            rounds.append((symbols, size, blocks))
            whole = mix(lead * _BLOCK + size.astype(np.uint64)) if blocks else mix(lead * _PAIR + mix(symbols[first + size - 1]))
            symbols = np.where(size > 1, whole, lead)
        self.onwards = [self._level(*r) for r in rounds]
        self.back = [self._level(s[::-1], size[::-1], blocks) for s, size, blocks in rounds]

    @staticmethod
    def _level(symbols: np.ndarray, size: np.ndarray, blocks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
        return symbols, np.concatenate([[0], np.cumsum(size)]), np.repeat(np.arange(len(size)), size), blocks

    def agree_onwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for each two different places."""
        return _agree(self.onwards, a, b)

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols right before ``a`` equal those right before ``b``."""
        return _agree(self.back, self.size - a, self.size - b)


def _agree(levels: list, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    start, a, b = a, a.copy(), b.copy()
    level = np.zeros(len(a), np.int64)  # on which each two places are found to differ
    live = np.arange(len(a))
    for depth, (symbols, first, owner, _) in enumerate(levels):
        x, y = a[live], b[live]
        same = symbols[x] == symbols[y]
        inside = same & ((first[owner[x]] != x) | (first[owner[y]] != y))
        step = np.where(inside, np.minimum(first[owner[x] + 1] - x, first[owner[y] + 1] - y), 0)
        x, y = x + step, y + step
        up = same & (first[owner[x]] == x) & (first[owner[y]] == y)  # else they differ here
        a[live], b[live], level[live] = np.where(up, owner[x], x), np.where(up, owner[y], y), depth
        live = live[up]
        if not len(live):
            break
    for depth in range(level.max(initial=0) - 1, -1, -1):
        symbols, first, _, blocks = levels[depth]
        rows = np.flatnonzero(level > depth)
        p, q = a[rows], b[rows]
        x, y = first[p], first[q]
        step = np.minimum(first[p + 1] - x, first[q + 1] - y) if blocks else 1
        same = symbols[x] == symbols[y]
        a[rows], b[rows] = x + same * step, y + same * step
    return a - start


def _grid(first: np.ndarray, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place, period) of the grid points of ``rows`` that may lie in a run."""
    n = np.diff(first)[rows]
    rows, n = rows[n >= SHORTEST], n[n >= SHORTEST]
    row = np.repeat(rows, n // REPEATS)
    period = np.arange(len(row)) - np.repeat(np.cumsum(n // REPEATS) - n // REPEATS, n // REPEATS) + 1
    step = np.maximum(period, (SHORTEST - period) // 2)  # two neighbouring points lie in the part of a run that recurs
    points = (first[row + 1] - first[row] - 1 - period) // step
    batch = np.cumsum(points) // POINTS
    for low, high in zip(edges := np.searchsorted(batch, np.arange(batch[-1] + 2 if len(batch) else 0)), edges[1:]):
        of = np.repeat(np.arange(low, high), points[low:high])
        ends = np.cumsum(points[low:high])
        place = (np.arange(len(of)) - np.repeat(ends - points[low:high], points[low:high])) * step[of] + first[row[of]]
        for share in (0, 1, 0.5):  # the cheapest tests first leave few points
            at = place + (step[of] * share).astype(np.int64)
            keep = words[at] == words[at + period[of]]
            of, place = of[keep], place[keep]
        yield row[of], place, period[of]


def find_runs(first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run, by start, then period.

    ``words`` are hashes, and row i has those from ``first[i]`` to ``first[i + 1]``.
    """
    likely = np.zeros(len(first) - 1, bool)
    for row, _, _ in _grid(first, words, np.arange(len(likely))):
        likely[row] = True
    rows = np.flatnonzero(likely)
    n = np.diff(first)[rows]
    begin = np.cumsum(n + 1) - n  # rows in one sequence, with a sign of its own around each
    joined = mix(np.arange(n.sum() + len(n) + 1, dtype=np.uint64) + _ENDS)
    joined[np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())] = words[np.repeat(first[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    grammar = Grammar(joined)
    found = [np.zeros((0, 3), np.int64)]
    for row, place, period in _grid(first, words, rows):
        shift = (begin - first[rows])[np.searchsorted(rows, row)]
        a, b = place + shift, place + shift + period
        start, end = place - grammar.agree_before(a, b), place + period + grammar.agree_onwards(a, b)
        long = end - start >= np.maximum(SHORTEST, REPEATS * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.ones(len(runs), bool)  # a run also repeats with the multiples of its period
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    start, end, period = runs[smallest].T
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words with one space between them."""
    start, size, row = words.start[keep], (words.end - words.start)[keep], words.row[keep]
    space = np.zeros(len(row), np.int64)
    space[1:] = row[1:] == row[:-1]
    end = np.cumsum(size + space)
    out = words.texts.data[np.repeat(start - end + size, size + space) + np.arange(end[-1])] if len(end) else np.zeros(0, np.uint8)
    out[(end - size - 1)[space > 0]] = 0x20
    offsets = np.concatenate([[0], end])[np.searchsorted(row, np.arange(len(words.counts) + 1))]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def collapse_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, its ``runs`` (start, length, period; in words) and the ``collapsed`` text.

    A run is a stretch of at least 24 words and three periods in which words one
    period apart are equal, with the smallest such period, that no word beside it
    continues. Words are runs of anything but white space, compared as written.
    The collapsed text keeps only the first period of each run, and has single
    spaces between words. Rows are independent: keys may be null or repeated.
    Null and empty texts have no runs and an empty collapsed text; other columns
    are ignored. Memory grows with the longest text, not with the table.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = Words(Texts(part.column("_text")), NON_SPACE, AS_WRITTEN)
                start, end, period = find_runs(words.first, words.hash)
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, end, -1)
                fields = [start - words.first[:-1][words.row[start]], end - start, period]
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first), pa.int32()),
                                                pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column("key"), runs, _joined(words, np.cumsum(cover[:-1]) == 0)], ["key", "runs", "collapsed"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
            .mapInArrow(run, f"key {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
            .withColumnRenamed("key", key))


def strongest(runs: Column) -> Column:
    """The run that repeats most often, with its ``times``; of equal ones the first, then that of the smallest period. Null without runs."""
    rated = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("back"), (-r["period"]).alias("less"), r["length"].alias("length")))
    best = F.array_max(rated)
    return F.when(F.size(runs) > 0, F.struct((-best["back"]).alias("start"), best["length"].alias("length"), (-best["less"]).alias("period"), best["times"].alias("times")))


def describe_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.concat(F.lit(""), F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), ""))
    found = collapse_repeats(docs, key, text).withColumn("best", strongest(F.col("runs")))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
