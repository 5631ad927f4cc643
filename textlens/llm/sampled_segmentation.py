"""Sampled subword segmentations of whole texts, without replacement, and their decoding.

The pieces of a SentencePiece model span a lattice of segmentations. Each
segmentation's log-probability plus Gumbel noise ranks them, and the top k are k
draws without replacement. The search is best-first over sets of segmentations:
a set is all that share a beginning and then leave an earlier sample, and its
best perturbed value is drawn directly, so it is an exact bound. Noise comes
from a hash of the row's key: a row gives the same samples wherever it runs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlens.llm.wordgrid import Texts, mix, slices, span_hash, span_hasher

SLICE_BYTES = 3 << 19  # units recur, so a larger slice has fewer distinct ones to a byte
_lattices: dict[str, "Lattice"] = {}


class Arcs(NamedTuple):
    """Ways on from every state, in order of states: those of state s are ``first[s]`` to ``first[s + 1]``."""

    first: np.ndarray
    piece: np.ndarray
    next: np.ndarray
    chance: np.ndarray
    log: np.ndarray  # of the chance
    log_rest: np.ndarray  # of the chance of all others


class Lattice:
    """Segmentations of units (a word with the blanks before it); no piece crosses units.

    A model of merges has ranks instead of probabilities; a piece of rank r then
    counts 1 / (r + 10), by Zipf's law. Characters without a piece are spelt in bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(size)])
        ranked = scores.min() < -1000
        logs = -np.log(10 - scores) if ranked else scores
        self.bytes: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int32)
        pieces: dict[bytes, int] = {}
        for i in range(size):
            text = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(text[1:-1], 16)] = i
                self.bytes.append(bytes([int(text[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                text = text.replace("▁", " ")
                self.bytes.append(text.encode())
                if " " not in text.lstrip(" "):
                    pieces[text.encode()] = i
        self.byte_cost = -float(np.log(size + 10)) if ranked else float(scores.min()) - 10
        # what pieces begin with, by length: sorted hashes, and the piece's id or -1 if it is only a beginning
        self.beginnings: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(1, max(map(len, pieces)) + 1):
            some = sorted({p[:length] for p in pieces if len(p) >= length})
            begin = np.arange(len(some)) * length
            hashes = span_hash(np.frombuffer(b"".join(some), np.uint8), begin, begin + length)
            order = np.argsort(hashes)
            self.beginnings.append((hashes[order], np.array([pieces.get(p, -1) for p in some], np.int32)[order]))
        self.logs = logs

    def arcs(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[Arcs, np.ndarray]:
        """The lattice of all units from ``start`` to ``end``, and each unit's first state.

        Every byte of a unit is a state, numbered from the units' ends backwards; state 0 is the end itself.
        """
        size = end - start
        count = int(size.sum())
        begin = np.cumsum(size) - size
        place = np.repeat(start - begin, size) + np.arange(count)
        left = (np.repeat(end, size) - place).astype(np.min_scalar_type(int(size.max(initial=0)) + len(self.beginnings)))
        order = np.argsort(left, kind="stable").astype(np.int32)
        number = np.zeros(count + 1, np.int32)
        number[order] = np.arange(1, count + 1)
        place, left = place[order], left[order]

        def after(states: np.ndarray, length: int) -> np.ndarray:
            return np.where(left[states] > length, number[np.minimum(order[states] + length, count)], 0)

        head = data[place]
        width = np.select([head < 0x80, head < 0xC0, head < 0xE0, head < 0xF0], [1, 0, 2, 3], 4)
        spelt = np.ones(count, bool)
        parts = []
        hashes_of = span_hasher(data)
        live = np.arange(count)
        for length, (hashes, ids) in enumerate(self.beginnings, 1):
            live = live[np.searchsorted(left[live], length):]
            if not len(live):
                break
            found = hashes_of(place[live], place[live] + length)
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit = hashes[at] == found
            live, piece = live[hit], ids[at[hit]]
            states, piece = live[piece >= 0], piece[piece >= 0]
            spelt[states[width[states] == length]] = False
            parts.append((states, piece, after(states, length), self.logs[piece]))
        states = np.flatnonzero(spelt)
        parts.append((states, self.byte_ids[head[states]], after(states, 1), np.full(len(states), self.byte_cost)))
        state, piece, to, log = (np.concatenate([p[k] for p in reversed(parts)]) for k in range(4))  # long pieces, the likeliest, first
        by_state = np.argsort(state, kind="stable")
        piece, to, log = piece[by_state], to[by_state], log[by_state]
        fans = np.bincount(state, minlength=count)
        first = np.concatenate([[0, 0], np.cumsum(fans)])

        mass, chance = np.zeros(count + 1), np.ones(len(log))
        edges = np.searchsorted(left, np.arange(1, int(size.max(initial=0)) + 2)) + 1
        for low, high in zip(edges, edges[1:]):
            a, b = first[low], first[high]
            total = log[a:b] + mass[to[a:b]]
            heads, fan = first[low:high] - a, fans[low - 1:high - 1]
            top = np.maximum.reduceat(total, heads)
            weight = np.exp(total - np.repeat(top, fan))
            whole = np.add.reduceat(weight, heads)
            mass[low:high] = top + np.log(whole)
            chance[a:b] = weight / np.repeat(whole, fan)
        with np.errstate(divide="ignore"):
            rest = np.where(np.repeat(fans, fans) > 1, np.log1p(-np.minimum(chance, 1)), -np.inf)
        return Arcs(first, piece, to, chance, np.log(chance), rest), number[begin]


def lattice(path: str) -> Lattice:
    """This process's lattice for a model file."""
    if path not in _lattices:
        _lattices[path] = Lattice(path)
    return _lattices[path]


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((mix(x) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _walk(arcs: Arcs, start: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A free sample of every unit at once: arcs in text order, and the place of each unit's first."""
    first, _, to, chance, _, _ = arcs
    live, state, rounds = np.arange(len(start)), start.copy(), []
    length = np.zeros(len(start), np.int64)
    while len(live):
        u = _uniform(noise[live] + np.uint64((len(rounds) + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        arc = first[state]
        last = first[state + 1] - 1
        open_ = np.flatnonzero((u > chance[arc]) & (arc < last))
        while len(open_):
            u[open_] -= chance[arc[open_]]
            arc[open_] += 1
            open_ = open_[(u[open_] > chance[arc[open_]]) & (arc[open_] < last[open_])]
        rounds.append((live, arc))
        length[live] += 1
        state = to[arc]
        going = state > 0
        live, state = live[going], state[going]
    begin = np.concatenate([[0], np.cumsum(length)])
    out = np.zeros(begin[-1], np.int64)
    for k, (who, arc) in enumerate(rounds):
        out[begin[who] + k] = arc
    return out, begin


def _cut_gumbel(mass: np.ndarray, limit: float, u: np.ndarray) -> np.ndarray:
    """Largest perturbed value of sets of the given log-mass, known to lie under ``limit``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isfinite(mass), mass - np.log(np.exp(np.minimum(mass - limit, 700)) - np.log(u)), -np.inf)


def top_k(ways: Arcs, free: list[tuple[np.ndarray, np.ndarray]], seed: int, k: int) -> list[tuple[np.ndarray, float, float]]:
    """(arcs, log-probability, inclusion probability) of ``k`` distinct segmentations of one text, best first.

    ``free`` holds a free sample of every unit for each of the k, with unit places.
    """
    first, _, to, chance, log_chance, log_rest = ways
    rng = np.random.default_rng(seed)
    limit = -np.log(-np.log(rng.random()))
    found: list[tuple[np.ndarray, float]] = []
    heap: list[tuple[float, int, int, int, frozenset]] = []  # bound, order, parent, step, arcs left out there
    path, begun, barred = free[0][0], 0, frozenset()
    while True:
        logs = np.concatenate([[0.0], np.cumsum(log_chance.take(path))])
        found.append((path, float(logs[-1])))
        rest = log_rest.take(path[begun:])
        if barred:
            state = int(np.searchsorted(first, path[begun], side="right")) - 1
            others = [a for a in range(first[state], first[state + 1]) if a != path[begun] and a not in barred]
            rest[0] = np.log(chance[others].sum()) if others else -np.inf
        bounds = _cut_gumbel(logs[begun:-1] + rest, limit, rng.random(len(rest)))
        best = np.argpartition(-bounds, k)[:k + 1] if len(bounds) > k + 1 else np.arange(len(bounds))
        for i in best:  # no more than k of them can still be drawn
            if bounds[i] > -np.inf:
                out = frozenset([int(path[begun + i])]) | (barred if i == 0 else frozenset())
                heapq.heappush(heap, (-float(bounds[i]), len(found) * (1 << 40) + begun + int(i), len(found) - 1, begun + int(i), out))
        if len(found) == k or not heap:
            break
        bound, _, parent, begun, barred = heapq.heappop(heap)
        limit, old = -bound, found[parent][0]
        state = int(np.searchsorted(first, old[begun], side="right")) - 1
        fan = [a for a in range(first[state], first[state + 1]) if a not in barred]
        new = [int(rng.choice(fan, p=chance[fan] / chance[fan].sum()))]
        while to[new[-1]]:  # to the end of the unit
            state = to[new[-1]]
            fan = np.arange(first[state], first[state + 1])
            new.append(int(rng.choice(fan, p=chance[fan] / chance[fan].sum())))
        unit = int((to[old[:begun]] == 0).sum())
        arcs, places = free[len(found)]
        path = np.concatenate([old[:begun], new, arcs[places[unit + 1]:]]).astype(np.int64)
    threshold = -heap[0][0] if heap else -np.inf
    return [(p, log, float(-np.expm1(-np.exp(min(log - threshold, 700))))) for p, log in found]


def encode_samples(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", k: int = 2, seed: int = 0) -> DataFrame:
    """``k`` rows per document: ``key, sample, ids, log_prob, inclusion``, from sample 1.

    Texts with fewer segmentations give fewer rows; null and empty ones give a
    single row without ids. Repeated rows give equal samples. Other columns are
    ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    full = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    rows = docs.select(F.col(key).alias("key"), full.alias("_text"), F.xxhash64(F.col(key), F.lit(seed)).alias("_seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lat = lattice(model)
        for batch in batches:
            for part in slices(batch, "_text", SLICE_BYTES):
                texts = Texts(part.column("_text"))
                data, offsets = texts.data, texts.offsets
                cut = data == 32
                cut[1:] &= data[:-1] != 32
                cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
                start = np.flatnonzero(cut)
                end = np.append(start[1:], len(data))
                hashes = span_hash(data, start, end) if len(data) else np.zeros(0, np.uint64)
                _, where, back = np.unique(hashes, return_index=True, return_inverse=True)
                ways, begins = lat.arcs(data, start[where], end[where])
                states = begins[back]
                edge = np.searchsorted(start, offsets)
                row = np.repeat(np.arange(len(texts)), np.diff(edge))
                seeds = part.column("_seed").to_numpy().view(np.uint64)
                place = (np.arange(len(row)) - edge[:-1][row]).astype(np.uint64)
                free = [_walk(ways, states, mix(seeds[row] + np.uint64(s)) + place * np.uint64(0xD1B54A32D192ED03)) for s in range(k)]
                owner, number, ids, sizes, logs, chances = [], [], [], [], [], []
                for i in range(len(texts)):
                    a, b = edge[i], edge[i + 1]
                    own = [(arcs[p[a]:p[b]], p[a:b + 1] - p[a]) for arcs, p in free]
                    found = top_k(ways, own, int(seeds[i]), k) if b > a else [(np.zeros(0, np.int64), 0.0, 1.0)]
                    for s, (arcs, log, chance) in enumerate(found, 1):
                        owner.append(i)
                        number.append(s)
                        ids.append(ways.piece[arcs])
                        sizes.append(len(arcs))
                        logs.append(log)
                        chances.append(chance)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array(number, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(np.concatenate(ids))),
                    pa.array(logs), pa.array(chances)], ["key", "sample", "ids", "log_prob", "inclusion"])

    return (rows.mapInArrow(run, f"key {kind}, sample int, ids array<int>, log_prob double, inclusion double").withColumnRenamed("key", key))


def decode_ids(ids: list[int], model: str) -> str:
    """The text that a segmentation spells."""
    table = lattice(model).bytes
    return b"".join([table[i] for i in ids])[1:].decode()


def decode(ids: Column, model: str) -> Column:
    """Column form of ``decode_ids``; null stays null."""
    @F.udf("string", useArrow=True)
    def spell(x):
        return None if x is None else decode_ids(x, model)

    return spell(ids)
