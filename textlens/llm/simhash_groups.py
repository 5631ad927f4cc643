"""Groups of documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared by a generalised pigeonhole rule. Their 64 bits are
dealt to parts, each with a threshold of its own: if two fingerprints differ in
at most ``distance`` bits, then in some part they differ in no more bits than
its threshold, as long as the thresholds plus one add up to ``distance + 1``.
Bits that vary together share a part, which leaves the others selective, and the
thresholds are those for which the estimated number of rows and comparisons is
least. A fingerprint is filed under its value of each part, probes the values
within the threshold, and is compared with what it meets there.

Values that very many fingerprints share are not compared inside. Their
fingerprints meet under all values one bit away from the whole fingerprint
instead: two that differ in at most two bits have one in common, and no other
two do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from textlens.llm.components import components
from textlens.llm.tables import look_up, stored
from textlens.llm.wordgrid import Texts, slices

BITS = 64
PARTINGS = (2, 3)  # numbers of parts to choose from; their values fit into 32 bits
SLOTS = 1 << 22  # counters of fingerprints for the values of one part
CROWD = 1024  # fingerprints that may be compared with each other under one value
PIECE = 1 << 20  # bytes of a text cut into words together

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, n: int, seed: int) -> Iterator[list[int]]:
    """XXH64 of every ``n``-word shingle, for a stretch of the text at a time; fewer words are one shingle."""
    words, at, short = [], 0, True
    while at < len(text):
        space = _SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        words += text[at:end].split()
        at = end
        if len(words) >= n:
            short = False
            yield [xxh64_intdigest(s, seed) for s in map(b" ".join, zip(*(words[k:] for k in range(n))))]
            words = words[len(words) - n + 1:]
    if short and words:
        yield [xxh64_intdigest(b" ".join(words), seed)]


def fingerprint(text: bytes, n: int = 3, seed: int = 42) -> int:
    """The bits that are set in over half of the shingles' hashes."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text, n, seed):
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 3, seed: int = 42) -> DataFrame:
    """``key`` and ``fingerprint``, a signed 64-bit integer, of each row; A-Z are lower-cased."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = Texts(part.column("_text"))
                data = texts.data.tobytes().lower()
                marks = [fingerprint(data[a:b], n, seed) for a, b in zip(texts.offsets, texts.offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(marks, pa.int64())], ["key", "fingerprint"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("_text"))
            .mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key))


def deal_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of about equal size, bits with strong ties (a matrix of them) in one group."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: together[b, sorted(free - {b})].sum())]
        while len(group) < size:
            group.append(max(sorted(free - set(group)), key=lambda b: together[b, group].sum()))
        free -= set(group)
        groups.append(sorted(group))
    return groups


def allot(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, -1 for a part that is left out, that add up to ``distance + 1`` with one more each.

    ``costs[i][t]`` is the cost of threshold t in part i.
    """
    best = {0: (0.0, [])}
    for cost in costs:
        step = {}
        for used, (paid, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                new = (paid + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                step[used + t + 1] = min(step.get(used + t + 1, new), new)
        best = step
    return best[distance + 1]


def part_values(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each fingerprint as one number."""
    out = np.zeros(len(prints), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def _flips(width: int, most: int) -> np.ndarray:
    """All masks of up to ``most`` of ``width`` bits, none first."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(width), k)], np.uint64)


def _bit_ties(prints: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bit is set, and the absolute correlation of each two, over all fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, total = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            both += bits.T @ bits
            total += len(bits)
        place = np.arange(BITS * BITS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.append(both.ravel(), total).astype(np.int64))], ["place", "n"])

    sums = np.zeros(BITS * BITS + 1)
    for r in prints.select("fingerprint").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        sums[r.place] = r.n
    both = sums[:-1].reshape(BITS, BITS) / max(sums[-1], 1)
    share = np.diag(both)
    spread = np.sqrt(share * (1 - share))
    ties = np.abs(both - np.outer(share, share)) / np.maximum(np.outer(spread, spread), 1e-9)
    return share, ties


class Plan:
    """Which bits make up the parts, their thresholds, and which of their values are crowded."""

    def __init__(self, prints: DataFrame, distance: int):
        share, ties = _bit_ties(prints)
        partings = [deal_bits(ties, n) for n in PARTINGS]
        parts = [bits for parting in partings for bits in parting]

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks = batch.column(0).to_numpy().view(np.uint64)
                for k, bits in enumerate(parts):
                    slot = self.slot(part_values(marks, bits))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), k, np.int32)), pa.array(slot)], ["part", "slot"])

        slots = stored(prints.select("fingerprint").mapInArrow(file, "part int, slot long").groupBy("part", "slot").count(), "fingerprint-slots")
        met = {r.part: r for r in slots.groupBy("part").agg(F.sum("count").alias("n"), F.sum(F.col("count").cast("double") ** 2).alias("pairs")).collect()}
        apart = 2 * share * (1 - share)
        odds = apart / (1 - apart)  # that a bit differs against that it does not

        def cost(k: int) -> list[float]:
            if k not in met:
                return [0.0] * (distance + 1)
            near, out = np.ones(1), []  # likelihood of 0, 1, ... differing bits, against none
            for bit in parts[k]:
                near = np.convolve(near, [1.0, odds[bit]])[:distance + 1]
            for t in range(distance + 1):
                probes = sum(comb(len(parts[k]), c) for c in range(t + 1))
                out.append(met[k].n * (1 + probes) + met[k].pairs / 2 * near[:t + 1].sum())
            return out

        numbers = np.split(np.arange(len(parts)), np.cumsum(PARTINGS)[:-1])
        (_, thresholds), chosen = min((allot([cost(k) for k in ks], distance), ks.tolist()) for ks in numbers)
        used = [(k, t) for k, t in zip(chosen, thresholds) if t >= 0]
        self.parts = [parts[k] for k, _ in used]
        self.thresholds = [t for _, t in used]
        self.crowded = np.zeros((len(used), SLOTS // 8), np.uint8)
        place = F.col("slot") + 1
        full = slots.where(F.col("count") > CROWD).groupBy("part", F.bitmap_bucket_number(place).alias("bucket"))
        for r in full.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect():  # a bit for each slot at most
            if r.part in (ks := [k for k, _ in used]):
                at = (r.bucket - 1) * len(r.bits)
                self.crowded[ks.index(r.part), at:at + len(r.bits)] = np.frombuffer(r.bits, np.uint8)

    @staticmethod
    def slot(values: np.ndarray) -> np.ndarray:
        return ((values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 22)).astype(np.int64)

    def is_crowded(self, part: int, values: np.ndarray) -> np.ndarray:
        slot = self.slot(values)
        return (self.crowded[part][slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


FILED, PROBE, WHOLE = 0, 1, 2


def _places(prints: DataFrame, plan) -> DataFrame:
    """(kind, place, fingerprint): where each fingerprint is filed, what it probes, and the places of crowded ones."""
    whole = _flips(BITS, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = plan.value

        def rows(kind: int, places: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(marks), kind, np.int32)), pa.array(places.view(np.int64)), pa.array(marks.view(np.int64))],
                                              ["kind", "place", "fingerprint"])
        for batch in batches:
            marks = batch.column(0).to_numpy().view(np.uint64)
            crowded = np.zeros(len(marks), bool)
            for k, (bits, most) in enumerate(zip(p.parts, p.thresholds)):
                values = part_values(marks, bits)
                own = p.is_crowded(k, values)
                crowded |= own
                yield rows(FILED, values[~own] + np.uint64(k << 32), marks[~own])
                for flip in _flips(len(bits), most):
                    other = values ^ flip
                    full = p.is_crowded(k, other)
                    crowded |= full
                    yield rows(PROBE, other[~full] + np.uint64(k << 32), marks[~full])
            some = marks[crowded]
            yield rows(WHOLE, (some[:, None] ^ whole).ravel(), np.repeat(some, len(whole)))

    return prints.select("fingerprint").mapInArrow(run, "kind int, place long, fingerprint long")


def link_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """(a, b): links that connect all of the distinct ``fingerprint`` values which differ in at most ``distance`` bits, 2 at most."""
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints are linked at 0, 1 or 2 differing bits")
    plan = prints.sparkSession.sparkContext.broadcast(Plan(prints, distance))
    places = stored(_places(prints, plan), "fingerprint-places")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    filed = places.where(F.col("kind") == FILED).select("place", F.col("fingerprint").alias("a"))
    probes = places.where(F.col("kind") == PROBE).select("place", F.col("fingerprint").alias("b"))
    met = filed.join(probes, "place").where((F.col("a") > F.col("b")) & near).select("a", "b")
    shared = places.where(F.col("kind") == WHOLE).select(F.col("fingerprint").alias("a"), "place")
    if distance == 2:  # whoever shares a place is linked, so one of them can stand for all
        return met.union(shared.select("a", F.min("a").over(Window.partitionBy("place")).alias("b")).where("a != b")).distinct()
    own = shared.where("a = place").select("place", F.col("a").alias("b"))
    return met.union(shared.join(own, "place").where((F.col("a") > F.col("b")) & near).select("a", "b")).distinct()


def group_by_fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = 2) -> DataFrame:
    """Per row: ``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest key reachable over links.

    Two rows are linked when their fingerprints differ in at most ``distance``
    bits. Texts that are null or have no word have fingerprint zero and are
    linked like any other. Keys are integers; repeated keys are rows of their
    own, and a missing key never names a group unless no row of it has one.
    Other columns are ignored.
    """
    marked = stored(fingerprints(docs.withColumn(key, F.col(key).cast("long")), key, text), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("least")), "distinct-fingerprints")
    groups = components(link_fingerprints(distinct, distance), "fingerprint-groups")
    rooted = stored(distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")
    named = look_up(rooted.select("fingerprint", "root"), rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (look_up(marked, named.select("fingerprint", "component_id"), "fingerprint")
            .select(key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
