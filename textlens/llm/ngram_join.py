"""Documents whose sets of word n-grams overlap by a given Jaccard similarity, joined by set size.

*Light* sets are small: every subset that a partner of some size must share is
enumerated as a key, and equal keys are links without any further check.
*Heavy* sets meet in inverted lists. Each set files only its rarest shingles,
which is enough for a similar pair to share a list. Most sets that share one by
chance are told apart by a small sketch of each set. The others form loose
clusters, usually tiny; each cluster then scans its own inverted lists for
exact overlaps. The boundary between light and heavy is where the
estimated number of rows is least.

Equal texts are one node throughout, and links are reduced to what keeps sets
connected, so no group emits all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.components import components
from textlens.llm.tables import look_up, stored
from textlens.llm.wordgrid import NON_SPACE, Texts, Words, mix, ngram_hashes, slices

HASH_BITS = 52
SKETCH_BITS = 23  # shingle counts that decide which are rare; only the plan's cost depends on them
SKETCH_CHUNK = 1 << 13
LARGEST_LIGHT = 10
BLOCK_WEIGHT = 1 << 21
LEAST_WEIGHT = 1 << 11
HELD_POSTINGS = 1 << 19
TASKS_ADDED = 256  # tasks whose shingle counts one group adds up
DENSE_LIST = 24
WANTED_BITS = 26
SIZE_BITS = 30  # set sizes below a billion
SHORT_LIST = 16  # up to this many sets in a list are compared in pairs
LONG_LIST = 1 << 12  # up to this many are compared in one group
LEAST_CELLS = 64  # of a set's sketch
SUMMARY = 3  # side of a row that stands for several sets


def required_overlap(a, b, percent: int):
    """Least intersection of sets of sizes a and b with 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def subset_keys(n: int, percent: int) -> int:
    """How many keys a light set of n shingles has."""
    return sum(comb(n, required_overlap(n, m, percent)) for m in partner_sizes(n, percent))


def light_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest light size, from the number of sets of each small size: the one with the fewest rows to shuffle."""
    def rows(limit: int) -> float:
        light = sum(c * subset_keys(n, percent) for n, c in sizes.items() if n <= limit)
        heavy = sum(c * (n - -(-percent * n // 100) + 2 + n / 4) for n, c in sizes.items() if 100 * n // percent > limit)
        return light + heavy
    return min(range(LARGEST_LIGHT + 1), key=rows)


class ShingleSets:
    """Distinct shingles of each row as sorted hashes, ``first`` giving each row's place in ``hashes``."""

    def __init__(self, column: pa.Array, n: int):
        self.words = Words(Texts(column), NON_SPACE)
        grams, row = ngram_hashes(self.words, n)
        keys = np.sort((row.astype(np.uint64) << np.uint64(HASH_BITS)) | (grams >> np.uint64(64 - HASH_BITS)))
        if len(keys):
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        self.hashes = keys & np.uint64((1 << HASH_BITS) - 1)
        self.row = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
        self.first = np.searchsorted(self.row, np.arange(len(column) + 1))
        self.sizes = np.diff(self.first)

    def sketches(self) -> list[bytes]:
        """How many shingles of each row fall in each of some cells, more of them for larger sets; empty if a cell overflows."""
        cells = np.maximum(LEAST_CELLS, 1 << np.ceil(np.log2(np.maximum(self.sizes, 1) / 8)).astype(np.int64).clip(0))
        first = np.concatenate([[0], np.cumsum(cells)])
        place = first[self.row] + (mix(self.hashes).view(np.int64) & (cells[self.row] - 1))
        counts = np.bincount(place, minlength=first[-1])
        return [c.astype(np.uint8).tobytes() if c.max() < 256 else b"" for c in np.split(counts, first[1:-1])] if len(cells) else []

    def nodes(self) -> np.ndarray:
        """A number for each row's word sequence; equal texts have equal numbers."""
        w = self.words
        place = np.arange(len(w)) - w.first[:-1][w.row]
        out = np.zeros(len(self.sizes), np.uint64)
        full = np.flatnonzero(w.counts)
        if len(full):
            out[full] = np.add.reduceat(mix(w.hash + place.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), w.first[:-1][full])
        return mix(out + w.counts.astype(np.uint64)).view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of at most 4096 rows, the most that a shingle key can number."""
    for batch in batches:
        for part in slices(batch, "_text"):
            for low in range(0, part.num_rows, 4096):
                yield part.slice(low, 4096)


def _profile(docs: DataFrame, n: int) -> DataFrame:
    """Per document its node, set size and sketch; and the task's shingle counts, a row for each chunk of cells: those above zero and their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        names = ["key", "node", "size", "sketch", "chunk", "share", "cells", "counts"]
        for part in _parts(batches):
            sets = ShingleSets(part.column("_text"), n)
            np.add.at(counts, (sets.hashes >> np.uint64(HASH_BITS - SKETCH_BITS)).astype(np.int64), 1)
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(sets.nodes()), pa.array(sets.sizes),
                                              pa.array(sets.sketches(), pa.binary()),
                                              *[pa.nulls(part.num_rows, t) for t in (pa.int32(), pa.int32(), pa.binary(), pa.binary())]], names)
        used = np.flatnonzero(counts)
        chunks, first = np.unique(used // SKETCH_CHUNK, return_index=True)
        cells, some = (np.split(x, first[1:]) if len(used) else [] for x in ((used % SKETCH_CHUNK).astype(np.uint16), np.minimum(counts[used], 255).astype(np.uint8)))
        share = TaskContext.get().partitionId() // TASKS_ADDED
        yield pa.RecordBatch.from_arrays([*[pa.nulls(len(chunks), pa.int64())] * 3, pa.nulls(len(chunks), pa.binary()), pa.array(chunks, pa.int32()), pa.array(np.full(len(chunks), share), pa.int32()),
                                          *[pa.array([x.tobytes() for x in part], pa.binary()) for part in (cells, some)]], names)

    return stored(docs.mapInArrow(run, "key long, node long, size long, sketch binary, chunk int, share int, cells binary, counts binary"), "shingle-profile")


def _rarity(profile: DataFrame) -> np.ndarray:
    """Frequency class of each sketch cell, 0 the rarest; eight megabytes whatever the input."""
    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(SKETCH_CHUNK, np.int64)
        for cells, counts in zip(group["cells"].to_pylist(), group["counts"].to_pylist()):
            total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint8)
        return pa.table({"chunk": group["chunk"].slice(0, 1), "total": pa.array([total.tobytes()], pa.binary())})

    def rate(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(t, np.int64) for t in group["total"].to_pylist())
        level = np.minimum(np.log2(total + 1) * 10, 255).astype(np.uint8)
        return pa.table({"chunk": group["chunk"].slice(0, 1), "level": pa.array([level.tobytes()], pa.binary())})

    sums = profile.where("chunk is not null").select("chunk", "share", "cells", "counts").groupBy("chunk", "share").applyInArrow(add, "chunk int, total binary")
    out = np.zeros((1 << SKETCH_BITS) // SKETCH_CHUNK * SKETCH_CHUNK, np.uint8).reshape(-1, SKETCH_CHUNK)
    for r in sums.groupBy("chunk").applyInArrow(rate, "chunk int, level binary").collect():
        out[r.chunk] = np.frombuffer(r.level, np.uint8)
    return out.ravel()


def _light_keys(sets: ShingleSets, nodes: np.ndarray, limit: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the subsets, their nodes, and the side: 1 for the smaller size of a key, 2 for the larger, 0 for equal sizes."""
    keys, owners, sides = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in range(1, limit + 1):
        rows = np.flatnonzero(sets.sizes == size)
        if not len(rows):
            continue
        grid = sets.hashes[sets.first[rows][:, None] + np.arange(size)]
        for other in partner_sizes(size, percent):
            low, high = sorted((size, other))
            if high > limit:
                continue
            for chosen in combinations(range(size), required_overlap(size, other, percent)):
                key = np.full(len(rows), low * 64 + high, np.uint64)
                for k in chosen:
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + grid[:, k])
                keys.append(key)
                owners.append(nodes[rows])
                sides.append(np.full(len(rows), 0 if low == high else 1 + (size == high)))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(sides)


def _lists(docs: DataFrame, n: int, percent: int, limit: int, rarity) -> DataFrame:
    """(list, node, span): inverted lists of heavy sets and the sure lists of light keys.

    Sets of a list can only be similar if their sizes are. Within its task a
    long list already shrinks to one row for each run of close sizes, from
    ``low`` to ``high``, and a list of its own for each link inside the run;
    the side of these rows is ``SUMMARY``. A sure
    list of one side only links nothing: its sets share the subset, but are too
    large for that to suffice. ``span`` holds low, high, side and sure in one
    number, which saves much of what is shuffled; see ``_unpacked``.
    """
    def rows(keys, nodes, low, high, sure: bool, sides) -> pa.RecordBatch:
        span = ((low.astype(np.int64) << SIZE_BITS | high.astype(np.int64)) << 2 | sides.astype(np.int64)) << 1 | int(sure)
        keys = mix(keys) if sure else keys  # a sure list never has the number of another
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes), pa.array(span)], ["list", "node", "span"])

    def light_rows(held: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        keys, nodes, sides = (np.concatenate([h[k] for h in held]) for k in range(3))
        order = np.lexsort((sides, nodes, keys))  # copies of a text have equal rows, of which one is enough
        keys, nodes, sides = keys[order], nodes[order], sides[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]) | (sides[1:] != sides[:-1])
        same = np.ones(int(new.sum()))
        return [rows(keys[new], nodes[new], same, same, True, sides[new])]

    def heavy_rows(held: list[tuple[np.ndarray, ...]]) -> list[pa.RecordBatch]:
        keys, nodes, sizes = (np.concatenate([h[k] for h in held]) for k in range(3))
        order = np.lexsort((nodes, sizes, keys))
        keys, nodes, sizes = keys[order], nodes[order], sizes[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes, sizes = keys[new], nodes[new], sizes[new]
        head = np.ones(len(keys), bool)
        head[1:] = (keys[1:] != keys[:-1]) | (percent * sizes[1:] > 100 * sizes[:-1])
        run = np.cumsum(head) - 1
        long = (np.bincount(run) > SHORT_LIST)[run] if len(run) else head
        single = rows(keys[~long], nodes[~long], sizes[~long], sizes[~long], False, np.zeros(int((~long).sum())))
        keys, nodes, sizes, head = keys[long], nodes[long], sizes[long], head[long]
        if not len(keys):
            return [single]
        tail = np.append(head[1:], True)
        centre = nodes[head][np.cumsum(head) - 1]
        links = np.unique(np.stack([nodes, centre], 1)[nodes != centre], axis=0)
        pair = mix(links[:, 0].astype(np.uint64) * np.uint64(3) + mix(links[:, 1].astype(np.uint64)))
        one = np.ones(2 * len(links), np.int64)
        keys = np.concatenate([keys[head], pair, pair])
        return [single, rows(keys, np.concatenate([nodes[head], links[:, 0], links[:, 1]]), np.concatenate([sizes[head], one]),
                             np.concatenate([sizes[tail], one]), False, np.full(len(keys), SUMMARY))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = rarity.value
        heavy, light = [], []
        for part in _parts(batches):
            sets = ShingleSets(part.column("_text"), n)
            nodes = sets.nodes()
            rare = level[(sets.hashes >> np.uint64(HASH_BITS - SKETCH_BITS)).astype(np.int64)].astype(np.uint64)
            keys = np.sort((sets.row.astype(np.uint64) << np.uint64(52)) | (rare << np.uint64(44)) | (sets.hashes >> np.uint64(8)))
            prefix = sets.sizes - -(-percent * sets.sizes // 100) + 1
            keep = (np.arange(len(keys)) - sets.first[:-1][sets.row] < prefix[sets.row]) & (100 * sets.sizes // percent > limit)[sets.row]
            heavy.append((mix(keys[keep] & np.uint64((1 << 44) - 1)), nodes[sets.row[keep]], sets.sizes[sets.row[keep]]))
            if limit:
                light.append(_light_keys(sets, nodes, limit, percent))
            if sum(len(h[0]) for h in heavy) > HELD_POSTINGS:
                yield from heavy_rows(heavy)
                heavy = []
            if sum(len(h[0]) for h in light) > HELD_POSTINGS:
                yield from light_rows(light)
                light = []
        for held, make in ((heavy, heavy_rows), (light, light_rows)):
            if held:
                yield from make(held)

    return docs.mapInArrow(run, "list long, node long, span long")


def _unpacked(lists: DataFrame) -> DataFrame:
    """(list, node, sure, low, high, side), rows of one list in one task."""
    def bits(shift: int, width: int) -> Column:
        return F.shiftright("span", shift).bitwiseAND((1 << width) - 1)
    return lists.repartition("list").select("list", "node", (bits(0, 1) == 1).alias("sure"), bits(1, 2).alias("side"),
                                            bits(3, SIZE_BITS).alias("high"), bits(3 + SIZE_BITS, SIZE_BITS).alias("low"))


def _linked_sets(lists: DataFrame, percent: int) -> DataFrame:
    """(node, least, kind): which sets the lists connect.

    The sets of a short list come as a ``pair``, which may be dropped if its own two
    sets are not similar. Those of a longer one are each a ``member`` of the list
    that ``least`` names; lists of the same sets have one name. In the longest, and
    where a row stands for several sets, all are ``tied`` to the first of their run
    of close sizes, which keeps similar sets connected only as a whole. A ``sure``
    link needs no check.
    """
    same = Window.partitionBy("list", "sure")
    by_size = same.orderBy("low", "node")
    one_sided = F.col("sure") & (F.col("least_side") > 0) & (F.col("least_side") == F.col("most_side"))
    shared = lists.withColumns({"n": F.count("*").over(same), "least_side": F.min("side").over(same), "most_side": F.max("side").over(same)}).where((F.col("n") > 1) & ~one_sided)
    single = ~F.col("sure") & (F.col("most_side") < SUMMARY)
    kind = (F.when(F.col("sure"), "sure").when(single & (F.col("n") <= SHORT_LIST), "pair")
            .when(single & (F.col("n") <= LONG_LIST), "member").otherwise("tied"))
    name = F.sum(F.pmod(F.xxhash64("node"), F.lit(1 << 48))).over(same)  # lists that share a name by chance are compared as one
    shared = shared.withColumns({"kind": kind, "name": name})
    reach = F.max("high").over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    smaller = F.collect_list(F.when(F.col("kind") == "pair", F.struct("node", "high"))).over(by_size.rowsBetween(1 - SHORT_LIST, -1))
    tied = shared.withColumns({"apart": reach.isNull() | (percent * F.col("low") > 100 * reach), "smaller": smaller})
    centre = F.last(F.when(F.col("apart"), F.col("node")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    close = F.transform(F.filter("smaller", lambda s: percent * F.col("low") <= 100 * s["high"]), lambda s: s["node"])
    others = F.when(F.col("kind") == "pair", close).when(F.col("kind") == "member", F.array("name")).otherwise(F.array("centre"))
    found = tied.withColumn("centre", centre).select("node", F.explode(others).alias("least"), "kind")
    return found.where("kind = 'member' or node != least").distinct()


def least_difference(a: bytes, b: bytes) -> int:
    """At least so many shingles are in only one of two sets, by their sketches."""
    x, y = sorted((np.frombuffer(s, np.uint8).astype(np.int64) for s in (a, b)), key=len)
    return int(np.abs(y.reshape(-1, len(x)).sum(0) - x).sum()) if len(x) else 0


def _maybe_similar(pairs: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, least) whose sketches differ by no more than those of two similar sets may."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_difference(a, b) for a, b in zip(batch["sketch"].to_pylist(), batch["other"].to_pylist())]
            near = (100 + percent) * np.array(apart, np.int64) <= (100 - percent) * batch["sizes"].to_numpy()
            yield batch.select(["node", "least"]).filter(pa.array(near))

    one = heads.select("node", "sketch", "size")
    two = heads.select(F.col("node").alias("least"), F.col("sketch").alias("other"), F.col("size").alias("other_size"))
    both = pairs.join(one, "node").join(two, "least").select("node", "least", "sketch", "other", (F.col("size") + F.col("other_size")).alias("sizes"))
    return both.mapInArrow(run, "node long, least long")


def sketch_groups(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set, equal for every two that may be similar by their sketches.

    Sets that already have the same number are not compared, so a group of near copies takes few steps.
    """
    width = np.array([len(s) for s in sketches])
    root = np.arange(len(width))
    if not width.all():  # nothing is known of a set without a sketch
        return np.zeros_like(root)
    order = np.argsort(width, kind="stable")
    for cells in np.unique(width):
        later = order[np.searchsorted(width[order], cells):]
        grid = np.stack([np.frombuffer(sketches[k], np.uint8).reshape(-1, cells).sum(0, dtype=np.int32) for k in later])
        for i in range(int((width == cells).sum())):
            rest = i + 1 + np.flatnonzero(root[later[i + 1:]] != root[later[i]])
            apart = np.abs(grid[rest] - grid[i]).sum(1)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[later[rest]] + sizes[later[i]])
            if near.any():
                root[np.isin(root, root[later[rest[near]]])] = root[later[i]]
    return root


def _alike(members: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Links (node, least) that connect those sets of each list that may be similar; ``members`` has node and list."""
    def link(group: pa.Table) -> pa.Table:
        node = group["node"].to_numpy()
        _, first, of = np.unique(sketch_groups(group["sketch"].to_pylist(), group["size"].to_numpy(), percent), return_index=True, return_inverse=True)
        least = node[first[of]]
        return pa.table({"node": node[node != least], "least": least[node != least]})

    return members.join(heads.select("node", "sketch", "size"), "node").groupBy("list").applyInArrow(link, "node long, least long")


def overlaps(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Intersection size of every two of ``count`` sets, by scanning the inverted list of every shared shingle."""
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    head = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    length = np.diff(np.append(head, len(hashes)))
    out = np.zeros((count, count), np.float32)
    of = np.repeat(np.arange(len(head)), length)
    short = (length <= DENSE_LIST)[of]
    a, o = of[short], owner[short]
    for step in range(1, DENSE_LIST):
        same = a[step:] == a[:-step]
        if not same.any():
            break
        np.add.at(out, (o[:-step][same], o[step:][same]), 1)
    out += out.T
    dense = np.flatnonzero(length > DENSE_LIST)
    for low in range(0, len(dense), 4096):
        some = dense[low:low + 4096]
        inside = np.isin(of, some)
        grid = np.zeros((count, len(some)), np.float32)
        grid[owner[inside], np.searchsorted(some, of[inside])] = 1
        out += grid @ grid.T
    return out


def _connect(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each row's component in a matrix of links."""
    label = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _likely(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is in ``keys``, and few others: a broadcast bitmap of at most eight megabytes keeps the rest out of a shuffle."""
    slot = F.pmod(F.xxhash64("key"), F.lit(1 << WANTED_BITS)) + 1
    bitmap = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    marked = docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("bucket"))
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*docs.columns)


def _verified(docs: DataFrame, nodes: DataFrame, n: int, percent: int) -> DataFrame:
    """True links within the clusters; ``nodes`` has key, node, cluster and size of one document for each node.

    A large cluster is cut into blocks, and every two blocks meet in a group.
    """
    weight = F.greatest(F.col("size"), F.lit(LEAST_WEIGHT))
    total = nodes.groupBy("cluster").agg(F.ceil(F.sum(weight) / BLOCK_WEIGHT).cast("int").alias("blocks"))
    bins = int((nodes.agg(F.sum(weight)).first()[0] or 0) // BLOCK_WEIGHT) + 1
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = nodes.join(total, "cluster").withColumn("own", own)
    texts = _likely(docs, nodes).join(placed.select("key", "node", "cluster", "own", "blocks"), "key")  # they travel in less space than their sets
    pairs = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("part", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
             .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.xxhash64("cluster", "part"))))

    def link(group: pa.Table) -> pa.Table:
        cluster, node = group["cluster"].to_numpy(), group["node"].to_numpy()
        members: list[np.ndarray] = []
        for part in _parts(group.combine_chunks().to_batches()):
            made = ShingleSets(part.column("_text"), n)
            members += [made.hashes[i:j] for i, j in zip(made.first, made.first[1:])]
        order = np.argsort(cluster, kind="stable")
        a, b = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            sets = [members[i] for i in rows]
            size = np.array([len(s) for s in sets])
            both = overlaps(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), len(sets))
            linked = 100 * both >= percent * (size[:, None] + size - both)
            root = _connect(linked)
            moved = root != np.arange(len(root))
            a.append(node[rows[moved]])
            b.append(node[rows[root[moved]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return pairs.select("bin", "cluster", "node", "_text").groupBy("bin").applyInArrow(link, "a long, b long")


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 75) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Two documents are linked when 100 times the shingles they share is at least
    ``percent`` times all their shingles. Words are runs of anything but white
    space, A-Z lower-cased; fewer than ``n`` words are one shingle. A text that
    is null or has no word has no shingle and no link. Keys are unique
    integers; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("_text"))
    profile = _profile(docs, n)
    known = profile.where("chunk is null").select("key", "node", "size")
    small = known.where((F.col("size") > 0) & (F.col("size") <= 2 * LARGEST_LIGHT)).groupBy("size").count().collect()
    limit = light_boundary({r["size"]: r["count"] for r in small}, percent)
    lists = _unpacked(_lists(docs.where("_text is not null"), n, percent, limit, spark.sparkContext.broadcast(_rarity(profile))))
    linked = stored(_linked_sets(lists, percent), "shared-lists")

    heads = known.where("size > 0").groupBy("node").agg(F.min("key").alias("key"), F.max("size").alias("size"))
    sketches = profile.where("size > 0").groupBy("node").agg(F.first("sketch").alias("sketch"), F.max("size").alias("size"))
    loose = (linked.where("kind = 'tied'").select("node", "least").union(_maybe_similar(linked.where("kind = 'pair'"), sketches, percent))
             .union(_alike(linked.where("kind = 'member'").select("node", F.col("least").alias("list")), sketches, percent)))
    clusters = components(loose.toDF("a", "b"), "loose-clusters")
    members = stored(heads.join(clusters.select("node", F.col("root").alias("cluster")), "node"), "cluster-members")
    sure = linked.where("kind = 'sure'").select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = components(_verified(docs, members, n, percent).union(sure), "similar-groups")

    roots = stored(heads.join(groups, "node", "left").select("node", "key", F.coalesce("root", "node").alias("root")), "group-roots")
    named = look_up(roots, roots.groupBy("root").agg(F.min("key").alias("component_id")), "root").select("node", "component_id")
    return (look_up(known, named, "node")  # a set without shingles has no head, so it finds no name
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))
