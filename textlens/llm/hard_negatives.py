"""Hard negatives: rows of another class that score close below an anchor's own positives.

Scores are exact inner products of whole numbers, and the search is exhaustive,
but most scores need not be computed. Every vector stores its angles to a few
reference directions, the mean directions of the largest classes. Two angles to
one direction bound the angle between two vectors, and with the lengths their
score. Rows lie sorted by class and angle, so the bounds hold for a whole tile of
rows at once, and only tiles that may reach an anchor's window are scored.

Anchors are taken in blocks of a bounded size. Each block is broadcast and meets
every row where it lies; tasks return the best few rows of each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.llm.tables import fresh_folder, stored

BLOCK_VALUES = 1 << 19  # components of the anchors broadcast together
TILE = 256
REFERENCES = 16
HELD = 1 << 18  # found rows a task keeps before it drops all but the best
LONGEST = 2.0 ** 31  # so every score fits into 64 bits
EXACT = 2.0 ** 53  # products of lengths below it make every sum exact in doubles
SLACK = 1e-7  # more than the rounding error of a stored angle

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column: pa.ChunkedArray | pa.Array, kind=None) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1 if len(column) else 1).astype(kind or flat.dtype, copy=False)


@dataclass
class Asked:
    """A block of anchors, and the windows of scores that are searched for them; ``owner`` is a window's anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    owner: np.ndarray
    name: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int


def score_bounds(norms: np.ndarray, angles: np.ndarray, tile_norms: np.ndarray, tile_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each anchor's scores with the rows of a tile, from lengths and angles to the references alone."""
    nearest, farthest = tile_angles.min(0) - SLACK, tile_angles.max(0) + SLACK
    least = np.maximum(np.maximum(angles - farthest, nearest - angles), 0).max(1, initial=0)
    around = np.minimum(angles + farthest, 2 * np.pi - angles - nearest)
    most = np.minimum(around, np.pi).min(1, initial=np.pi)
    low, high = np.cos(np.minimum(most + SLACK, np.pi)), np.cos(np.maximum(least - SLACK, 0))
    short, long = tile_norms.min(), tile_norms.max()
    room = norms * long * 1e-9 + 1
    return norms * np.where(low > 0, short, long) * low - room, norms * np.where(high > 0, long, short) * high + room


def _best(window: np.ndarray, score: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Which found rows are among the ``keep`` best of their window, and their places there."""
    order = np.lexsort((ids, -score, window))
    w = window[order]
    place = np.arange(len(w)) - np.searchsorted(w, w)
    return order[place < keep], place[place < keep]


def _search(rows: DataFrame, asked) -> DataFrame:
    """(anchor, name, score, id): each task's best rows for every window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = asked.value
        floor = q.low.copy()  # rises to the score that a row must reach to be among the best
        found = [np.zeros(0, np.int64)] * 3
        fresh: list[tuple[np.ndarray, ...]] = []

        def merge() -> list[np.ndarray]:
            window, score, ids = (np.concatenate([found[k], *(f[k] for f in fresh)]) for k in range(3))
            best, place = _best(window, score, ids, q.keep)
            last = best[place == q.keep - 1]
            floor[window[last]] = np.maximum(floor[window[last]], score[last])
            fresh.clear()
            return [window[best], score[best], ids[best]]

        for batch in batches:
            ids, labels, norms = (batch.column(c).to_numpy() for c in ("id", "label", "norm"))
            vectors, angles = _matrix(batch.column("v")), _matrix(batch.column("angles"))
            for at in range(0, len(ids), TILE):
                tile = slice(at, at + TILE)
                lower, upper = score_bounds(q.norms, q.angles, norms[tile], angles[tile])
                classes = np.unique(labels[tile])
                if q.same_label:
                    possible = np.isin(q.labels, classes)
                else:
                    possible = (q.labels != classes[0]) | (len(classes) > 1)
                windows = np.flatnonzero(possible[q.owner] & (upper[q.owner] >= floor) & (lower[q.owner] <= q.high))
                if not len(windows):
                    continue
                anchors, of = np.unique(q.owner[windows], return_inverse=True)
                exact = q.norms[anchors].max() * norms[tile].max() < EXACT
                kind = np.float64 if exact else np.int64
                scores = (q.vectors[anchors].astype(kind) @ vectors[tile].astype(kind).T)[of]
                w, r = np.nonzero((scores >= floor[windows][:, None]) & (scores <= q.high[windows][:, None]))
                anchor = q.owner[windows[w]]
                fits = ((labels[tile][r] == q.labels[anchor]) == q.same_label) & (ids[tile][r] != q.ids[anchor])
                fresh.append((windows[w[fits]], scores[w[fits], r[fits]].astype(np.int64), ids[tile][r[fits]]))
                if sum(len(f[0]) for f in fresh) > HELD:
                    found = merge()
        window, score, ids = merge()
        for at in range(0, len(window), 1 << 16):
            w = window[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(q.ids[q.owner[w]]), pa.array(q.name[w]), pa.array(score[at:at + len(w)]), pa.array(ids[at:at + len(w)])],
                                             ["anchor", "name", "score", "id"])

    return rows.mapInArrow(run, "anchor long, name long, score long, id long")


def _mean_directions(rows: DataFrame, dims: int) -> np.ndarray:
    """Unit vectors towards the means of the largest classes."""
    largest = np.array(sorted(r.label for r in rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(REFERENCES).collect()), np.int64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(largest), dims))
        for batch in batches:
            labels = batch.column("label").to_numpy()
            known = np.isin(labels, largest)
            np.add.at(total, np.searchsorted(largest, labels[known]), _matrix(batch.column("v"), np.float64)[known])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    out = np.zeros(len(largest) * dims)
    for r in rows.select("label", "v").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).collect():
        out[r.place] = r.total
    out = out.reshape(-1, dims)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return (out / np.maximum(length, 1e-300))[length[:, 0] > 0]


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """The rows with their lengths and angles to the references, sorted within each task by class and angle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), np.float64)
            norm = np.sqrt((x * x).sum(1))
            angles = np.arccos(np.clip(x @ references.T / np.maximum(norm, 1e-300)[:, None], -1, 1))
            near = angles.min(1, initial=np.pi)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * len(references), pa.int32()), pa.array(angles.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), lists, pa.array(near)], [*batch.schema.names, "norm", "angles", "near"])

    return rows.mapInArrow(run, "id long, label long, anchor boolean, v array<long>, norm double, angles array<double>, near double").sortWithinPartitions("label", "near")


def _usable(vectors: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int) -> tuple[DataFrame, int]:
    """One row for each key: id, label, anchor, v; and the length of the vectors."""
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    whole = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), is_anchor.alias("anchor"), F.col(vector).cast("array<double>").alias("x"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull() & finite)
             .select("id", "label", F.coalesce("anchor", F.lit(False)).alias("anchor"), F.transform("x", lambda x: F.floor(x * scale)).alias("v"))
             .where(length < LONGEST))
    common = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = common.n if common else 0
    one = F.min(F.struct("label", "v", "anchor")).alias("row")
    return whole.where(F.size("v") == dims).groupBy("id").agg(one).select("id", "row.label", "row.anchor", "row.v"), dims


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Per anchor and positive the best rows of other labels that score ``least`` to ``most`` percent of the positive.

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. Anchors are the rows that fulfil ``is_anchor``,
    and their positives the ``positives`` other rows of their label with the
    highest scores. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score; equal scores go to the smaller key.

    Rows take no part if key, label or vector is null, if a component is null or
    not finite, if the vector is of another length than most or has none, or if it
    is 2^31 or longer once scaled. Of rows with one key the one with the smallest
    label, then vector, counts. Anchors without a positive or a negative have no rows.
    """
    spark = vectors.sparkSession
    usable, dims = _usable(vectors, is_anchor, key, vector, label, scale)
    if not dims:
        return spark.createDataFrame([], RESULT)
    usable = stored(usable, "labelled-vectors")
    rows = stored(_with_angles(usable, _mean_directions(usable, dims)), "vectors-with-angles")
    anchors = rows.where("anchor").select("id", "label", "v", "norm", "angles")
    n_anchors = anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], RESULT)
    blocks = n_anchors * dims // BLOCK_VALUES + 1
    path = fresh_folder(spark, "anchor-blocks")
    anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).write.partitionBy("block").parquet(path)
    found = fresh_folder(spark, "hard-negatives")
    for r in spark.read.parquet(path).select("block").distinct().collect():
        block = spark.read.schema(anchors.schema).parquet(f"{path}/block={r.block}")
        _mine_block(spark, rows, block, positives, negatives, least, most).write.parquet(f"{found}/{r.block}")
    return spark.read.schema(RESULT).option("recursiveFileLookup", "true").parquet(found)


def _percent(score: np.ndarray, share: int, up: bool = False) -> np.ndarray:
    """``share`` percent of whole numbers, rounded down or up, without leaving 64 bits."""
    part = score % 100 * share
    return score // 100 * share + (-(-part // 100) if up else part // 100)


def _mine_block(spark: SparkSession, rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """The result for one block of anchors; the driver holds the block and its positives."""
    t = anchors.orderBy("id").toArrow()
    ids, labels, norms = (t[c].to_numpy() for c in ("id", "label", "norm"))
    block = ids, labels, _matrix(t["v"]), norms, _matrix(t["angles"])

    def best(owner, name, low, high, same_label: bool, keep: int) -> DataFrame:
        asked = spark.sparkContext.broadcast(Asked(*block, owner, name, low, high, same_label, keep))
        order = Window.partitionBy("anchor", "name").orderBy(F.desc("score"), "id")
        return _search(rows, asked).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    everything = np.iinfo(np.int64)
    n = len(ids)
    near = best(np.arange(n), np.zeros(n, np.int64), np.full(n, everything.min), np.full(n, everything.max), True, positives).toArrow()
    score = near["score"].to_numpy()
    negative = best(np.searchsorted(ids, near["anchor"].to_numpy()), near["id"].to_numpy(), _percent(score, least, up=True), _percent(score, most), False, negatives)
    table = spark.createDataFrame(near.select(["anchor", "id", "score"]).rename_columns(["anchor", "name", "positive_score"]))
    return (negative.join(F.broadcast(table), ["anchor", "name"])
            .select(F.col("anchor").alias("anchor_id"), F.col("name").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
