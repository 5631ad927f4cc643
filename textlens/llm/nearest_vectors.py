"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the vectors with a fast pseudo-rotation (random signs and a
Hadamard transform, three times) and files every vector under its nearest
signed axis. A query probes the axes nearest to it in every table, and the
candidates met there are ranked by their exact inner product.

Vectors are filed in bands of similar length, so a few long ones do not press
the others into one cell. Queries that meet too few candidates are compared
with all vectors.

Equal vectors are searched once. Cells that hold many vectors or queries are
split into blocks, so no task grows with a popular cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.tables import stored

BLOCK = 8192


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, scaled to keep lengths; the width must be a power of two."""
    n, width, step = *x.shape, 1
    x = x.copy()
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        step *= 2
    return x / np.sqrt(width)


def signed_axes(x: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each unit vector after the table's rotation, nearest first."""
    rng = np.random.default_rng([seed, table])
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    both = np.concatenate([x, -x], 1)
    if probes == 1:
        return both.argmax(1)[:, None]
    near = np.argpartition(-both, min(probes, both.shape[1] - 1), axis=1)[:, :probes]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(both, near, 1), axis=1, kind="stable"), 1)


def nearest_vectors(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                    tables: int = 12, probes: int = 12, seed: int = 7) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, itself excluded.

    ``is_query`` is a condition on the columns of ``vectors``. Returns
    ``query_id, rank, <key>, score``; ties go to the smaller key, and a query
    gets fewer rows only if there are no more. Vectors that are null, zero, of another
    length than most, or that hold null or non-finite values take no part.
    Keys are unique integers. With the default tables and probes, recall is
    about 0.98 on vectors without any clusters and higher on clustered ones.
    """
    spark = vectors.sparkSession
    finite = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
              .where(F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    common = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("c")).orderBy(F.desc("c"), "n").first()
    dims = common.n if common else 1
    top = F.array_max(F.transform("v", F.abs))
    usable = (usable.where(F.size("v") == dims)
              .withColumn("length", top * F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + (x / top) * (x / top))))
              .withColumn("band", F.round(2 * F.log2("length")).cast("int")))  # from one band to the next, lengths grow by the root of two

    # one member of each set of equal vectors stands for all; only its k + 1 smallest keys can be among the nearest
    same = Window.partitionBy("v").orderBy("id")
    members = stored(usable.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                     .withColumn("head", F.min("id").over(Window.partitionBy("v"))), "vector-members")
    asking = stored(usable.where("query").select("id", "v").join(members.where("place = 1").select("head", "v"), "v").select("id", "head"), "vector-queries")
    levels = members.groupBy("band").agg(F.max("length").alias("longest")).orderBy("band").collect()
    bands, longest = np.array([r.band for r in levels]), np.array([r.longest for r in levels])
    width = 1 << int(dims).bit_length()  # one place more than the vector at least
    axes = 2 * width

    def hashed(x: np.ndarray, asks: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells that each vector lies in, and those that each query looks into: the same ones of every band."""
        own = np.searchsorted(bands, band)
        unit, query = np.zeros((len(x), width)), np.zeros((int(asks.sum()), width))
        unit[:, :dims] = x / longest[own][:, None]  # the extra place makes all lengths one, and nearest the largest inner product
        unit[:, dims] = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(1)))
        query[:, :dims] = x[asks] / np.linalg.norm(x[asks], axis=1, keepdims=True)
        at = np.concatenate([signed_axes(unit, t, 1, seed) + t * axes for t in range(tables)], 1)
        asked = np.concatenate([signed_axes(query, t, probes, seed) + t * axes for t in range(tables)], 1)
        return at + own[:, None] * tables * axes, np.concatenate([asked + b * tables * axes for b in range(len(bands))], 1)

    def everything(x: np.ndarray, asks: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((len(x), 1), np.int64), np.zeros((int(asks.sum()), 1), np.int64)

    def best(df: DataFrame, by: str, of: str, n: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), of))).where(F.col("rank") <= n)

    def search(asking: DataFrame, places, n_cells: int) -> DataFrame:
        """The best rows for each query among the vectors that share a cell with it."""
        points = (members.where("place = 1").select("id", "v", "band")
                  .join(asking.select(F.col("head").alias("id")).distinct().withColumn("asks", F.lit(True)), "id", "left")
                  .select("id", "v", "band", F.coalesce("asks", F.lit(False)).alias("asks")))
        heads = best(_meet(points, places, n_cells, dims, k), "head", "near", k + 1).drop("rank")
        ids = best(heads.join(members.select(F.col("head").alias("near"), "id"), "near"), "head", "id", k + 1).drop("rank", "near")
        answers = asking.withColumnRenamed("id", "query_id").join(ids, "head").where("id != query_id")
        return (best(answers, "query_id", "id", k)
                .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score"))

    if common and common.c <= 50 * k:  # the best k are then mostly far away, where hashing does not find them
        return search(asking, everything, 1)
    found = stored(search(asking, hashed, len(bands) * tables * axes), "vector-answers")
    met = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("met"))
    short = stored(asking.join(met, "id", "left").where(F.coalesce("met", F.lit(0)) < min(k, common.c - 1 if common else 0)).select("id", "head"), "vector-short")
    if short.isEmpty():
        return found
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(search(short, everything, 1))


def _meet(points: DataFrame, places, n_cells: int, dims: int, k: int) -> DataFrame:
    """(head, near, score) of the nearest points to each asking one in every cell that ``places`` gives both."""
    def cells(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        x = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        return x, asks, *places(x, asks, batch.column("band").to_numpy())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, n_cells), np.int64)
        for batch in batches:
            _, _, at, asked = cells(batch)
            total += [np.bincount(c.ravel(), minlength=total.shape[1]) for c in (at, asked)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.shape[1])), *map(pa.array, total)], ["cell", "points", "queries"])

    blocks = np.ones((2, n_cells), np.int64)
    for r in (points.mapInArrow(count, "cell long, points long, queries long").groupBy("cell")
              .agg(F.sum("points").alias("points"), F.sum("queries").alias("queries")).collect()):
        blocks[:, r.cell] = [r.points // BLOCK + 1, r.queries // BLOCK + 1]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                part = batch.slice(low, 1024)
                x, asks, at, asked = cells(part)
                ids = part.column("id").to_numpy()
                for own, home, mine, other, query in ((np.arange(len(x)), at, 0, 1, False), (np.flatnonzero(asks), asked, 1, 0, True)):
                    cell, row = home.ravel(), np.repeat(own, home.shape[1])
                    copies = blocks[other][cell]  # every block of the one side meets every block of the other
                    cell, row = np.repeat(cell, copies), np.repeat(row, copies)
                    across = np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
                    inside = ids[row] % blocks[mine][cell]
                    block = across * blocks[0][cell] + inside if not query else inside * blocks[0][cell] + across
                    yield pa.RecordBatch.from_arrays([
                        pa.array(cell), pa.array(block), pa.array(np.full(len(cell), query)), pa.array(ids[row]),
                        pa.array([x[i].tobytes() for i in row], pa.binary())], ["cell", "block", "query", "id", "v"])

    def rank(group: pa.Table) -> pa.Table:
        query = group["query"].to_numpy()
        ids = group["id"].to_numpy()
        x = np.frombuffer(b"".join(group["v"].to_pylist()), np.float64).reshape(-1, dims)
        mine, theirs, points_, names = x[query], ids[query], x[~query], ids[~query]
        out_q, out_i, out_s = [], [], []
        for low in range(0, len(mine) if len(names) else 0, 512):
            scores = mine[low:low + 512] @ points_.T
            n = min(k + 1, len(names))
            least = -np.partition(-scores, n - 1, axis=1)[:, n - 1:n]
            q, near = np.nonzero(scores >= least)  # more than n where scores are equal: the smallest ids stay
            s = scores[q, near]
            order = np.lexsort((names[near], -s, q))
            order = order[np.arange(len(q)) - np.searchsorted(q, q) < n]
            out_q.append(theirs[low:low + 512][q[order]])
            out_i.append(names[near[order]])
            out_s.append(s[order])
        join = (lambda a, t: np.concatenate(a) if a else np.zeros(0, t))
        return pa.table({"head": join(out_q, np.int64), "near": join(out_i, np.int64), "score": join(out_s, np.float64)})

    return (points.mapInArrow(file, "cell long, block long, query boolean, id long, v binary")
            .groupBy("cell", "block").applyInArrow(rank, "head long, near long, score double")
            .groupBy("head", "near").agg(F.max("score").alias("score")))
