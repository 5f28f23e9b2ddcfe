"""Nearest vectors by cosine, found with one-bit codes and checked on the vectors themselves.

Every vector is scaled to length one, its difference from a common centre is turned by a
random rotation, and of each turned component only the sign is kept. Together with three
numbers per vector (its product with the centre, a scale that corrects the code's own
error, and how far an estimate can be off) the packed signs give the cosine with any query
by counting bits. All vectors get a code; none is left out or sampled.

Queries are taken in blocks of bounded size. Each task reads its vectors in turn and
keeps the nearest so far of every query. A vector whose estimate, with its possible error,
stays below the worst of these is passed over; the cosines of the others are computed in
full. A query therefore meets every vector, and only the error bound can lose a neighbour.

Edge cases: vectors that are null, zero, or hold null or non-finite components take no part,
nor do vectors of another length than most. Equal cosines rank by smaller id. A query's own
id is no neighbour of it. Repeated rows count once; of different vectors under one id the
nearest counts, and a repeated query is asked with its smallest vector. Rows without an id
take no part. Extra columns are ignored, and with fewer vectors than wanted all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.session import publish

# Chance that an estimate stays within its error bound; over 99% of the neighbours are found with it.
RECALL = 0.98
QUERY_LEVELS = 4  # bits of a query's turned components
QUERY_BYTES = 8 << 20  # of one block of queries
PAIRS = 1 << 20  # estimated at a time
FOUND = "query_id long, vec_id long, score double"


@lru_cache(maxsize=2)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as unsigned 64-bit words."""
    full = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    full[:, :bits.shape[1]] = bits
    return np.packbits(full, axis=1).view(np.uint64)


def codes(units: np.ndarray, centre: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Packed signs of the vectors, their products with the centre, correction scales and errors."""
    size = units.shape[1]
    rest = units - centre
    length = np.linalg.norm(rest, axis=1)
    turned = rest @ rotation(size, seed)
    # Product of the vector's direction with that of its code; 0 only at the centre itself.
    agree = np.abs(turned).sum(1) / np.sqrt(size) / np.where(length > 0, length, 1)
    agree = np.where(length > 0, agree, 1.0)
    error = length * np.sqrt(np.maximum(1 - agree ** 2, 0)) / agree / np.sqrt(max(size - 1, 1))
    return packed(turned > 0), units @ centre, length / agree, error


class QueryBlock:
    """Queries with their components cut to a few levels, whose bits are packed level by level."""

    def __init__(self, ids: np.ndarray, units: np.ndarray, centre: np.ndarray, seed: int, recall: float, k: int):
        size = units.shape[1]
        self.ids, self.units, self.k, self.size = ids, units, k, size
        rest = units - centre
        turned = rest @ rotation(size, seed)
        self.low = turned.min(1, initial=0)
        top = 2 ** QUERY_LEVELS - 1
        self.step = np.maximum((turned.max(1, initial=0) - self.low) / top, 1e-30)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = np.stack([packed((levels >> b) & 1 > 0) for b in range(QUERY_LEVELS)])
        self.total = levels.sum(1, dtype=np.int64)
        self.offset = rest @ centre
        sure = NormalDist().inv_cdf(recall)
        self.spread = sure * np.linalg.norm(rest, axis=1)
        cut = turned - self.low[:, None] - levels * self.step[:, None]
        self.cut = sure * np.linalg.norm(cut, axis=1) / np.sqrt(size)
        # The nearest so far: rows (query, id, cosine).
        self.query, self.vec, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.worst = np.full(len(ids), -np.inf)

    def highest(self, part: slice, code: np.ndarray, middle: np.ndarray, scale: np.ndarray,
                error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated cosines of the block's ``part`` with coded vectors, and the highest that they can be."""
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)
        both = np.zeros((part.stop - part.start, len(code)), np.float32)
        for bit, plane in enumerate(self.planes[:, part]):
            for word in range(code.shape[1]):
                both += np.bitwise_count(plane[:, word, None] & code[None, :, word]) * np.float32(1 << bit)
        # The code stands for components of plus and minus one over the root of the size.
        low, step = self.low[part, None], self.step[part, None]
        product = step * (2 * both - self.total[part, None]) + low * (2 * ones - self.size)
        estimate = middle + self.offset[part, None] + scale * product / np.sqrt(self.size)
        return estimate, estimate + error * self.spread[part, None] + scale * self.cut[part, None]

    def meet(self, ids: np.ndarray, units: np.ndarray, *coded: np.ndarray) -> None:
        """Keep the nearest of these vectors and those kept so far."""
        if not len(ids):
            return
        step = max(1, PAIRS // len(ids))
        for start in range(0, len(self.ids), step):
            part = slice(start, min(start + step, len(self.ids)))
            estimate, highest = self.highest(part, *coded)
            own = self.ids[part, None] == ids[None, :]
            if np.isneginf(self.worst[part]).any() and len(ids) > self.k:
                # The best estimates give first cosines to compare with.
                first = np.argpartition(-np.where(own, -np.inf, estimate), self.k - 1, axis=1)[:, :self.k]
                self.add(np.repeat(np.arange(part.start, part.stop), self.k), first.ravel(), ids, units)
            query, vec = np.nonzero((highest >= self.worst[part, None]) & ~own)
            self.add(query + part.start, vec, ids, units)

    def add(self, query: np.ndarray, vec: np.ndarray, ids: np.ndarray, units: np.ndarray) -> None:
        score = np.concatenate([np.zeros(0)] + [
            (self.units[query[i:i + PAIRS // 8]] * units[vec[i:i + PAIRS // 8]]).sum(1)
            for i in range(0, len(query), PAIRS // 8)])
        near = (score >= self.worst[query]) & (self.ids[query] != ids[vec])
        query = np.concatenate([self.query, query[near]])
        vec, score = np.concatenate([self.vec, ids[vec[near]]]), np.concatenate([self.score, score[near]])
        order = np.lexsort([-score, vec, query])  # an id counts once, with its best cosine
        query, vec, score = query[order], vec[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
        query, vec, score = query[new], vec[new], score[new]
        order = np.lexsort([vec, -score, query])
        query, vec, score = query[order], vec[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.worst[query[rank == self.k - 1]] = score[rank == self.k - 1]
        keep = rank < self.k
        self.query, self.vec, self.score = query[keep], vec[keep], score[keep]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, initial=0, keepdims=True)  # keeps very large and small squares in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def usable(vector: str, size: int) -> Column:
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(value) == size) & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def vector_index(df: DataFrame, key: str = "vec_id", vector: str = "embedding", seed: int = 17) -> DataFrame:
    """One row per usable vector: id, vector, code and correction numbers, with the centre in ``centre``."""
    sizes = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").first()
    size = most["size"] if most else 1
    rows = df.where(F.col(key).isNotNull() & usable(vector, size)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(size), 0
        for batch in batches:
            total += matrix(batch.column(0), size).sum(0)
            n += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()]), pa.array([n])], ["total", "n"])

    parts = rows.select("vector").mapInArrow(sums, "total array<double>, n long")
    mean = parts.agg(*[F.sum(F.get("total", F.lit(i))) for i in range(size)], F.sum("n")).first()
    centre = np.array([x or 0.0 for x in mean[:-1]]) / max(mean[-1] or 0, 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, *numbers = codes(matrix(batch.column(1), size), centre, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(signs.view(np.int64).tolist(), pa.list_(pa.int64())), *map(pa.array, numbers)],
                ["id", "vector", "code", "middle", "scale", "error"])

    index = publish(rows.mapInArrow(encode, "id long, vector array<double>, code array<long>, middle double, "
                                            "scale double, error double"), df.sparkSession, "vector-index")
    return index.withMetadata("code", {"size": size, "seed": seed, "centre": centre.tolist()})


def nearest(index: DataFrame, queries: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest indexed vectors of every row of ``index`` for which ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine.
    """
    spark = index.sparkSession
    about = index.schema["code"].metadata
    size, seed, centre = about["size"], about["seed"], np.array(about["centre"])
    asked = publish(index.where(queries).groupBy("id").agg(F.min("vector").alias("vector")), spark, "queries")
    blocks = max(1, -(-asked.count() * size * 8 // QUERY_BYTES))
    found = []
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if not len(block):
            continue
        ids = block["id"].to_numpy()
        sent = spark.sparkContext.broadcast((ids, matrix(block["vector"].combine_chunks(), size)))
        near = publish(index.mapInArrow(search(sent, size, centre, seed, recall, k), FOUND), spark, "nearest")
        sent.destroy()
        found.append(near)
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = every.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(sent, size: int, centre: np.ndarray, seed: int, recall: float, k: int):
    """The work of a task: the nearest of its vectors for each query of the block ``sent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = QueryBlock(*sent.value, centre, seed, recall, k)
        for batch in batches:
            signs = batch.column(2).flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
            block.meet(batch.column(0).to_numpy(), matrix(batch.column(1), size), signs,
                       *[batch.column(i).to_numpy() for i in (3, 4, 5)])
        yield pa.RecordBatch.from_arrays([pa.array(block.ids[block.query]), pa.array(block.vec), pa.array(block.score)],
                                         ["query_id", "vec_id", "score"])

    return run
