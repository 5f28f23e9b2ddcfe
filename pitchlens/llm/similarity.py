"""Similarity join of documents by the Jaccard index of their word n-grams.

1. Every text becomes the set of its five-word shingles. Texts with equal sets are copies
   and go on as one node.
2. MinHash values are grouped into bands. Band and row counts follow from the similarity
   threshold and the share of similar pairs that must be found.
3. Nodes meet in one bucket per band. A large bucket is cut into blocks, and every pair of
   blocks is a unit of work of its own, so no task holds more than two blocks. A pair that
   meets in several bands belongs to the first of them and is looked at once.
4. Only nodes with such a pair carry their shingle sets into the unit, where the pairs are
   verified on the full sets. A unit returns one row per node: how many documents it is
   linked to, and a node that it is connected with. Pairs are never written out, so a group
   of near copies costs rows in proportion to its size.
5. The connections are contracted to connected groups.

Edge cases: texts without words are similar to nothing. Texts of fewer than five words
have one shingle, all their words. Case and punctuation don't count. Repeated rows are
copies of each other. Null ids are allowed; a group's id is its smallest non-null one. Where
different texts share an id, groups can't be told apart by it: number the rows and use that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.hashing import mixed, shingle_hashes, word_hashes
from pitchlens.llm.groups import connected, whole_groups
from pitchlens.llm.parts import bounded_parts, publish_texts
from pitchlens.session import publish

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
# Nodes of a bucket that are compared at a time with as many others.
BLOCK = 400


def bands_and_rows(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The most selective banding that finds pairs of ``similarity`` with probability ``recall``."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = word_hashes(texts)
    for a, b in zip(at, at[1:], strict=False):
        yield np.unique(shingle_hashes(words[a:b], size))


def node_of(shingles: np.ndarray) -> int | None:
    """Hash of a shingle set, null for the empty one."""
    if not len(shingles):
        return None
    return int(mixed(mixed(shingles, 2).sum(keepdims=True)).view(np.int64)[0])


def band_keys(shingles: np.ndarray, factors: np.ndarray, bands: int) -> np.ndarray:
    """One key per band from the smallest values under ``len(factors)`` hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(0, len(shingles), 8192):  # blocks that stay in the processor's cache
            part = shingles[i:i + 8192]
            for k, factor in enumerate(factors):
                least[k] = min(least[k], (part * factor).min())
        rows = least.reshape(bands, -1)
        keys = np.arange(bands, dtype=np.uint64)
        for column in rows.T:
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def sketches(df: DataFrame, key: str, text: str, bands: int, rows: int, size: int) -> DataFrame:
    """Per document: ``node`` (hash of its shingle set; null without words) and its band keys."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64), 1) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in bounded_parts(batch.column(1)):
                part = batch.slice(start, n)
                nodes, keys = [], []
                for s in shingle_sets(part.column(1).to_pylist(), size):
                    nodes.append(node_of(s))
                    keys.append(band_keys(s, factors, bands).view(np.int64) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "node", "keys"])

    return df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sketch, "id long, node long, keys array<long>")


def _flat(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def units(nodes: DataFrame, block: int) -> DataFrame:
    """Rows (bucket, lo, hi, band, side, node, copies, keys): who meets whom, at most two blocks a unit."""
    met = nodes.select("node", F.posexplode("keys").alias("band", "bucket"))
    sizes = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (met.join(sizes, "bucket").withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return placed.select("bucket", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"),
                         "band", (F.col("own") > F.col("other")).alias("second"), "node")


def first_meetings(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of one unit that share no band before the unit's."""
    width = len(table.column("keys")[0])
    keys = _flat(table.column("keys"), width)
    bucket, lo, hi, band, second = (table.column(c).to_numpy(zero_copy_only=False)
                                    for c in ("bucket", "lo", "hi", "band", "second"))
    new = np.concatenate([[True], (bucket[1:] != bucket[:-1]) | (lo[1:] != lo[:-1]) | (hi[1:] != hi[:-1])])
    unit = np.cumsum(new)
    left = np.arange(len(unit))
    for gap in range(1, len(unit)):
        left = left[left + gap < len(unit)]
        left = left[unit[left] == unit[left + gap]]
        if not len(left):
            return
        a = left[(lo[left] == hi[left]) | (second[left] != second[left + gap])]
        same = keys[a] == keys[a + gap]
        a = a[same.argmax(1) == band[a]]
        if len(a):
            yield a, a + gap


def with_pairs(rows: DataFrame) -> DataFrame:
    """The rows of ``units`` that have a pair to verify."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "lo", "hi"], 20_000):
            used = np.zeros(len(table), bool)
            for a, b in first_meetings(table):
                used[a] = used[b] = True
            yield from table.filter(pa.array(used)).to_batches()

    return _together(rows).mapInArrow(keep, rows.schema)


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")


def verified(rows: DataFrame, similarity: float) -> DataFrame:
    """Per unit and node: number of documents linked with it, and the first node of its connected part."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "lo", "hi"], 200):
            sets = table.column("shingles").combine_chunks()
            at, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
            sizes = np.diff(at)
            pairs = list(first_meetings(table))
            if not pairs:
                continue
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            # A pair whose set sizes differ too much can't be similar.
            near = np.minimum(sizes[a], sizes[b]) >= similarity * np.maximum(sizes[a], sizes[b])
            a, b = a[near], b[near]
            common = common_counts(values, at, a, b)
            linked = common >= similarity * (sizes[a] + sizes[b] - common) - 1e-9
            a, b = a[linked], b[linked]
            copies = table.column("copies").to_numpy()
            node = table.column("node").to_numpy()
            count = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
            first, before = node.copy(), None
            while before is None or (first != before).any():
                before = first.copy()
                np.minimum.at(first, a, first[b])
                np.minimum.at(first, b, first[a])
            used = count > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[used]), pa.array(count[used].astype(np.int64)), pa.array(first[used])],
                ["node", "links", "first"])

    return _together(rows).mapInArrow(links, "node long, links long, first long")


def common_counts(values: np.ndarray, at: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets ``a`` with the sets ``b``.

    The sets are marked in a matrix of members and shingles, some thousand shingles at a
    time, and products of its rows count what two sets share.
    """
    out = np.zeros(len(a), np.int64)
    if len(a) < 4 * len(at):
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            both = np.concatenate([values[at[x]:at[x + 1]], values[at[y]:at[y + 1]]])
            both.sort()
            out[i] = np.count_nonzero(both[1:] == both[:-1])
        return out
    member = np.repeat(np.arange(len(at) - 1), np.diff(at))
    _, column, seen = np.unique(values[at[0]:at[-1]], return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    member, column = member[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    products = np.zeros((len(at) - 1, len(at) - 1), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        marks = np.zeros((len(at) - 1, 4096), np.float32)
        marks[member[i:j], column[i:j] - start] = 1
        products += marks @ marks.T
    return products[a, b].astype(np.int64)


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY, recall: float = RECALL,
                      size: int = WORDS_PER_SHINGLE, block: int = BLOCK) -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_copies`` and ``n_links``.

    ``class_id`` is the smallest id among all documents connected by links, ``n_copies`` the
    number of other documents with an equal shingle set, and ``n_links`` the number of other
    documents of at least ``similarity``, copies included.
    """
    spark = df.sparkSession
    bands, rows = bands_and_rows(similarity, recall)
    all_rows = publish_texts(sketches(df, key, text, bands, rows, size), spark, "sketches")
    nodes = publish(all_rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"),
        F.min("keys").alias("keys")), spark, "nodes")
    about = nodes.select("node", "copies", "keys")
    met = publish(with_pairs(units(nodes, block).join(about, "node")), spark, "meetings")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n in bounded_parts(batch.column(0)):
                part = batch.slice(start, n)
                found = list(shingle_sets(part.column(0).to_pylist(), size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node_of(s) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                    ["node", "shingles"])

    # One document of each node that has a pair gives the node's shingles.
    no_id = F.lit(-2 ** 63)
    wanted = publish(nodes.join(met.select("node").distinct(), "node", "left_semi").select(
        F.coalesce("least_id", no_id).alias("_id")).distinct(), spark, "wanted")
    shingles = (df.select(F.coalesce(F.col(key).cast("long"), no_id).alias("_id"), F.col(text).alias("text"))
                .join(wanted, "_id", "left_semi").select("text")
                .mapInArrow(sets, "node long, shingles array<long>").dropDuplicates(["node"]))
    links = publish_texts(verified(met.join(shingles, "node"), similarity), spark, "links")
    groups = connected(links.where("node <> first").select("node", "first").distinct())
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (nodes.select("node", "copies", "least_id").join(counts, "node", "left")
                .join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    least = labelled.where("links is not null").groupBy("root").agg(F.min("least_id").alias("class_id"))
    classes = publish(labelled.where("links is not null or copies > 1").join(least, "root", "left").select(
        "node", F.coalesce("class_id", "least_id").alias("class_id"), (F.col("copies") - 1).alias("n_copies"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), spark, "classes")
    return all_rows.select("id", "node").join(classes, "node", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
