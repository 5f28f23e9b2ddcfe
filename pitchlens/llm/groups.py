"""Helpers for work on groups of rows: whole groups from sorted batches, and connected groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.session import publish


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or more from batches sorted by ``keys``, cut only between groups."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            held.append(part)
            count += len(part)
            if count < 2 * rows:
                continue
            table = pa.Table.from_batches(held)
            new = np.zeros(count - 1, bool)
            for k in keys:
                column = table.column(k).to_numpy()
                new |= column[1:] != column[:-1]
            last = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            if last:
                yield table.slice(0, last)
            held = table.slice(last).to_batches()
            count -= last
    if count:
        yield pa.Table.from_batches(held)


def connected(edges: DataFrame, a: str = "node", b: str = "first") -> DataFrame:
    """The smallest node (``root``) of the connected group of every node of ``edges``.

    Alternates two contractions until nothing changes: every node's larger neighbours are
    tied to its smallest neighbour, then its smaller ones and itself. The number of rounds
    grows with the logarithm of a group's size, and no step gathers a group in one task.
    """
    spark = edges.sparkSession

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        """Links (u, v), u > v, after tying neighbours to the least one."""
        seen = links.union(links.select("v", "u")) if larger else links
        least = seen.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        pairs = seen.join(least, "u")
        if larger:
            out = pairs.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            out = pairs.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
                least.select("u", F.col("m").alias("v")))
        return out.where("u <> v").distinct()

    links = publish(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                    .where("u <> v").distinct(), spark, "edges")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        links = publish(tied(tied(links, True), False), spark, "edges")
