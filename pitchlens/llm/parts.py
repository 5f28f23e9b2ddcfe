"""Parts of Arrow data that fit in memory whatever the texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pitchlens.session import publish

BYTES = 1 << 20
ROWS = 2000
# Rows that go to a Python worker at a time where they hold whole texts.
TEXTS_PER_BATCH = 1000


def bounded_parts(texts: pa.Array, most_bytes: int = BYTES, most_rows: int = ROWS) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of ``texts``, each of about ``most_bytes`` at most.

    A longer text forms a part of its own.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + most_bytes, "right"))
        stop = min(max(stop, start + 1), start + most_rows, len(texts))
        yield start, stop - start
        start = stop


def publish_texts(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """``publish`` for a table made from whole texts by Python workers.

    Spark counts the rows of the batches that it sends, not their bytes, and both sides hold a
    batch in memory, so batches of long texts get fewer rows. The session's setting comes back.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), TEXTS_PER_BATCH) if int(before) > 0 else TEXTS_PER_BATCH)
    try:
        return publish(df, spark, name)
    finally:
        spark.conf.set(setting, before)
