"""Bounded samples of labelled texts to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fitting_sample(texts: DataFrame, labels: DataFrame, key: str, text: str, label: str,
                   rows: int, most_bytes: int = 32 << 20, seed: int = 11) -> pd.DataFrame:
    """At most ``rows`` labelled whole texts of ``most_bytes`` together, drawn by a seeded hash of their key.

    ``labels`` holds ``key`` and ``label``. Of repeated keys the least label and text are
    taken, so every key gives one row at most. Texts are never cut: long ones leave room for
    fewer, and one of over a sixteenth of the bytes is not drawn. The order is fixed.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.min(label).alias("label"))
              .select(F.col(key).alias("key"), "label", F.xxhash64(F.col(key), F.lit(seed)).alias("draw"))
              .orderBy("draw", "key").limit(rows))
    found = (texts.where(F.octet_length(text) <= most_bytes // 16).select(F.col(key).alias("key"), F.col(text).alias("text"))
             .join(F.broadcast(chosen), "key")  # at most ``rows`` keys
             .groupBy("key", "label", "draw").agg(F.min("text").alias("text")))
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy("draw", "key"))  # over ``rows`` rows at most
    return (found.withColumn("so_far", so_far).where(F.col("so_far") <= most_bytes)
            .toPandas().sort_values(["draw", "key"], ignore_index=True)[["text", "label"]])
