"""Helpers that keep an operator's own columns apart from those of its input."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def fields_of(row: str, df: DataFrame, without: Collection[str] = ()) -> list[Column]:
    """The columns of ``df`` out of the struct column ``row`` that holds them."""
    out = {name.lower() for name in without}
    return [F.col(row).getField(c).alias(c) for c in df.columns if c.lower() not in out]


def row_hash(df: DataFrame, *more: object) -> Column:
    """A hash of a row's numbers, texts and dates, and of further constants or columns."""
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.AtomicType)]
    return F.xxhash64(*plain, *[x if isinstance(x, Column) else F.lit(x) for x in more])
