"""Left lookups of dimension attributes, with a size-checked broadcast.

A dimension side is broadcast only after a check that it holds at most
``max_rows`` rows (the count stops at ``max_rows + 1``) and at most
``max_bytes`` bytes: fixed-width columns count their width from the schema,
and strings and other variable columns count their measured length. Above
either bound the join is left to the planner, which shuffles both sides, or
with adaptive execution switches to a broadcast once it has measured the side.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Bytes per value of fixed-width types, and a per-row allowance for the row layout.
FIXED_WIDTHS = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
                T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
                T.TimestampNTZType: 8, T.DecimalType: 16}
ROW_OVERHEAD_BYTES = 16


def size_aggregates(df: DataFrame) -> tuple[Column, Column]:
    """(rows, bytes) aggregates of ``df``: its row count and an upper bound of its size in memory."""
    fixed = ROW_OVERHEAD_BYTES
    measured = []
    for field in df.schema.fields:
        width = FIXED_WIDTHS.get(type(field.dataType))
        column = F.col(f"`{field.name}`")
        if width is not None:
            fixed += width
        elif isinstance(field.dataType, (T.StringType, T.BinaryType)):
            measured.append(F.coalesce(F.octet_length(column), F.lit(0)))
        else:
            measured.append(F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)))
    rows = F.count(F.lit(1))
    variable = F.sum(reduce(add, measured)) if measured else F.lit(0)
    return rows.alias("rows"), (rows * F.lit(fixed) + F.coalesce(variable, F.lit(0))).alias("bytes")


def fits_broadcast(rows: int, size: int, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return rows <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` is within both bounds, else ``df`` unchanged."""
    probe = df.agg(*size_aggregates(df)).first()
    if fits_broadcast(probe["rows"], probe["bytes"], max_rows, max_bytes):
        return F.broadcast(df)
    return df


def attach(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str], max_rows: int | None = DEFAULT_BROADCAST_ROWS,
           how: str = "left", small: bool | None = None) -> DataFrame:
    """Add ``dim`` columns to ``fact`` by ``fact_key == dim_key``.

    ``columns`` maps each new column name to its ``dim`` column. Unmatched fact
    rows stay with nulls (a left join); a repeated dimension key repeats rows.
    ``small`` is the outcome of a size check already made; without it the side
    is counted here, and ``max_rows=None`` leaves the
    choice to the planner.
    """
    side = dim.select(F.col(dim_key).alias("_lookup_key"),
                      *[F.col(src).alias(dst) for dst, src in columns.items()])
    if small is True:
        side = F.broadcast(side)
    elif small is None and max_rows is not None:
        side = bounded_broadcast(side, max_rows)
    joined = fact.join(side, fact[fact_key] == side["_lookup_key"], how)
    return joined.drop("_lookup_key")
