"""Newest snapshot per entity in a dated history.

The newest row of an entity is the one on the latest calendar day (time of day
ignored); rows of that day tie and the smallest load order (``seq``) wins.
Undated rows count only when the entity has no dated row. Missing measures in
the winning row stay missing; they are not filled from older rows.

The choice is made by ``max_by`` aggregates over one ordering key. Their
partial aggregation keeps one row per entity in every map task before the
shuffle, so an entity holding a large share of all rows costs no more shuffle
than any other, and exact repeated rows cannot change the winner. When only
fixed-width columns are wanted, the key is a single number and the aggregate
hashes instead of sorting the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.operators.lookups import bounded_broadcast
from pitchlens.session import publish

_NO_DAY = "0001-01-01"
_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def snapshot_day(ts: Column) -> Column:
    """The calendar day of a snapshot time."""
    return F.to_date(ts)


def newest_rank(date_col: str = "date", order_col: str = "seq") -> Column:
    """Ordering key whose maximum is the newest snapshot row."""
    return F.struct(
        F.col(date_col).isNotNull().alias("dated"),
        F.coalesce(snapshot_day(F.col(date_col)), F.lit(_NO_DAY).cast("date")).alias("day"),
        (-F.col(order_col)).alias("earliest_load"),
    )


def newest_number(date_col: str = "date", order_col: str = "seq") -> Column:
    """The order of :func:`newest_rank` as one decimal: the day, then the load order backwards.

    Undated rows get a day before every other; rows without a load order come last in their day.
    """
    day = F.coalesce(F.unix_date(snapshot_day(F.col(date_col))), F.lit(-10 ** 9)).cast("decimal(10,0)")
    load = F.coalesce(F.col(order_col).cast("decimal(19,0)"), F.lit(2 ** 63 - 1).cast("decimal(19,0)"))
    return day * F.lit("1" + "0" * 19).cast("decimal(20,0)") - load


def newest_per_key(history: DataFrame, key: str, date_col: str = "date", order_col: str = "seq",
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the whole newest snapshot row (or the chosen ``columns`` of it)."""
    keep = [c for c in (columns or history.columns) if c != key]
    if keep and all(isinstance(history.schema[c].dataType, _FIXED_WIDTH) for c in keep):
        newest = history.withColumn("_newest", newest_number(date_col, order_col)).groupBy(key).agg(
            *[F.max_by(c, "_newest").alias(c) for c in keep])
        return newest.select(*dict.fromkeys([*([] if columns and key in columns else [key]), *(columns or history.columns)]))
    row = F.struct(*[F.col(c) for c in keep]) if keep else F.struct(F.lit(None).alias("_"))
    newest = history.groupBy(key).agg(F.max_by(row, newest_rank(date_col, order_col)).alias("_row"))
    ordered = [c for c in (columns or history.columns)]
    if key not in ordered:
        ordered = [key, *ordered]
    return newest.select(*[F.col(key) if c == key else F.col(f"_row.`{c}`").alias(c) for c in ordered])


def newest_rows(history: DataFrame, key: str, date_col: str = "date", order_col: str = "seq") -> DataFrame:
    """The whole newest row per ``key``, like :func:`newest_per_key`, for histories with text columns.

    A hashed aggregate over one number picks each entity's newest row; the row itself is then
    fetched by that number. As long as the entities fit a broadcast, the history is neither
    sorted nor exchanged.
    """
    numbered = history.withColumn("_newest", newest_number(date_col, order_col))
    best = publish(numbered.groupBy(F.col(key).alias("_entity")).agg(F.max("_newest").alias("_best")),
                   history.sparkSession, "newest-snapshots")
    same = numbered[key].eqNullSafe(F.col("_entity")) & (F.col("_newest") == F.col("_best"))
    return numbered.join(bounded_broadcast(best), same).select(*history.columns).dropDuplicates([key])


def newest_day_ties(history: DataFrame, key: str, date_col: str = "date",
                    order_col: str = "seq") -> DataFrame:
    """Per ``key`` with a dated row: how many distinct load orders share its latest day.

    Exact repeated rows share a load order and so are not ties.
    """
    per_day = (history.where(F.col(date_col).isNotNull())
               .groupBy(key, snapshot_day(F.col(date_col)).alias("day"))
               .agg(F.count_distinct(order_col).alias("rows_on_day")))
    return per_day.groupBy(key).agg(F.max_by("rows_on_day", "day").alias("rows_on_newest_day"))
