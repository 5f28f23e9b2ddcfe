"""Snapshots in force on a day: the newest row dated before it, for many entities and days at once.

Both sides are first reduced to one row per entity and calendar day, the snapshots by an
aggregate with map-side reduction. An entity then has at most as many rows as the history has
days, however often it is updated or asked for, and one ordered window carries each day's
snapshot forward to the questions after it. No question is paired with more than one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.operators.snapshots import snapshot_day


def in_force_before(history: DataFrame, asked: DataFrame, key: str, columns: tuple[str, ...],
                    day: str = "day", date_col: str = "date", order_col: str = "seq") -> DataFrame:
    """(key, day, columns...) for every distinct question of ``asked`` that an earlier snapshot answers.

    Of several rows of one day the smallest ``order_col`` wins. Undated rows never count, and
    nulls of the winning row stay.
    """
    daily = (history.where(F.col(date_col).isNotNull())
             .groupBy(key, snapshot_day(F.col(date_col)).alias(day))
             .agg(*[F.min_by(c, order_col).alias(c) for c in columns]))
    snapshots = daily.select(key, day, F.lit(True).alias("_snapshot"), F.struct(*columns).alias("_row"))
    questions = asked.select(key, day).na.drop("any").distinct().withColumn("_snapshot", F.lit(False))
    # A day's question comes before its snapshot, which therefore can't answer it.
    so_far = (Window.partitionBy(key).orderBy(day, "_snapshot")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (questions.unionByName(snapshots, allowMissingColumns=True)
            .withColumn("_row", F.last("_row", ignorenulls=True).over(so_far))
            .where(~F.col("_snapshot") & F.col("_row").isNotNull())
            .select(key, day, "_row.*"))
