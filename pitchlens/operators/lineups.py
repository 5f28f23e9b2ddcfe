"""Fixed-width lineups: 11 player slots per side, reshaped to one row per filled slot.

Looking players up in the long form takes one join instead of one per slot,
and empty slots are dropped first so that null keys cannot pile up in one
partition of that join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDES = ("home", "away")
SLOTS = tuple(range(1, 12))
# Lineups that one task averages at a time, at most about.
LINEUPS_PER_TASK = 50_000


def slot_column(side: str, slot: int) -> str:
    return f"{side}_player_{slot}"


def lineup_long(matches: DataFrame, id_col: str = "id", sides: tuple[str, ...] = SIDES,
                slots: tuple[int, ...] = SLOTS, player_col: str = "player_api_id") -> DataFrame:
    """(id, side, slot, player) for every non-null slot; a player in two slots gives two rows."""
    entries = F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(slot).cast("int").alias("slot"),
                 F.col(slot_column(side, slot)).alias(player_col))
        for side in sides for slot in slots
    ])
    return (matches.select(F.col(id_col), F.inline(entries))
            .where(F.col(player_col).isNotNull()))


def together(long_rows: DataFrame, lineups: int, id_col: str = "id") -> DataFrame:
    """The slots with those of an id side by side, in parts whose number grows with that of the ``lineups``.

    A task then averages few ids, however large the table. Parts sized by their bytes would hold
    millions of ids each, as slots compress well.
    """
    cores = long_rows.sparkSession.sparkContext.defaultParallelism
    return long_rows.repartition(max(cores, math.ceil(lineups / LINEUPS_PER_TASK)), id_col)


def side_means(long_rows: DataFrame, measures: dict[str, str], id_col: str = "id",
               sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Per id, the mean of each measure over each side's rows, skipping nulls.

    ``measures`` maps an output stem to a column: ``{"rating": "overall_rating"}``
    gives ``home_team_rating`` and ``away_team_rating``. No value gives null.
    """
    aggs = [F.avg(F.when(F.col("side") == side, F.col(src))).alias(f"{side}_team_{stem}")
            for side in sides for stem, src in measures.items()]
    return long_rows.groupBy(id_col).agg(*aggs)
