"""Matches whose record contradicts itself or another record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.lookups import attach, bounded_broadcast
from pitchlens.operators.snapshots import snapshot_day
from pitchlens.session import publish
from pitchlens.sources.tables import LINEUP_COLUMNS


def with_faults(matches: DataFrame, league: DataFrame) -> DataFrame:
    """Add ``faults``, the names of all that is wrong with a match, in a fixed order.

    Only fixtures that occur twice are joined back, so matches are not grouped or sorted.
    """
    home, away = F.col("home_team_goal"), F.col("away_team_goal")
    rows = attach(matches.withColumn("_day", snapshot_day(F.col("date"))), league, "league_id", "id",
                  {"_owner": "country_id"})
    fixture = ["home_team_api_id", "away_team_api_id", "_day"]
    repeated = publish(rows.where(F.col("_day").isNotNull()).groupBy(*fixture).agg(F.count(F.lit(1)).alias("_n"))
                       .where("_n > 1"), matches.sparkSession, "repeated-fixtures")
    rows = rows.join(bounded_broadcast(repeated), fixture, "left")
    players = F.array_compact(F.array(*LINEUP_COLUMNS))
    found = {
        "score": (home.isNull() != away.isNull()) | (home < 0) | (away < 0),
        "same_team": F.col("home_team_api_id") == F.col("away_team_api_id"),
        "country": F.col("_owner") != F.col("country_id"),
        "repeated_player": F.size(players) > F.size(F.array_distinct(players)),
        "repeated_fixture": F.col("_n").isNotNull(),
    }
    faults = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in found.items()]))
    return rows.select(*matches.columns, faults.alias("faults"))


def quarantine(matches: DataFrame, league: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faulty matches with their ``faults`` and all others unchanged, written as two tables."""
    checked = with_faults(matches, league)
    spark = matches.sparkSession
    return (publish(checked.where(F.size("faults") > 0), spark, "quarantined-matches"),
            publish(checked.where(F.size("faults") == 0).drop("faults"), spark, "clean-matches"))
