"""How strong each team was in each season, judged by its results alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.operators.lookups import attach
from pitchlens.operators.paired_ratings import rate
from pitchlens.sources.tables import MatchSources


def team_strengths(sources: MatchSources) -> DataFrame:
    """Per season and team: goals a match better than an average team, and the season's edge of the home side.

    Matches without both scores are left out. Teams missing from ``team`` keep a null name.
    """
    rated = rate(sources.matches, F.col("season"), F.col("home_team_api_id"), F.col("away_team_api_id"),
                 F.col("home_team_goal") - F.col("away_team_goal"))
    return attach(rated, sources.team, "player", "team_api_id", {"team_name": "team_long_name"}).select(
        F.col("group").alias("season"), F.col("player").alias("team_api_id"), "team_name",
        F.col("n").alias("matches"), "strength", F.col("edge").alias("home_edge"))
