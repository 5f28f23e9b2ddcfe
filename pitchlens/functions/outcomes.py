"""Match outcome labels and targets.

A match whose score is incomplete falls to the catch-all branch and is a Draw,
so its home-win target is 0 while its goal difference stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = "Home Win", "Draw", "Away Win"
# Declared level orders of the two categorical targets.
RESULT_LEVELS = (HOME_WIN, DRAW, AWAY_WIN)
FACTOR_LEVELS = ("No Win", "Win")


def outcome_label(home_goals: Column, away_goals: Column) -> Column:
    """'Home Win' when home scored more, 'Away Win' when fewer, otherwise 'Draw'."""
    return (F.when(home_goals > away_goals, F.lit(HOME_WIN))
            .when(home_goals < away_goals, F.lit(AWAY_WIN))
            .otherwise(F.lit(DRAW)))


def home_win_binary(result: Column) -> Column:
    """1 for a home win, else 0; never null."""
    return F.when(result == F.lit(HOME_WIN), F.lit(1)).otherwise(F.lit(0))


def home_win_factor(result: Column) -> Column:
    """'Win' for a home win, else 'No Win'."""
    return F.when(result == F.lit(HOME_WIN), F.lit("Win")).otherwise(F.lit("No Win"))
