"""Strengths of competitors from the margins of their contests, allowing for whom they met.

Within each group (such as a season) the margin of a contest is explained by an edge of the
first side and the difference of both strengths. The strengths and the edge minimise the
squared errors plus the squared strengths, which has exactly one solution, also where some
competitors never met.

The normal equations hold one row per competitor and one weight per pair that met. They are
solved by conjugate gradients, for all groups at once: each round is a join of the pairs with
the competitors and two aggregates, so no group has to fit into one task. As the squared
strengths are part of the sum, no strength is further from the solution than the length of
what the equations leave unexplained, and a group stops when that is below ``TOLERANCE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pitchlens.session import publish

TOLERANCE = 2e-4
MAX_ROUNDS = 1000


def _sides(contests: DataFrame) -> DataFrame:
    """Both views of every pair that met: (group, player, rival, n, surplus, margin).

    ``surplus`` counts contests as first side less those as second side. A contest of a
    player against itself says nothing about its strength and counts once.
    """
    pairs = contests.groupBy("group", "first", "second").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("margin").cast("double")).alias("margin"))
    own = F.col("first") == F.col("second")
    zero = F.lit(0)
    return pairs.select("group", F.inline(F.array(
        F.struct(F.col("first").alias("player"), F.col("second").alias("rival"), F.col("n").alias("n"),
                 F.when(own, zero).otherwise(F.col("n")).alias("surplus"),
                 F.when(own, 0.0).otherwise(F.col("margin")).alias("margin")),
        F.struct(F.col("second").alias("player"), F.col("first").alias("rival"),
                 F.when(own, zero).otherwise(F.col("n")).alias("n"),
                 F.when(own, zero).otherwise(-F.col("n")).alias("surplus"),
                 F.when(own, 0.0).otherwise(-F.col("margin")).alias("margin")))))


def _start(contests: DataFrame, sides: DataFrame) -> DataFrame:
    """One row per player with strength 0 and all margins still to explain in ``rest``."""
    groups = contests.groupBy("group").agg(F.count(F.lit(1)).alias("group_n"),
                                           F.avg(F.col("margin").cast("double")).alias("mean_margin"))
    players = sides.groupBy("group", "player").agg(
        F.sum("n").alias("n"), F.sum("surplus").alias("surplus"), F.sum("margin").alias("margin"),
        (F.sum(F.when(F.col("player") == F.col("rival"), 0).otherwise(F.col("n"))) + 1.0).alias("weight"))
    none = F.lit(0.0)
    return players.join(groups, "group").select(
        "group", "player", "n", "surplus", "weight", "group_n", "mean_margin",
        (F.col("margin") - F.col("surplus") * F.col("mean_margin")).alias("rest"), none.alias("strength"),
        none.alias("direction"), none.alias("effect"), none.alias("gain"), none.alias("length"))


def _improve(players: DataFrame, meetings: DataFrame) -> DataFrame:
    """One round of conjugate gradients; ``unexplained`` is the group's squared rest before it."""
    guess = F.col("rest") / F.col("weight")
    pulls = meetings.join(players.select("group", F.col("player").alias("rival"), guess.alias("guess")),
                          ["group", "rival"]).groupBy("group", "player").agg(
        F.sum(F.col("n") * F.col("guess")).alias("pull"))
    rows = players.drop("unexplained").withColumn("guess", guess).join(pulls, ["group", "player"], "left").withColumn(
        "own_effect", F.col("rest") - F.coalesce("pull", F.lit(0.0)))
    totals = rows.groupBy("group").agg(
        F.sum(F.col("rest") * F.col("rest")).alias("unexplained"),
        F.sum(F.col("rest") * F.col("guess")).alias("new_gain"),
        F.sum(F.col("own_effect") * F.col("guess")).alias("curve"),
        F.sum(F.col("surplus") * F.col("guess")).alias("edge"))
    follow = F.when(F.col("gain") > 0, F.col("new_gain") / F.col("gain")).otherwise(0.0)
    curve = F.col("curve") - F.col("edge") * F.col("edge") / F.col("group_n")
    bend = F.when(F.col("length") > 0, F.col("follow") * F.col("new_gain") / F.col("length")).otherwise(0.0)
    is_open = F.col("unexplained") > TOLERANCE ** 2
    moved = rows.join(totals, "group").withColumn("follow", follow).withColumns({
        "new_length": F.when(is_open, F.try_divide(F.col("new_gain"), curve - bend)).otherwise(0.0),
        "direction": F.col("guess") + F.col("follow") * F.col("direction"),
        "effect": F.col("own_effect") - F.col("surplus") * F.col("edge") / F.col("group_n")
        + F.col("follow") * F.col("effect")})
    return moved.select(
        "group", "player", "n", "surplus", "weight", "group_n", "mean_margin",
        (F.col("rest") - F.col("new_length") * F.col("effect")).alias("rest"),
        (F.col("strength") + F.col("new_length") * F.col("direction")).alias("strength"),
        "direction", "effect", F.col("new_gain").alias("gain"), F.col("new_length").alias("length"), "unexplained")


def rate(contests: DataFrame, group: Column, first: Column, second: Column, margin: Column) -> DataFrame:
    """(group, player, n, strength, edge): one row per group and player with a contest.

    ``margin`` is the first side's result less the second's. Contests with a null in any of
    the four are left out. ``n`` counts a player's contests. Strengths of a group average 0.
    """
    spark = contests.sparkSession
    known = contests.select(group.alias("group"), first.alias("first"), second.alias("second"),
                            margin.alias("margin")).dropna()
    sides = publish(_sides(known), spark, "sides-of-pairs")
    meetings = publish(sides.where("player != rival").groupBy("group", "player", "rival").agg(F.sum("n").alias("n")),
                       spark, "meetings")
    players = publish(_start(known, sides), spark, "players")
    for _ in range(MAX_ROUNDS):
        seen = Observation()
        players = publish(_improve(players, meetings).observe(seen, F.max("unexplained").alias("most")),
                          spark, "players")
        if (seen.get["most"] or 0.0) <= TOLERANCE ** 2:
            break
    else:
        raise RuntimeError(f"the strengths did not settle in {MAX_ROUNDS} rounds")
    edges = players.groupBy("group").agg(
        (F.first("mean_margin") - F.sum(F.col("surplus") * F.col("strength")) / F.first("group_n")).alias("edge"))
    return players.join(edges, "group").select("group", "player", "n", "strength", "edge")
