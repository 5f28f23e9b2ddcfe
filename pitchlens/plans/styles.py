"""Whether results change with a team's playing style, or differ only between teams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.distributions import t_test_p_value
from pitchlens.operators.as_of import in_force_before
from pitchlens.operators.snapshots import snapshot_day
from pitchlens.plans.enrichment import TACTIC_DIFFERENCES
from pitchlens.plans.forecasts import played
from pitchlens.session import publish
from pitchlens.sources.tables import MatchSources

STYLES = tuple(TACTIC_DIFFERENCES.values())


def sides_with_style(sources: MatchSources) -> DataFrame:
    """(team, margin, style, value): both sides of every played match with the style in force before its day."""
    margin = (F.col("home_team_goal") - F.col("away_team_goal")).cast("double")
    sides = sources.matches.where(played()).select(
        snapshot_day(F.col("date")).alias("day"), F.inline(F.array(
            F.struct(F.col("home_team_api_id").alias("team_api_id"), margin.alias("margin")),
            F.struct(F.col("away_team_api_id").alias("team_api_id"), (-margin).alias("margin")))))
    styles = in_force_before(sources.team_attributes, sides, "team_api_id", STYLES)
    return sides.join(styles, ["team_api_id", "day"]).select("team_api_id", "margin", F.inline(F.array(*[
        F.struct(F.lit(s).alias("style"), F.col(s).alias("value")) for s in STYLES]))).where("value is not null")


def style_change_effects(sources: MatchSources) -> DataFrame:
    """Per style: how the goal difference goes with it over all teams, and within teams that change it.

    The within-team slope comes from each team's own co-moments, so what a team is like at all
    times has no part in it.
    """
    spark = sources.matches.sparkSession
    rows = publish(sides_with_style(sources), spark, "sides-with-style")
    x, y, n = F.col("value"), F.col("margin"), F.count(F.lit(1))
    overall = rows.groupBy("style").agg(F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("overall_slope"))
    teams = rows.groupBy("style", "team_api_id").agg(
        n.alias("n"), (F.max(x) != F.min(x)).alias("changed"), (n * F.var_pop(x)).alias("xx"),
        (n * F.covar_pop(x, y)).alias("xy"), (n * F.var_pop(y)).alias("yy"))
    sums = teams.groupBy("style").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("teams"), F.count_if("changed").alias("changed_teams"),
        *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")]).withColumn("within_slope", F.try_divide("xy", "xx"))
    freedom = F.col("n") - F.col("teams") - 1
    rest = F.greatest(F.col("yy") - F.col("within_slope") * F.col("xy"), F.lit(0.0))
    error = F.when((freedom > 0) & (rest > 0), F.sqrt(F.try_divide(rest, freedom * F.col("xx"))))
    tested = sums.withColumn("within_p_value", t_test_p_value(F.try_divide("within_slope", error), freedom))
    every = spark.createDataFrame([(s,) for s in STYLES], "style string")
    return every.join(overall, "style", "left").join(tested, "style", "left").select(
        "style", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("changed_teams", F.lit(0)).alias("changed_teams"),
        "overall_slope", "within_slope", "within_p_value")
