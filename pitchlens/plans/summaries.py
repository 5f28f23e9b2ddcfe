"""Grouped summaries of the enriched table and the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.numeric import short_text
from pitchlens.functions.outcomes import FACTOR_LEVELS, RESULT_LEVELS
from pitchlens.operators.grouped import count_by, level_counts, means_by
from pitchlens.operators.ranking import global_positions
from pitchlens.operators.snapshots import newest_day_ties, newest_per_key

# Output column -> feature averaged for the per-result advantage table.
ADVANTAGE_MEANS = {
    "avg_rating_advantage": "rating_advantage",
    "avg_height_advantage": "height_advantage",
    "avg_weight_advantage": "weight_advantage",
    "avg_pressure": "diff_pressure",
    "avg_speed": "diff_speed",
}


def advantage_by_outcome(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per result (within ``keys``): mean rating, height, weight, pressure and speed advantage.

    Each mean skips its own nulls; a group whose values of one measure are all
    null keeps its row with null there.
    """
    out = means_by(df, [*keys, "result"], ADVANTAGE_MEANS)
    return out.select(*keys, "result", *ADVANTAGE_MEANS)


def outcome_distribution(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Matches per observed result (within ``keys``); absent results have no row."""
    return count_by(df, [*keys, "result"]).select(*keys, "result", "n")


def outcome_level_counts(df: DataFrame) -> DataFrame:
    """Matches per declared level of result and of home_win_factor, zeros included."""
    parts = [
        level_counts(df, column, levels).select(F.lit(column).alias("variable"), "position", "level", "n")
        for column, levels in (("result", RESULT_LEVELS), ("home_win_factor", FACTOR_LEVELS))
    ]
    return parts[0].unionByName(parts[1])


def group_kpis(mart: DataFrame, keys: tuple[str, ...], with_win_rate: bool = True) -> DataFrame:
    """Per group: match count, mean non-null goal difference and (optionally) home-win rate."""
    aggs = [F.count(F.lit(1)).alias("matches"),
            F.avg("goal_difference").alias("avg_goal_difference")]
    if with_win_rate:
        aggs.append(F.avg("home_win_binary").alias("home_win_rate"))
    return mart.groupBy(*keys).agg(*aggs)


def shared_team_names(team: DataFrame) -> DataFrame:
    """Long names held by two or more team ids, with those ids ascending."""
    ids = team.select("team_long_name", "team_api_id").distinct()
    return (ids.groupBy("team_long_name")
            .agg(F.count(F.lit(1)).alias("team_count"),
                 F.sort_array(F.collect_list("team_api_id")).alias("team_api_ids"))
            .where(F.col("team_count") >= 2))


def filter_choices(mart: DataFrame) -> DataFrame:
    """Distinct countries and leagues of the mart, numbered from 1 in code-point order per kind."""
    values = (mart.select(F.inline(F.array(
        F.struct(F.lit("country").alias("kind"), F.col("country_name").alias("value")),
        F.struct(F.lit("league").alias("kind"), F.col("league_name").alias("value")))))
        .where(F.col("value").isNotNull()).distinct())
    return global_positions(values, ["value"], within=["kind"]).select("kind", "position", "value")


def team_name_choices(mart: DataFrame) -> DataFrame:
    """Distinct non-null team names over both roles, numbered in code-point order."""
    names = (mart.select(F.explode(F.array("home_team_name", "away_team_name")).alias("team_name"))
             .where(F.col("team_name").isNotNull()).distinct())
    return global_positions(names, ["team_name"]).select("position", "team_name")


def rating_advantage_bins(mart: DataFrame, width: float = 1.0, with_low: bool = True) -> DataFrame:
    """Matches per (floor(rating_advantage / width), home_win_binary), a stand-in for a scatter plot."""
    binned = (mart.where(F.col("rating_advantage").isNotNull())
              .groupBy(F.floor(F.col("rating_advantage") / F.lit(float(width))).cast("bigint").alias("bin"),
                       "home_win_binary")
              .agg(F.count(F.lit(1)).alias("n")))
    if with_low:
        return binned.select("bin", (F.col("bin") * F.lit(float(width))).alias("bin_low"),
                             "home_win_binary", "n")
    return binned.select("bin", "home_win_binary", "n")


def long_measures(df: DataFrame, measures: tuple[str, ...], keys: tuple[str, ...] = (),
                  keep_nulls: bool = False) -> DataFrame:
    """(keys..., measure, value) with one row per input row and measure."""
    long = df.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])))
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def labelled_means(df: DataFrame, measures: tuple[str, ...], keys: tuple[str, ...] = ("result",)) -> DataFrame:
    """Per (measure, keys) with a non-null value: the mean and a 2-decimal text label.

    Groups with only nulls have no row. Labels have no trailing zeros.
    """
    means = (long_measures(df, measures, keys).groupBy("measure", *keys)
             .agg(F.avg("value").alias("mean")))
    return means.select("measure", *keys, "mean", short_text(F.col("mean"), 2).alias("label"))


def table_shapes(enriched: DataFrame, tables: dict[str, tuple[tuple[str, ...], Column]]) -> DataFrame:
    """Row count, column count and column names of tables derived from ``enriched`` by a filter.

    ``tables`` maps a name to (its columns, the row filter that defines it on
    ``enriched``). All counts come from one scan.
    """
    counts = enriched.agg(*[F.count_if(cond).alias(name) for name, (_, cond) in tables.items()])
    rows = F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(name).cast("bigint").alias("row_count"),
                 F.lit(len(cols)).cast("int").alias("column_count"),
                 F.array(*[F.lit(c) for c in cols]).alias("column_names"))
        for name, (cols, _) in tables.items()])
    return counts.select(F.inline(rows))


def snapshot_coverage(history: DataFrame, entity: str, key: str, measure: str) -> DataFrame:
    """Entities with snapshots, ties for the newest day, and null newest ``measure``, as one row."""
    newest = newest_per_key(history, key, columns=[key, measure])
    ties = newest_day_ties(history, key)
    return (newest.join(ties, key, "left")
            .agg(F.count(F.lit(1)).alias("entities"),
                 F.count_if(F.col("rows_on_newest_day") >= 2).alias("tied"),
                 F.count_if(F.col(measure).isNull()).alias("null_newest_measure"))
            .select(F.lit(entity).alias("entity"), "entities", "tied", "null_newest_measure"))
