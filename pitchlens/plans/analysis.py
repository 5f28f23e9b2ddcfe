"""Profiles, tests and linear models over the enriched table and the mart."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.outcomes import FACTOR_LEVELS, RESULT_LEVELS
from pitchlens.operators.columns import select_columns
from pitchlens.operators.describe import box_outliers, box_statistics, long_values, numeric_summary
from pitchlens.operators.grouped import level_counts
from pitchlens.operators.regression import coefficient_table, fit_summary, least_squares
from pitchlens.operators.stats import correlation_matrix, one_way_anova, with_rounded_r
from pitchlens.plans.enrichment import (ENRICHED_COLUMNS, FULL7, LINEUP_COLUMNS, MART_COLUMNS, MART_KEYS,
                                        TACTIC_DIFFERENCES, TRAINING_COLUMNS)
from pitchlens.plans.summaries import table_shapes

PROFILED_NUMERIC = ("goal_difference", *TACTIC_DIFFERENCES, *LINEUP_COLUMNS,
                    "rating_advantage", "height_advantage", "weight_advantage")
ANOVA_MEASURES = ("diff_pressure", "diff_speed", "rating_advantage", "height_advantage",
                  "weight_advantage")
CORRELATION_BASE8 = ("goal_difference", "home_win_binary", "diff_speed", "diff_pressure",
                     "diff_aggression", "diff_chance_passing", "home_team_goal", "away_team_goal")
CORRELATION_FULL9 = ("home_win_binary", "goal_difference", *FULL7)
LEAGUE = ("country_name", "league_name")
TARGET = "home_win_binary"


def enriched_numeric_summary(enriched: DataFrame) -> DataFrame:
    return numeric_summary(enriched, PROFILED_NUMERIC)


def table_shape(enriched: DataFrame) -> DataFrame:
    """Rows, column count and column names of the enriched table, the mart and the training set."""
    known = reduce(and_, [F.col(c).isNotNull() for c in MART_KEYS])
    complete = reduce(and_, [F.col(c).isNotNull() for c in TRAINING_COLUMNS], known)
    return table_shapes(enriched, {
        "enriched": (ENRICHED_COLUMNS, F.lit(True)),
        "mart": (MART_COLUMNS, known),
        "training": (TRAINING_COLUMNS, complete),
    })


def table_profile(df: DataFrame, levels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(column_name, statistic, value) for every column, by type.

    Numbers get min, quartiles, mean, max and nulls; columns with declared
    levels get a count per level (zeros included); other text gets 'length',
    its row count.
    """
    levels = levels if levels is not None else {"result": RESULT_LEVELS, "home_win_factor": FACTOR_LEVELS}
    numeric = tuple(c for c in select_columns(df, numeric=True).columns if c not in levels)
    text = tuple(f.name for f in df.schema.fields if f.name not in numeric and f.name not in levels)
    parts = []
    if numeric:
        stats = numeric_summary(df, numeric)
        parts.append(stats.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
            for s in ("min", "q1", "median", "mean", "q3", "max", "nulls")]))))
    for column, lv in levels.items():
        parts.append(level_counts(df, column, lv).select(
            F.lit(column).alias("column_name"), F.col("level").alias("statistic"),
            F.col("n").cast("double").alias("value")))
    if text:
        rows = df.agg(F.count(F.lit(1)).cast("double").alias("value"))
        parts.append(rows.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("statistic"),
                     F.col("value").alias("value")) for c in text]))))
    return reduce(DataFrame.unionByName, parts)


def box_inputs(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    """(measure, result, value): speed difference over enriched, rating advantage over the mart."""
    return long_values(enriched, ("diff_speed",), ("result",), "measure", keep_nulls=False).unionByName(
        long_values(mart, ("rating_advantage",), ("result",), "measure", keep_nulls=False))


def boxplot_stats(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    return box_statistics(box_inputs(enriched, mart), ("measure", "result"))


def boxplot_outliers(enriched: DataFrame, mart: DataFrame) -> DataFrame:
    return box_outliers(box_inputs(enriched, mart), ("measure", "result"))


def anova_by_outcome(enriched: DataFrame) -> DataFrame:
    long = long_values(enriched, ANOVA_MEASURES, ("result",), "measure")
    out = one_way_anova(long, ("measure",))
    return out.select("measure", "n", "df_between", "df_within", "ss_between", "ss_within",
                      "ms_between", "ms_within", "f_value", "p_value")


def league_anova_height(mart: DataFrame) -> DataFrame:
    long = mart.select(*LEAGUE, "result", F.col("height_advantage").alias("value")).where("value IS NOT NULL")
    return one_way_anova(long, LEAGUE).select(*LEAGUE, "n", "groups", "ss_between", "ss_within",
                                              "f_value", "p_value")


def correlation(enriched: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return with_rounded_r(correlation_matrix(enriched, columns)).select(
        "x", "y", "x_position", "y_position", "r", "r_rounded")


def correlation_upper(enriched: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return correlation(enriched, columns).where(F.col("x_position") <= F.col("y_position"))


def league_correlation(mart: DataFrame) -> DataFrame:
    return correlation_matrix(mart, CORRELATION_FULL9, LEAGUE).select(*LEAGUE, "x", "y", "n", "r")


def ols(df: DataFrame, features: tuple[str, ...], keys: tuple[str, ...] = (), min_rows: int = 1) -> DataFrame:
    return least_squares(df, TARGET, features, keys, min_rows)


def ols_coefficients(enriched: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return coefficient_table(ols(enriched, features))


def ols_fit_summary(enriched: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return fit_summary(enriched, ols(enriched, features), TARGET, features)


def league_ols(mart: DataFrame, features: tuple[str, ...] = FULL7) -> DataFrame:
    fit = ols(mart, features, LEAGUE, min_rows=10)
    return fit.select(*LEAGUE, "term", "position", "estimate", "std_error", "t_value", "p_value",
                      "n", "r_squared")

