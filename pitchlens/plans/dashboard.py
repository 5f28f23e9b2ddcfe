"""Dashboard outputs recomputed for one slice of the mart and one feature list.

Every output is a DataFrame over the slice; below its minimum row count an
output is empty with its usual schema, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.numeric import percent_text, round_half_even, short_text, text_or_na
from pitchlens.operators.describe import box_statistics, long_values
from pitchlens.operators.regression import least_squares
from pitchlens.operators.slices import SliceFilter, slice_rows
from pitchlens.plans.enrichment import DEFAULT5, MENU9
from pitchlens.plans.summaries import labelled_means, outcome_distribution, rating_advantage_bins

MIN_OLS_ROWS = 10
MIN_SCATTER_ROWS = 11
TREND_POINTS = 80


def menu_features(features: tuple[str, ...] | None) -> tuple[str, ...]:
    """The chosen features in menu order; unknown names are an error."""
    chosen = DEFAULT5 if features is None else tuple(features)
    unknown = [f for f in chosen if f not in MENU9]
    if unknown:
        raise ValueError(f"not in the feature menu: {', '.join(unknown)}")
    return tuple(f for f in MENU9 if f in chosen)


def kpis(rows: DataFrame) -> DataFrame:
    """Match count and mean goal difference of a slice, with the mean as 2-decimal text."""
    return rows.agg(F.count(F.lit(1)).alias("matches"),
                    F.avg("goal_difference").alias("avg_goal_difference")).select(
        "matches", "avg_goal_difference",
        text_or_na(short_text(F.col("avg_goal_difference"), 2)).alias("avg_goal_difference_text"))


def outcomes(rows: DataFrame) -> DataFrame:
    return outcome_distribution(rows)


def size_means(rows: DataFrame) -> DataFrame:
    """Mean height and weight advantage per result, with 2-decimal labels."""
    return labelled_means(rows, ("height_advantage", "weight_advantage"))


def rating_box(rows: DataFrame) -> DataFrame:
    long = long_values(rows, ("rating_advantage",), ("result",), "measure", keep_nulls=False)
    return box_statistics(long, ("measure", "result")).drop("measure")


def fit(rows: DataFrame, features: tuple[str, ...] | None = None) -> DataFrame:
    """The slice's linear probability model; no rows below 10 complete rows."""
    return least_squares(rows, "home_win_binary", menu_features(features), min_rows=MIN_OLS_ROWS)


def coefficients(fitted: DataFrame) -> DataFrame:
    """Coefficient table rounded to 4 decimals, halves to even."""
    return fitted.select("term", "position", *[round_half_even(F.col(c), 4).alias(c) for c in
                                                ("estimate", "std_error", "t_value", "p_value")])


def fit_quality(fitted: DataFrame) -> DataFrame:
    """n, R² and R² as percentage text ('12%', '12.3%' or 'N/A')."""
    return fitted.where(F.col("position") == 0).select(
        "n", "r_squared", percent_text(F.col("r_squared")).alias("r_squared_text"))


def equation(fitted: DataFrame) -> DataFrame:
    """The model as one line: intercept, then signed 3-decimal terms in feature order."""
    est = F.col("estimate")
    piece = F.when(F.col("position") == 0,
                   F.concat(F.lit("home_win_binary = "), F.coalesce(short_text(est, 3), F.lit("NA"))))
    sign = F.when(est.isNull() | (est >= 0), F.lit(" + ")).otherwise(F.lit(" - "))
    term = F.concat(sign, F.coalesce(short_text(F.abs(est), 3), F.lit("NA")), F.lit(" * "), F.col("term"))
    parts = fitted.select("position", F.when(F.col("position") == 0, piece).otherwise(term).alias("part"))
    return parts.agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("position", "part"))), lambda s: s["part"]), "")
        .alias("equation")).where(F.col("equation") != "")


def trend_line(rows: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Least-squares line of home win on rating advantage, at ``points`` evenly spaced x values."""
    x, y = F.col("rating_advantage").cast("double"), F.col("home_win_binary").cast("double")
    stats = (rows.where(x.isNotNull())
             .agg(F.count(F.lit(1)).alias("n"), F.covar_pop(x, y).alias("cxy"), F.var_pop(x).alias("vx"),
                  F.avg(x).alias("mx"), F.avg(y).alias("my"), F.min(x).alias("lo"), F.max(x).alias("hi"))
             .where(F.col("n") >= MIN_SCATTER_ROWS))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    line = stats.select(slope.alias("b"), (F.col("my") - slope * F.col("mx")).alias("a"), "lo", "hi",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xs = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(float(points - 1))
    return line.select(F.col("point").cast("int"), xs.alias("x"),
                       (F.col("a") + F.col("b") * xs).alias("fitted"))


def rating_bins(rows: DataFrame, width: float = 1.0) -> DataFrame:
    """Counts per rating-advantage bin and home-win value; empty unless more than 10 rows."""
    bins = rating_advantage_bins(rows, width, with_low=False)
    total = F.sum("n").over(Window.partitionBy())
    return bins.withColumn("_total", total).where(F.col("_total") >= MIN_SCATTER_ROWS).drop("_total")


def slice_of(mart: DataFrame, country=None, league=None, home_team=None, away_team=None,
             result=None) -> DataFrame:
    return slice_rows(mart, SliceFilter(country, league, home_team, away_team, result))

