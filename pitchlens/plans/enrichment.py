"""The enriched match table, the analysis mart and the training set.

One row per match gains outcome labels, country/league/team names, the
home-minus-away differences of each team's newest tactics, and the mean
rating, height and weight of each side's listed lineup.

"Newest" is over each entity's whole history, not as of the match date, so a
given pairing always gets the same tactical differences. The statistics built
on these features are descriptive, not forecasts.

Plan shape: the two snapshot histories are each reduced to one row per entity
(one shuffle each, with map-side reduction); names and tactics are joined to
the matches through size-checked broadcasts; the 22 lineup slots become one
row per filled slot, take one join to the player profiles, and are averaged
per match (one shuffle by match id, into parts of few matches) before joining back on the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.outcomes import home_win_binary, home_win_factor, outcome_label
from pitchlens.operators.lineups import lineup_long, side_means, together
from pitchlens.operators.lookups import DEFAULT_BROADCAST_ROWS, attach
from pitchlens.operators.snapshots import newest_per_key, newest_rows
from pitchlens.sources.tables import MatchSources

# Feature name -> team tactic whose home-minus-away difference it is.
TACTIC_DIFFERENCES = {
    "diff_speed": "buildUpPlaySpeed",
    "diff_build_passing": "buildUpPlayPassing",
    "diff_chance_passing": "chanceCreationPassing",
    "diff_chance_shooting": "chanceCreationShooting",
    "diff_pressure": "defencePressure",
    "diff_aggression": "defenceAggression",
    "diff_width": "defenceTeamWidth",
}
# Lineup mean stem -> player profile column.
LINEUP_MEASURES = {"rating": "overall_rating", "height": "height", "weight": "weight"}
ADVANTAGES = {f"{stem}_advantage": stem for stem in LINEUP_MEASURES}

# Feature sets of the batch models and the slice menu, in their fixed order.
BASE3 = ("diff_pressure", "diff_aggression", "diff_speed")
FULL7 = ("rating_advantage", "height_advantage", "weight_advantage", "diff_pressure",
         "diff_aggression", "diff_speed", "diff_chance_passing")
MENU9 = FULL7 + ("diff_chance_shooting", "diff_width")
DEFAULT5 = ("rating_advantage", "height_advantage", "weight_advantage", "diff_pressure", "diff_speed")

OUTCOME_COLUMNS = ("result", "goal_difference", "home_win_binary", "home_win_factor")
NAME_COLUMNS = ("country_name", "league_name", "home_team_name", "home_team_short_name",
                "away_team_name", "away_team_short_name")
LINEUP_COLUMNS = tuple(f"{side}_team_{stem}" for side in ("home", "away") for stem in LINEUP_MEASURES)
ENRICHED_COLUMNS = (
    "id", "country_id", "league_id", "season", "home_team_api_id", "away_team_api_id",
    "home_team_goal", "away_team_goal", *OUTCOME_COLUMNS, *NAME_COLUMNS, *TACTIC_DIFFERENCES,
    *LINEUP_COLUMNS, *ADVANTAGES,
)
MART_COLUMNS = (
    "country_name", "league_name", "season", "home_team_name", "away_team_name", "result",
    "home_win_binary", "home_win_factor", "home_team_goal", "away_team_goal", "goal_difference",
    "home_team_rating", "away_team_rating", "rating_advantage", "home_team_height",
    "away_team_height", "height_advantage", "home_team_weight", "away_team_weight",
    "weight_advantage", "diff_pressure", "diff_aggression", "diff_speed", "diff_build_passing",
    "diff_chance_passing", "diff_chance_shooting", "diff_width",
)
MART_KEYS = ("country_name", "league_name", "home_team_name", "away_team_name")
TRAINING_COLUMNS = ("home_win_factor", "home_win_binary", *FULL7)


def with_outcomes(matches: DataFrame) -> DataFrame:
    """Add result, goal_difference, home_win_binary and home_win_factor."""
    result = outcome_label(F.col("home_team_goal"), F.col("away_team_goal"))
    return (matches.withColumn("result", result)
            .withColumns({
                "goal_difference": (F.col("home_team_goal") - F.col("away_team_goal")).cast("int"),
                "home_win_binary": home_win_binary(F.col("result")).cast("int"),
                "home_win_factor": home_win_factor(F.col("result")),
            }))


def with_names(matches: DataFrame, country: DataFrame, league: DataFrame, team: DataFrame,
               small: set[str] | None = None) -> DataFrame:
    """Add country, league and both teams' long and short names, each by the match's own ids.

    ``small`` names the dimension tables already checked to be broadcastable;
    when it is None each table is checked here.
    """
    fits = (lambda name: name in small) if small is not None else (lambda name: None)
    out = attach(matches, country, "country_id", "id", {"country_name": "name"}, small=fits("country"))
    out = attach(out, league, "league_id", "id", {"league_name": "name"}, small=fits("league"))
    for role in ("home", "away"):
        out = attach(out, team, f"{role}_team_api_id", "team_api_id",
                     {f"{role}_team_name": "team_long_name", f"{role}_team_short_name": "team_short_name"},
                     small=fits("team"))
    return out


def latest_team_tactics(team_attributes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each team's newest tactical snapshot row."""
    if columns is None:
        return newest_rows(team_attributes, "team_api_id")
    return newest_per_key(team_attributes, "team_api_id", columns=columns)


def latest_player_ratings(player_attributes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each player's newest rating snapshot row."""
    if columns is None:
        return newest_rows(player_attributes, "player_api_id")
    return newest_per_key(player_attributes, "player_api_id", columns=columns)


def with_tactic_differences(matches: DataFrame, team_attributes: DataFrame) -> DataFrame:
    """Add the home-minus-away difference of each team's newest tactics."""
    tactics = latest_team_tactics(team_attributes, ["team_api_id", *TACTIC_DIFFERENCES.values()])
    out = matches
    for role in ("home", "away"):
        out = attach(out, tactics, f"{role}_team_api_id", "team_api_id",
                     {f"_{role}_{t}": t for t in TACTIC_DIFFERENCES.values()}, max_rows=None)
    diffs = {name: F.col(f"_home_{t}") - F.col(f"_away_{t}") for name, t in TACTIC_DIFFERENCES.items()}
    helpers = [f"_{role}_{t}" for role in ("home", "away") for t in TACTIC_DIFFERENCES.values()]
    return out.withColumns(diffs).drop(*helpers)


def player_profiles(player_attributes: DataFrame, player: DataFrame,
                    small_player: bool | None = None) -> DataFrame:
    """Per player with a rating snapshot: newest overall_rating plus height and weight.

    Players without a snapshot have no row, so they add nothing to lineup means.
    """
    ratings = latest_player_ratings(player_attributes, ["player_api_id", "overall_rating"])
    return attach(ratings, player, "player_api_id", "player_api_id",
                  {"height": "height", "weight": "weight"}, small=small_player)


def lineup_slots(matches: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """One row per filled lineup slot with that player's profile (null when none).

    Tasks keep their players' profiles at hand and pass the many more slots by them unsorted.
    """
    slots = lineup_long(matches)
    return (slots.join(profiles.hint("shuffle_hash"), "player_api_id", how)
            .select("id", "side", "slot", "player_api_id", "overall_rating", "height", "weight"))


def lineup_means(matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per match with a profiled player: each side's mean rating, height and weight."""
    slots = lineup_slots(matches, profiles, how="inner").drop("slot", "player_api_id")
    return side_means(together(slots, matches.count()), LINEUP_MEASURES)


def with_advantages(df: DataFrame) -> DataFrame:
    return df.withColumns({adv: F.col(f"home_team_{stem}") - F.col(f"away_team_{stem}")
                           for adv, stem in ADVANTAGES.items()})


def enrich(sources: MatchSources) -> DataFrame:
    """The enriched match table: every match, including those with failed lookups."""
    matches = sources.matches
    small = sources.small_tables(("country", "league", "team", "player"), DEFAULT_BROADCAST_ROWS)
    profiles = player_profiles(sources.player_attributes, sources.player, "player" in small)
    core = matches.select("id", "country_id", "league_id", "season", "home_team_api_id",
                          "away_team_api_id", "home_team_goal", "away_team_goal")
    out = with_outcomes(core)
    out = with_names(out, sources.country, sources.league, sources.team, small)
    out = with_tactic_differences(out, sources.team_attributes)
    out = with_lineups(out, matches, profiles)
    return out.select(*ENRICHED_COLUMNS)


def with_lineups(fact: DataFrame, matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add both sides' lineup means, computed from ``matches``' slot columns, and the advantages.

    Matches without a profiled player keep nulls.
    """
    means = lineup_means(matches, profiles)
    return with_advantages(fact.join(means, "id", "left"))


def analysis_mart(enriched: DataFrame) -> DataFrame:
    """Matches whose country, league and both team names are known, in the 27 mart columns."""
    known = F.lit(True)
    for c in MART_KEYS:
        known = known & F.col(c).isNotNull()
    return enriched.where(known).select(*MART_COLUMNS)


def training_set(mart: DataFrame) -> DataFrame:
    """Mart rows complete on the target and the seven model features."""
    return mart.select(*TRAINING_COLUMNS).na.drop("any")


def mart_exclusions(enriched: DataFrame) -> DataFrame:
    """Enriched matches left out of the mart, with a flag per failed lookup."""
    flags = {
        "missing_country": F.col("country_name").isNull(),
        "missing_league": F.col("league_name").isNull(),
        "missing_home_team": F.col("home_team_name").isNull(),
        "missing_away_team": F.col("away_team_name").isNull(),
    }
    any_missing = F.lit(False)
    for flag in flags.values():
        any_missing = any_missing | flag
    return enriched.where(any_missing).select("id", *[v.alias(k) for k, v in flags.items()])
