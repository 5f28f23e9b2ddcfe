"""The registered jobs. Each takes a session and the folder holding the input tables.

Every job reads the seven input tables (or the enriched table derived from
them) through the session's :class:`~pitchlens.plans.study.MatchStudy` and
returns a DataFrame. Only small results, such as a model's terms, come to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlens.operators.slices import SliceFilter, slice_rows
from pitchlens.plans import analysis as an
from pitchlens.plans import conflicts as cf
from pitchlens.plans import dashboard as db
from pitchlens.plans import enrichment as en
from pitchlens.plans import forecasts as fc
from pitchlens.plans import forests as fr
from pitchlens.plans import reports as rp
from pitchlens.plans import strengths as sg
from pitchlens.plans import styles as st
from pitchlens.plans import summaries as su
from pitchlens.plans.study import study_for
from pitchlens.session import new_output_path, publish
from pitchlens.sources.tables import TABLE_SCHEMAS, source_shapes
from pitchlens.streaming.newest_snapshots import as_glob, current_snapshots, start_newest_snapshots


def _study(spark: SparkSession, source_dir: str):
    return study_for(spark, source_dir)


# ---- sources and enrichment steps -------------------------------------------------------------

def load_match_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and source columns of each of the seven inputs, after validation."""
    return source_shapes(_study(spark, source_dir).sources)


def match_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result label, binary and two-level targets and goal difference per match."""
    m = _study(spark, source_dir).sources.matches
    return en.with_outcomes(m).select("id", "result", "home_win_binary", "home_win_factor",
                                      "goal_difference")


def latest_team_tactics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's whole newest tactical snapshot row."""
    return en.latest_team_tactics(_study(spark, source_dir).sources.team_attributes)


def latest_player_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's whole newest rating snapshot row."""
    return en.latest_player_ratings(_study(spark, source_dir).sources.player_attributes)


def player_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest rating with height and weight, per player with a snapshot."""
    s = _study(spark, source_dir).sources
    return en.player_profiles(s.player_attributes, s.player)


def match_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country, league and both teams' names per match; failed lookups give nulls."""
    s = _study(spark, source_dir).sources
    ids = s.matches.select("id", "country_id", "league_id", "home_team_api_id", "away_team_api_id")
    return en.with_names(ids, s.country, s.league, s.team).select("id", *en.NAME_COLUMNS)


def match_tactic_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-minus-away newest tactics per match."""
    s = _study(spark, source_dir).sources
    ids = s.matches.select("id", "home_team_api_id", "away_team_api_id")
    return en.with_tactic_differences(ids, s.team_attributes).select("id", *en.TACTIC_DIFFERENCES)


def lineup_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each side's mean lineup rating, height and weight per match, and the advantages."""
    s = _study(spark, source_dir).sources
    profiles = en.player_profiles(s.player_attributes, s.player)
    out = en.with_lineups(s.matches.select("id"), s.matches, profiles)
    return out.select("id", *en.LINEUP_COLUMNS, *en.ADVANTAGES)


def lineup_slots_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per filled lineup slot with the player's newest profile."""
    s = _study(spark, source_dir).sources
    return en.lineup_slots(s.matches, en.player_profiles(s.player_attributes, s.player))


def enrich_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched match table, as written to the shared work folder."""
    return _study(spark, source_dir).enriched


def build_analysis_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysis mart, written as a table and read back."""
    return publish(_study(spark, source_dir).mart, spark, "mart")


def build_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training set, written as a table and read back."""
    return publish(_study(spark, source_dir).training, spark, "training")


def mart_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches kept out of the mart with their failed lookups, quarantined as a table."""
    return publish(en.mart_exclusions(_study(spark, source_dir).enriched), spark, "mart_exclusions")


def snapshot_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities, newest-day ties and null newest measures for the two snapshot tables."""
    s = _study(spark, source_dir).sources
    return su.snapshot_coverage(s.team_attributes, "team", "team_api_id", "defencePressure").unionByName(
        su.snapshot_coverage(s.player_attributes, "player", "player_api_id", "overall_rating"))


def shared_team_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team long names held by more than one team id."""
    return su.shared_team_names(_study(spark, source_dir).sources.team)


# ---- summaries of the enriched table and the mart ---------------------------------------------

def advantage_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating, height, weight, pressure and speed advantage per match result."""
    return su.advantage_by_outcome(_study(spark, source_dir).enriched)


def league_advantage_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-result advantage means for every league of the mart."""
    return su.advantage_by_outcome(_study(spark, source_dir).mart, ("country_name", "league_name"))


def season_advantage_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-result advantage means for every season over all enriched matches."""
    return su.advantage_by_outcome(_study(spark, source_dir).enriched, ("season",))


def outcome_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched matches per observed result."""
    return su.outcome_distribution(_study(spark, source_dir).enriched)


def league_outcome_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart matches per league and observed result."""
    return su.outcome_distribution(_study(spark, source_dir).mart, ("country_name", "league_name"))


def season_outcome_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart matches per season and observed result."""
    return su.outcome_distribution(_study(spark, source_dir).mart, ("season",))


def outcome_level_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches per declared level of result and home_win_factor, zeros included."""
    return su.outcome_level_counts(_study(spark, source_dir).enriched)


def league_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match count, mean goal difference and home-win rate per country and league."""
    return su.group_kpis(_study(spark, source_dir).mart, ("country_name", "league_name"))


def home_team_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match count and mean goal difference per home team name."""
    return su.group_kpis(_study(spark, source_dir).mart, ("home_team_name",), with_win_rate=False)


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, column count and column names of the enriched table, the mart and the training set."""
    return an.table_shape(_study(spark, source_dir).enriched)


def mean_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean pressure difference (enriched), height and rating advantage (mart) per result."""
    study = _study(spark, source_dir)
    return su.labelled_means(study.enriched, ("diff_pressure",)).unionByName(
        su.labelled_means(study.mart, ("height_advantage", "rating_advantage")))


def rating_advantage_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart matches per rating-advantage bin of width 1 and home-win value."""
    return su.rating_advantage_bins(_study(spark, source_dir).mart)


def filter_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct countries and leagues of the mart."""
    return su.filter_choices(_study(spark, source_dir).mart)


def team_name_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct team names over both roles in the mart."""
    return su.team_name_choices(_study(spark, source_dir).mart)


# ---- profiles, tests and linear models --------------------------------------------------------

def numeric_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-number summary and null count of the 17 profiled numeric columns of the enriched table."""
    return an.enriched_numeric_summary(_study(spark, source_dir).enriched)


def mart_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mart column profiled by type, in long form."""
    return an.table_profile(_study(spark, source_dir).mart)


def boxplot_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot statistics per result: speed difference (enriched), rating advantage (mart)."""
    study = _study(spark, source_dir)
    return an.boxplot_stats(study.enriched, study.mart)


def boxplot_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside their group's box-plot fences."""
    study = _study(spark, source_dir)
    return an.boxplot_outliers(study.enriched, study.mart)


def anova_by_outcome(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-way ANOVA across results of five home-advantage measures."""
    return an.anova_by_outcome(_study(spark, source_dir).enriched)


def league_anova_height(spark: SparkSession, source_dir: str) -> DataFrame:
    """ANOVA of height advantage across results, per league of the mart."""
    return an.league_anova_height(_study(spark, source_dir).mart)


def correlation_matrix_base8(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of the eight first-round columns over complete enriched rows."""
    return an.correlation(_study(spark, source_dir).enriched, an.CORRELATION_BASE8)


def correlation_matrix_full9(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson matrix of target, goal difference and the seven features over complete enriched rows."""
    return an.correlation(_study(spark, source_dir).enriched, an.CORRELATION_FULL9)


def correlation_pairs_full9(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper triangle, diagonal included, of the nine-column matrix."""
    return an.correlation_upper(_study(spark, source_dir).enriched, an.CORRELATION_FULL9)


def league_correlation_full9(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-column matrix per league of the mart."""
    return an.league_correlation(_study(spark, source_dir).mart)


def ols_base3_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-win linear probability model on pressure, aggression and speed: coefficients."""
    return an.ols_coefficients(_study(spark, source_dir).enriched, en.BASE3)


def ols_full7_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home-win linear probability model on the seven features: coefficients."""
    return an.ols_coefficients(_study(spark, source_dir).enriched, en.FULL7)


def ols_base3_fit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goodness of fit of the three-feature model."""
    return an.ols_fit_summary(_study(spark, source_dir).enriched, en.BASE3)


def ols_full7_fit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goodness of fit of the seven-feature model."""
    return an.ols_fit_summary(_study(spark, source_dir).enriched, en.FULL7)


def league_ols_full7(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven-feature model fitted separately per league of the mart."""
    return an.league_ols(_study(spark, source_dir).mart)


# ---- forecasts and drivers --------------------------------------------------------------------

def enrich_matches_at_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home win and seven features per match, from snapshots dated before the match only."""
    rows = fc.features_at_kickoff(_study(spark, source_dir).sources)
    return rows.select("id", "season", "home_win_binary", *en.FULL7)


def home_win_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors of forecasting each season's home wins with a model of all earlier seasons."""
    return fc.season_backtest(fc.features_at_kickoff(_study(spark, source_dir).sources).where(fc.played()))


def score_unplayed_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a home win for every match that has no score yet."""
    return fc.unplayed_chances(_study(spark, source_dir).enriched)


def goal_difference_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each difference in playing style goes with the goal difference, alone and together."""
    return fc.goal_difference_drivers(_study(spark, source_dir).enriched)


def biggest_upsets(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The matches whose result most contradicts what the seven-feature model expected."""
    return fc.biggest_upsets(_study(spark, source_dir).enriched, n)


def style_change_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a team's results change with its playing style, or differ only between teams."""
    return st.style_change_effects(_study(spark, source_dir).sources)


def team_strengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team's strength per season, allowing for its opponents and for playing at home."""
    return sg.team_strengths(_study(spark, source_dir).sources)


def match_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches that contradict themselves or another record, set aside from the clean ones."""
    sources = _study(spark, source_dir).sources
    faulty, _ = cf.quarantine(sources.matches, sources.league)
    return faulty.select("id", "faults")


# ---- one slice of the mart --------------------------------------------------------------------
# Each slice job takes the five optional filters; None, 'Todos' or 'Todas' switch one off,
# so with no arguments the slice is the whole mart.

def _slice(spark, source_dir, country, league, home_team, away_team, result) -> DataFrame:
    return db.slice_of(_study(spark, source_dir).mart, country, league, home_team, away_team, result)


def slice_matches(spark: SparkSession, source_dir: str, country=None, league=None, home_team=None,
                  away_team=None, result=None) -> DataFrame:
    """The mart rows of one slice, all 27 columns."""
    return _slice(spark, source_dir, country, league, home_team, away_team, result)


def slice_kpis(spark: SparkSession, source_dir: str, country=None, league=None, home_team=None,
               away_team=None, result=None) -> DataFrame:
    """Match count and mean goal difference of a slice."""
    return db.kpis(_slice(spark, source_dir, country, league, home_team, away_team, result))


def slice_outcome_distribution(spark: SparkSession, source_dir: str, country=None, league=None,
                               home_team=None, away_team=None, result=None) -> DataFrame:
    """Slice matches per observed result."""
    return db.outcomes(_slice(spark, source_dir, country, league, home_team, away_team, result))


def slice_mean_by_outcome(spark: SparkSession, source_dir: str, country=None, league=None,
                          home_team=None, away_team=None, result=None) -> DataFrame:
    """Mean height and weight advantage per result within a slice."""
    return db.size_means(_slice(spark, source_dir, country, league, home_team, away_team, result))


def slice_boxplot_stats(spark: SparkSession, source_dir: str, country=None, league=None,
                        home_team=None, away_team=None, result=None) -> DataFrame:
    """Box-plot statistics of rating advantage per result within a slice."""
    return db.rating_box(_slice(spark, source_dir, country, league, home_team, away_team, result))


def slice_ols_coefficients(spark: SparkSession, source_dir: str, country=None, league=None,
                           home_team=None, away_team=None, result=None, features=None) -> DataFrame:
    """Coefficients of the slice's home-win model on the chosen features."""
    rows = _slice(spark, source_dir, country, league, home_team, away_team, result)
    return db.coefficients(db.fit(rows, features))


def slice_ols_fit(spark: SparkSession, source_dir: str, country=None, league=None, home_team=None,
                  away_team=None, result=None, features=None) -> DataFrame:
    """R² of the slice model as a number and as percentage text."""
    rows = _slice(spark, source_dir, country, league, home_team, away_team, result)
    return db.fit_quality(db.fit(rows, features))


def slice_model_equation(spark: SparkSession, source_dir: str, country=None, league=None,
                         home_team=None, away_team=None, result=None, features=None) -> DataFrame:
    """The slice model written as one line of text."""
    rows = _slice(spark, source_dir, country, league, home_team, away_team, result)
    return db.equation(db.fit(rows, features))


def slice_trend_line(spark: SparkSession, source_dir: str, country=None, league=None, home_team=None,
                     away_team=None, result=None) -> DataFrame:
    """Simple regression line of home win on rating advantage at 80 points."""
    return db.trend_line(_slice(spark, source_dir, country, league, home_team, away_team, result))


def slice_rating_bins(spark: SparkSession, source_dir: str, country=None, league=None, home_team=None,
                      away_team=None, result=None, width: float = 1.0) -> DataFrame:
    """Counts per rating-advantage bin and home-win value within a slice."""
    rows = _slice(spark, source_dir, country, league, home_team, away_team, result)
    return db.rating_bins(rows, width)


# ---- random forests ---------------------------------------------------------------------------

def forest_base3_gini_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini importance of the BASE3 forest fitted on complete enriched rows."""
    return fr.gini(_study(spark, source_dir), "base3")


def forest_base3_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion matrix and class errors of the BASE3 forest on rows its trees were not fitted on."""
    return fr.left_out_confusion(_study(spark, source_dir), "base3")


def forest_full7_gini_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini importance of the FULL7 forest fitted on the training set."""
    return fr.gini(_study(spark, source_dir), "full7")


def forest_full7_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion matrix and class errors of the FULL7 forest on rows its trees were not fitted on."""
    return fr.left_out_confusion(_study(spark, source_dir), "full7")


def forest_full7_permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy lost on unseen rows when each FULL7 feature is shuffled."""
    return fr.left_out_permutation(_study(spark, source_dir), "full7")


def forest_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """How deep the FULL7 forest's trees must grow before its importances settle."""
    return fr.settling_depth(_study(spark, source_dir))


def league_forest_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The FULL7 forest fitted separately per league, ranked by Gini importance."""
    return fr.league_importance(_study(spark, source_dir))


def slice_forest_importance(spark: SparkSession, source_dir: str, country=None, league=None,
                            home_team=None, away_team=None, result=None, features=None) -> DataFrame:
    """A forest refitted on one slice and chosen features, ranked by Gini importance."""
    study = _study(spark, source_dir)
    flt = SliceFilter(country, league, home_team, away_team, result)
    rows = slice_rows(fr.mart_rows_with_id(study), flt)
    return fr.forest_importance(rows, fr.spec_for(db.menu_features(features)))


# ---- streaming --------------------------------------------------------------------------------

def latest_player_ratings_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest rating snapshot per player, maintained by a stream over player_attributes.

    The stream reads the player_attributes Parquet files as they arrive, runs
    until everything available is processed, and the current table is read
    from the changes it wrote.
    """
    base = new_output_path(spark, "player_ratings_stream")
    schema = TABLE_SCHEMAS["player_attributes"]
    source = as_glob(f"{source_dir.rstrip('/')}/player_attributes.parquet")
    query = start_newest_snapshots(spark, source, schema, "player_api_id",
                                   changes=f"{base}/changes", checkpoint=f"{base}/checkpoint")
    query.awaitTermination()
    return current_snapshots(spark, f"{base}/changes", "player_api_id", schema)


# ---- whole runs -------------------------------------------------------------------------------

def batch_analysis_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch analysis written as tables; one manifest row per output."""
    return rp.batch_analysis(_study(spark, source_dir))


def slice_dashboard_refresh(spark: SparkSession, source_dir: str, country=None, league=None,
                            home_team=None, away_team=None, result=None, features=None) -> DataFrame:
    """Every dashboard output for one slice and feature list, written as tables; a manifest."""
    flt = SliceFilter(country, league, home_team, away_team, result)
    return rp.dashboard_refresh(_study(spark, source_dir), flt, features)
