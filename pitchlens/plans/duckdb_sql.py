"""The jobs' results stated as DuckDB SQL over the seven input tables.

Each constant is one job's result, written independently of the Spark plan,
with the input tables registered as views under their own names. The tests
run both and compare them.
"""

from __future__ import annotations

from pitchlens.plans.enrichment import ENRICHED_COLUMNS, MART_COLUMNS, TRAINING_COLUMNS

# Newest snapshot per entity: latest calendar day, then smallest seq; undated rows last.
NEWEST_TEAM_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY team_api_id
        ORDER BY date IS NULL, CAST(date AS DATE) DESC, seq) AS rn
    FROM team_attributes) WHERE rn = 1
"""

NEWEST_PLAYER_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_api_id
        ORDER BY date IS NULL, CAST(date AS DATE) DESC, seq) AS rn
    FROM player_attributes) WHERE rn = 1
"""

PLAYER_PROFILE_SQL = f"""
SELECT n.player_api_id, n.overall_rating, p.height, p.weight
FROM ({NEWEST_PLAYER_SQL}) n LEFT JOIN player p ON p.player_api_id = n.player_api_id
"""

LINEUP_SLOTS_SQL = f"""
SELECT s.id, s.side, s.slot, s.player_api_id, p.overall_rating, p.height, p.weight
FROM (
    SELECT id, split_part(slot_name, '_', 1) AS side,
           CAST(split_part(slot_name, '_', 3) AS INTEGER) AS slot, player_api_id
    FROM (UNPIVOT (SELECT id, COLUMNS('^(home|away)_player_[0-9]+$') FROM matches)
          ON COLUMNS(* EXCLUDE (id)) INTO NAME slot_name VALUE player_api_id)
) s LEFT JOIN ({PLAYER_PROFILE_SQL}) p ON p.player_api_id = s.player_api_id
"""

LINEUP_MEANS_SQL = f"""
WITH side AS (
    SELECT id,
        avg(CASE WHEN side = 'home' THEN overall_rating END) AS home_team_rating,
        avg(CASE WHEN side = 'home' THEN height END) AS home_team_height,
        avg(CASE WHEN side = 'home' THEN weight END) AS home_team_weight,
        avg(CASE WHEN side = 'away' THEN overall_rating END) AS away_team_rating,
        avg(CASE WHEN side = 'away' THEN height END) AS away_team_height,
        avg(CASE WHEN side = 'away' THEN weight END) AS away_team_weight
    FROM ({LINEUP_SLOTS_SQL}) GROUP BY id)
SELECT m.id, home_team_rating, home_team_height, home_team_weight,
       away_team_rating, away_team_height, away_team_weight,
       home_team_rating - away_team_rating AS rating_advantage,
       home_team_height - away_team_height AS height_advantage,
       home_team_weight - away_team_weight AS weight_advantage
FROM matches m LEFT JOIN side ON side.id = m.id
"""

MATCH_OUTCOMES_SQL = """
SELECT id,
    CASE WHEN home_team_goal > away_team_goal THEN 'Home Win'
         WHEN home_team_goal < away_team_goal THEN 'Away Win' ELSE 'Draw' END AS result,
    CASE WHEN home_team_goal > away_team_goal THEN 1 ELSE 0 END AS home_win_binary,
    CASE WHEN home_team_goal > away_team_goal THEN 'Win' ELSE 'No Win' END AS home_win_factor,
    home_team_goal - away_team_goal AS goal_difference
FROM matches
"""

MATCH_NAMES_SQL = """
SELECT m.id, c.name AS country_name, l.name AS league_name,
       ht.team_long_name AS home_team_name, ht.team_short_name AS home_team_short_name,
       awt.team_long_name AS away_team_name, awt.team_short_name AS away_team_short_name
FROM matches m
LEFT JOIN country c ON c.id = m.country_id
LEFT JOIN league l ON l.id = m.league_id
LEFT JOIN team ht ON ht.team_api_id = m.home_team_api_id
LEFT JOIN team awt ON awt.team_api_id = m.away_team_api_id
"""

MATCH_TACTIC_DIFFERENCES_SQL = f"""
WITH t AS ({NEWEST_TEAM_SQL})
SELECT m.id,
    h.buildUpPlaySpeed - a.buildUpPlaySpeed AS diff_speed,
    h.buildUpPlayPassing - a.buildUpPlayPassing AS diff_build_passing,
    h.chanceCreationPassing - a.chanceCreationPassing AS diff_chance_passing,
    h.chanceCreationShooting - a.chanceCreationShooting AS diff_chance_shooting,
    h.defencePressure - a.defencePressure AS diff_pressure,
    h.defenceAggression - a.defenceAggression AS diff_aggression,
    h.defenceTeamWidth - a.defenceTeamWidth AS diff_width
FROM matches m
LEFT JOIN t h ON h.team_api_id = m.home_team_api_id
LEFT JOIN t a ON a.team_api_id = m.away_team_api_id
"""

ENRICHED_SQL = f"""
SELECT m.id, m.country_id, m.league_id, m.season, m.home_team_api_id, m.away_team_api_id,
       m.home_team_goal, m.away_team_goal, o.result, o.goal_difference, o.home_win_binary,
       o.home_win_factor, n.country_name, n.league_name, n.home_team_name, n.home_team_short_name,
       n.away_team_name, n.away_team_short_name, d.diff_speed, d.diff_build_passing,
       d.diff_chance_passing, d.diff_chance_shooting, d.diff_pressure, d.diff_aggression, d.diff_width,
       l.home_team_rating, l.home_team_height, l.home_team_weight, l.away_team_rating,
       l.away_team_height, l.away_team_weight, l.rating_advantage, l.height_advantage,
       l.weight_advantage
FROM matches m
JOIN ({MATCH_OUTCOMES_SQL}) o ON o.id = m.id
JOIN ({MATCH_NAMES_SQL}) n ON n.id = m.id
JOIN ({MATCH_TACTIC_DIFFERENCES_SQL}) d ON d.id = m.id
JOIN ({LINEUP_MEANS_SQL}) l ON l.id = m.id
"""

MART_SQL = f"""
SELECT country_name, league_name, season, home_team_name, away_team_name, result,
       home_win_binary, home_win_factor, home_team_goal, away_team_goal, goal_difference,
       home_team_rating, away_team_rating, rating_advantage, home_team_height, away_team_height,
       height_advantage, home_team_weight, away_team_weight, weight_advantage, diff_pressure,
       diff_aggression, diff_speed, diff_build_passing, diff_chance_passing,
       diff_chance_shooting, diff_width
FROM ({ENRICHED_SQL})
WHERE country_name IS NOT NULL AND league_name IS NOT NULL
  AND home_team_name IS NOT NULL AND away_team_name IS NOT NULL
"""

TRAINING_SQL = f"""
SELECT home_win_factor, home_win_binary, rating_advantage, height_advantage, weight_advantage,
       diff_pressure, diff_aggression, diff_speed, diff_chance_passing
FROM ({MART_SQL})
WHERE home_win_factor IS NOT NULL AND home_win_binary IS NOT NULL
  AND rating_advantage IS NOT NULL AND height_advantage IS NOT NULL
  AND weight_advantage IS NOT NULL AND diff_pressure IS NOT NULL
  AND diff_aggression IS NOT NULL AND diff_speed IS NOT NULL AND diff_chance_passing IS NOT NULL
"""


def over_enriched(body: str) -> str:
    """``body`` with the enriched table available as ``enriched``."""
    return f"WITH enriched AS ({ENRICHED_SQL}) {body}"


def over_mart(body: str) -> str:
    """``body`` with the analysis mart available as ``mart``."""
    return f"WITH mart AS ({MART_SQL}) {body}"


MART_EXCLUSIONS_SQL = over_enriched("""
SELECT id, country_name IS NULL AS missing_country, league_name IS NULL AS missing_league,
       home_team_name IS NULL AS missing_home_team, away_team_name IS NULL AS missing_away_team
FROM enriched
WHERE country_name IS NULL OR league_name IS NULL OR home_team_name IS NULL OR away_team_name IS NULL
""")

SNAPSHOT_COVERAGE_SQL = f"""
WITH tn AS ({NEWEST_TEAM_SQL}), pn AS ({NEWEST_PLAYER_SQL}),
team_day AS (
    SELECT team_api_id, CAST(date AS DATE) AS day, count(DISTINCT seq) AS k,
           max(CAST(date AS DATE)) OVER (PARTITION BY team_api_id) AS last_day
    FROM team_attributes WHERE date IS NOT NULL GROUP BY team_api_id, CAST(date AS DATE)),
player_day AS (
    SELECT player_api_id, CAST(date AS DATE) AS day, count(DISTINCT seq) AS k,
           max(CAST(date AS DATE)) OVER (PARTITION BY player_api_id) AS last_day
    FROM player_attributes WHERE date IS NOT NULL GROUP BY player_api_id, CAST(date AS DATE))
SELECT 'team' AS entity, (SELECT count(*) FROM tn) AS entities,
       (SELECT count(*) FROM team_day WHERE day = last_day AND k >= 2) AS tied,
       (SELECT count(*) FROM tn WHERE defencePressure IS NULL) AS null_newest_measure
UNION ALL
SELECT 'player', (SELECT count(*) FROM pn),
       (SELECT count(*) FROM player_day WHERE day = last_day AND k >= 2),
       (SELECT count(*) FROM pn WHERE overall_rating IS NULL)
"""

SHARED_TEAM_NAMES_SQL = """
SELECT team_long_name, count(DISTINCT team_api_id) AS team_count,
       list_sort(list(DISTINCT team_api_id)) AS team_api_ids
FROM team GROUP BY team_long_name HAVING count(DISTINCT team_api_id) >= 2
"""

LOAD_MATCH_SOURCES_SQL = """
SELECT 'country' AS table_name, count(*) AS row_count, 2 AS column_count FROM country
UNION ALL SELECT 'league', count(*), 3 FROM league
UNION ALL SELECT 'team', count(*), 5 FROM team
UNION ALL SELECT 'team_attributes', count(*), 14 FROM team_attributes
UNION ALL SELECT 'player', count(*), 6 FROM player
UNION ALL SELECT 'player_attributes', count(*), 8 FROM player_attributes
UNION ALL SELECT 'matches', count(*), 33 FROM matches
"""

ADVANTAGE_MEANS_SELECT = """
    avg(rating_advantage) AS avg_rating_advantage, avg(height_advantage) AS avg_height_advantage,
    avg(weight_advantage) AS avg_weight_advantage, avg(diff_pressure) AS avg_pressure,
    avg(diff_speed) AS avg_speed
"""

ADVANTAGE_BY_OUTCOME_SQL = over_enriched(
    f"SELECT result, {ADVANTAGE_MEANS_SELECT} FROM enriched GROUP BY result")

LEAGUE_ADVANTAGE_BY_OUTCOME_SQL = over_mart(
    f"SELECT country_name, league_name, result, {ADVANTAGE_MEANS_SELECT} FROM mart "
    "GROUP BY country_name, league_name, result")

SEASON_ADVANTAGE_BY_OUTCOME_SQL = over_enriched(
    f"SELECT season, result, {ADVANTAGE_MEANS_SELECT} FROM enriched GROUP BY season, result")

OUTCOME_DISTRIBUTION_SQL = over_enriched("SELECT result, count(*) AS n FROM enriched GROUP BY result")

LEAGUE_OUTCOME_DISTRIBUTION_SQL = over_mart(
    "SELECT country_name, league_name, result, count(*) AS n FROM mart "
    "GROUP BY country_name, league_name, result")

SEASON_OUTCOME_DISTRIBUTION_SQL = over_mart(
    "SELECT season, result, count(*) AS n FROM mart GROUP BY season, result")

OUTCOME_LEVEL_COUNTS_SQL = over_enriched("""
SELECT v.variable, v.position, v.level,
       (SELECT count(*) FROM enriched e
        WHERE (v.variable = 'result' AND e.result = v.level)
           OR (v.variable = 'home_win_factor' AND e.home_win_factor = v.level)) AS n
FROM (VALUES ('result', 1, 'Home Win'), ('result', 2, 'Draw'), ('result', 3, 'Away Win'),
             ('home_win_factor', 1, 'No Win'), ('home_win_factor', 2, 'Win'))
     v(variable, position, level)
""")

LEAGUE_KPIS_SQL = over_mart("""
SELECT country_name, league_name, count(*) AS matches, avg(goal_difference) AS avg_goal_difference,
       avg(home_win_binary) AS home_win_rate
FROM mart GROUP BY country_name, league_name
""")

HOME_TEAM_KPIS_SQL = over_mart("""
SELECT home_team_name, count(*) AS matches, avg(goal_difference) AS avg_goal_difference
FROM mart GROUP BY home_team_name
""")


def _names(columns: tuple[str, ...]) -> str:
    return "[" + ", ".join(f"'{c}'" for c in columns) + "]"


TABLE_SHAPE_SQL = f"""
SELECT 'enriched' AS table_name, (SELECT count(*) FROM ({ENRICHED_SQL})) AS row_count,
       {len(ENRICHED_COLUMNS)} AS column_count, {_names(ENRICHED_COLUMNS)} AS column_names
UNION ALL SELECT 'mart', (SELECT count(*) FROM ({MART_SQL})), {len(MART_COLUMNS)}, {_names(MART_COLUMNS)}
UNION ALL SELECT 'training', (SELECT count(*) FROM ({TRAINING_SQL})), {len(TRAINING_COLUMNS)},
       {_names(TRAINING_COLUMNS)}
"""

MEAN_BY_OUTCOME_SQL = f"""
WITH e AS ({ENRICHED_SQL}), m AS ({MART_SQL}),
long AS (
    SELECT 'diff_pressure' AS measure, result, diff_pressure AS value FROM e
    UNION ALL SELECT 'height_advantage', result, height_advantage FROM m
    UNION ALL SELECT 'rating_advantage', result, rating_advantage FROM m)
SELECT measure, result, avg(value) AS mean, 
       rtrim(rtrim(printf('%.2f', round_even(avg(value), 2) + 0.0), '0'), '.') AS label
FROM long WHERE value IS NOT NULL GROUP BY measure, result
"""

RATING_ADVANTAGE_BINS_SQL = over_mart("""
SELECT CAST(floor(rating_advantage / 1.0) AS BIGINT) AS bin,
       CAST(floor(rating_advantage / 1.0) AS BIGINT) * 1.0 AS bin_low, home_win_binary, count(*) AS n
FROM mart WHERE rating_advantage IS NOT NULL GROUP BY 1, 2, 3
""")

FILTER_CHOICES_SQL = over_mart("""
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY value COLLATE "binary") AS INTEGER)
       AS position, value
FROM (SELECT DISTINCT 'country' AS kind, country_name AS value FROM mart
      UNION SELECT DISTINCT 'league', league_name FROM mart)
""")

TEAM_NAME_CHOICES_SQL = over_mart("""
SELECT CAST(row_number() OVER (ORDER BY team_name COLLATE "binary") AS INTEGER) AS position, team_name
FROM (SELECT home_team_name AS team_name FROM mart UNION SELECT away_team_name FROM mart)
WHERE team_name IS NOT NULL
""")

PROFILED_NUMERIC = ("goal_difference", "diff_speed", "diff_build_passing", "diff_chance_passing",
                    "diff_chance_shooting", "diff_pressure", "diff_aggression", "diff_width",
                    "home_team_rating", "home_team_height", "home_team_weight", "away_team_rating",
                    "away_team_height", "away_team_weight", "rating_advantage", "height_advantage",
                    "weight_advantage")

NUMERIC_SUMMARY_SQL = over_enriched(
    "SELECT column_name, min(value) AS min, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3, "
    "max(value) AS max, count(*) FILTER (WHERE value IS NULL) AS nulls FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM enriched"
                         for c in PROFILED_NUMERIC)
    + ") GROUP BY column_name")

BOX_INPUT_SQL = f"""
    SELECT 'diff_speed' AS measure, result, diff_speed AS value FROM ({ENRICHED_SQL})
    WHERE diff_speed IS NOT NULL
    UNION ALL
    SELECT 'rating_advantage', result, rating_advantage FROM ({MART_SQL})
    WHERE rating_advantage IS NOT NULL
"""

BOX_FENCES_SQL = """
    SELECT measure, result, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
           quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
    FROM long GROUP BY measure, result
"""

BOXPLOT_STATS_SQL = f"""
WITH long AS ({BOX_INPUT_SQL}), f AS ({BOX_FENCES_SQL})
SELECT f.measure, f.result, f.n, f.q1, f.median, f.q3,
       least(min(value) FILTER (WHERE value >= lo), f.q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= hi), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN long USING (measure, result)
GROUP BY f.measure, f.result, f.n, f.q1, f.median, f.q3
"""

BOXPLOT_OUTLIERS_SQL = f"""
WITH long AS ({BOX_INPUT_SQL}), f AS ({BOX_FENCES_SQL})
SELECT measure, result, value FROM long JOIN f USING (measure, result)
WHERE value < lo OR value > hi
"""


def correlation_sql(columns: tuple[str, ...]) -> str:
    """Pearson matrix of ``columns`` over enriched rows complete in all of them."""
    keep = " AND ".join(f"{c} IS NOT NULL" for c in columns)
    parts = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            r = "1.0" if a == b else f"covar_pop({a}, {b}) / sqrt(var_pop({a}) * var_pop({b}))"
            parts.append(
                f"SELECT '{a}' AS x, '{b}' AS y, {i + 1} AS x_position, {j + 1} AS y_position, "
                f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN {r} END AS r "
                f"FROM c")
    body = " UNION ALL ".join(parts)
    return over_enriched(
        f", c AS (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in columns)} FROM enriched "
        f"WHERE {keep}) SELECT x, y, x_position, y_position, r, round_even(r, 2) AS r_rounded "
        f"FROM ({body})")


CORRELATION_MATRIX_BASE8_SQL = correlation_sql(
    ("goal_difference", "home_win_binary", "diff_speed", "diff_pressure", "diff_aggression",
     "diff_chance_passing", "home_team_goal", "away_team_goal"))

CORRELATION_FULL9 = ("home_win_binary", "goal_difference", "rating_advantage", "height_advantage",
                     "weight_advantage", "diff_pressure", "diff_aggression", "diff_speed",
                     "diff_chance_passing")
CORRELATION_MATRIX_FULL9_SQL = correlation_sql(CORRELATION_FULL9)
CORRELATION_PAIRS_FULL9_SQL = (
    f"SELECT * FROM ({CORRELATION_MATRIX_FULL9_SQL}) WHERE x_position <= y_position")

# Slice outputs for the whole mart (every filter switched off).
SLICE_MATCHES_SQL = MART_SQL

SLICE_KPIS_SQL = over_mart(
    "SELECT count(*) AS matches, avg(goal_difference) AS avg_goal_difference, "
    "coalesce(CAST(round_even(avg(goal_difference), 2) + 0.0 AS VARCHAR), 'N/A') "
    "AS avg_goal_difference_text FROM mart")

SLICE_OUTCOME_DISTRIBUTION_SQL = over_mart("SELECT result, count(*) AS n FROM mart GROUP BY result")

SLICE_BOXPLOT_STATS_SQL = over_mart("""
, long AS (SELECT 'rating_advantage' AS measure, result, rating_advantage AS value FROM mart
           WHERE rating_advantage IS NOT NULL),
f AS (""" + BOX_FENCES_SQL + """)
SELECT f.result, f.n, f.q1, f.median, f.q3,
       least(min(value) FILTER (WHERE value >= lo), f.q1) AS lower_whisker,
       greatest(max(value) FILTER (WHERE value <= hi), f.q3) AS upper_whisker,
       count(*) FILTER (WHERE value < lo OR value > hi) AS outliers
FROM f JOIN long USING (measure, result)
GROUP BY f.result, f.n, f.q1, f.median, f.q3
""")

SLICE_TREND_LINE_SQL = over_mart("""
, s AS (SELECT count(*) AS n, covar_pop(x, y) AS cxy, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my,
               min(x) AS lo, max(x) AS hi
        FROM (SELECT rating_advantage AS x, CAST(home_win_binary AS DOUBLE) AS y FROM mart
              WHERE rating_advantage IS NOT NULL)
        HAVING count(*) >= 11),
line AS (SELECT CASE WHEN vx > 0 THEN cxy / vx END AS b, mx, my, lo, hi FROM s)
SELECT CAST(p AS INTEGER) AS point, lo + (hi - lo) * p / 79.0 AS x,
       (my - b * mx) + b * (lo + (hi - lo) * p / 79.0) AS fitted
FROM line, range(80) t(p)
""")

SLICE_RATING_BINS_SQL = over_mart("""
, b AS (SELECT CAST(floor(rating_advantage / 1.0) AS BIGINT) AS bin, home_win_binary, count(*) AS n
        FROM mart WHERE rating_advantage IS NOT NULL GROUP BY 1, 2)
SELECT bin, home_win_binary, n FROM b WHERE (SELECT sum(n) FROM b) >= 11
""")

MATCH_CONFLICTS_SQL = """
WITH slots AS (
    SELECT id, count(*) > count(DISTINCT player) AS doubled
    FROM (UNPIVOT (SELECT id, COLUMNS('^(home|away)_player_[0-9]+$') FROM matches)
          ON COLUMNS(* EXCLUDE (id)) INTO NAME slot VALUE player) GROUP BY id),
checked AS (
    SELECT m.id, list_filter([
        CASE WHEN (home_team_goal IS NULL) <> (away_team_goal IS NULL) OR home_team_goal < 0 OR away_team_goal < 0
             THEN 'score' END,
        CASE WHEN home_team_api_id = away_team_api_id THEN 'same_team' END,
        CASE WHEN l.country_id <> m.country_id THEN 'country' END,
        CASE WHEN s.doubled THEN 'repeated_player' END,
        CASE WHEN count(*) OVER (PARTITION BY home_team_api_id, away_team_api_id, CAST(date AS DATE)) > 1
             THEN 'repeated_fixture' END], lambda x: x IS NOT NULL) AS faults
    FROM matches m LEFT JOIN league l ON l.id = m.league_id LEFT JOIN slots s ON s.id = m.id)
SELECT id, faults FROM checked WHERE len(faults) > 0
"""
