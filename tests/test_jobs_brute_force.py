"""Jobs that DuckDB cannot state fully, against brute-force NumPy and pandas versions of the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from support import duck, scale_dir
from pitchlens.functions.distributions import t_two_sided_value
from pitchlens.plans import duckdb_sql as q
from pitchlens.plans import jobs
from pitchlens.plans.enrichment import FULL7, MENU9

SF = "sf0.01"


@pytest.fixture(scope="module")
def frames():
    con = duck(scale_dir(SF))
    return con.execute(q.ENRICHED_SQL).df(), con.execute(q.MART_SQL).df()


def _anova(values: pd.Series, groups: pd.Series):
    keep = values.notna()
    v, g = values[keep].astype(float), groups[keep]
    mean = v.mean()
    by = v.groupby(g)
    ssb = float(sum(len(x) * (x.mean() - mean) ** 2 for _, x in by))
    ssw = float(sum(((x - x.mean()) ** 2).sum() for _, x in by))
    return len(v), by.ngroups, ssb, ssw


def test_anova_matches_numpy(spark, frames):
    enriched, _ = frames
    got = {r.measure: r for r in jobs.anova_by_outcome(spark, scale_dir(SF)).collect()}
    for measure in ("diff_pressure", "diff_speed", "rating_advantage", "height_advantage", "weight_advantage"):
        n, k, ssb, ssw = _anova(enriched[measure], enriched["result"])
        r = got[measure]
        assert (r.n, r.df_between, r.df_within) == (n, k - 1, n - k)
        assert r.ss_between == pytest.approx(ssb, rel=1e-9) and r.ss_within == pytest.approx(ssw, rel=1e-9)
        f = (ssb / (k - 1)) / (ssw / (n - k))
        assert r.f_value == pytest.approx(f, rel=1e-9)
        # With three groups the F(2, d) upper tail has the closed form (1 + 2F/d)^(-d/2).
        assert r.p_value == pytest.approx((1 + 2 * f / (n - k)) ** (-(n - k) / 2), rel=1e-6, abs=1e-300)


def test_league_anova_matches_pandas(spark, frames):
    _, mart = frames
    got = {(r.country_name, r.league_name): r for r in jobs.league_anova_height(spark, scale_dir(SF)).collect()}
    for (c, lg), part in mart.groupby(["country_name", "league_name"]):
        if part["height_advantage"].notna().sum() == 0:
            assert (c, lg) not in got
            continue
        n, k, ssb, ssw = _anova(part["height_advantage"], part["result"])
        r = got[(c, lg)]
        assert (r.n, r.groups) == (n, k)
        assert r.ss_between == pytest.approx(ssb, rel=1e-7, abs=1e-9)
        assert r.ss_within == pytest.approx(ssw, rel=1e-7, abs=1e-9)


def _lstsq(df: pd.DataFrame, features):
    rows = df[["home_win_binary", *features]].dropna().astype(float)
    x = np.column_stack([np.ones(len(rows)), rows[list(features)].to_numpy()])
    y = rows["home_win_binary"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(y) - x.shape[1]
    sigma2 = resid @ resid / dof
    se = np.sqrt(np.abs(np.diag(sigma2 * np.linalg.pinv(x.T @ x))))
    tss = ((y - y.mean()) ** 2).sum()
    return beta, se, resid, 1 - resid @ resid / tss, len(y), dof


def test_ols_full7_matches_numpy(spark, frames):
    enriched, _ = frames
    beta, se, resid, r2, n, dof = _lstsq(enriched, FULL7)
    coef = sorted(jobs.ols_full7_coefficients(spark, scale_dir(SF)).collect(), key=lambda r: r.position)
    assert [r.estimate for r in coef] == pytest.approx(list(beta), rel=1e-8, abs=1e-12)
    assert [r.std_error for r in coef] == pytest.approx(list(se), rel=1e-8)
    fit = jobs.ols_full7_fit_summary(spark, scale_dir(SF)).first()
    assert (fit.n, fit.features, fit.df1, fit.df2) == (n, 7, 7, dof)
    assert fit.r_squared == pytest.approx(r2, rel=1e-9)
    assert fit.adj_r_squared == pytest.approx(1 - (1 - r2) * (n - 1) / dof, rel=1e-9)
    assert fit.sigma == pytest.approx(np.sqrt(resid @ resid / dof), rel=1e-9)
    assert [fit.resid_min, fit.resid_q1, fit.resid_median, fit.resid_q3, fit.resid_max] == pytest.approx(
        list(np.percentile(resid, [0, 25, 50, 75, 100])), rel=1e-8, abs=1e-12)


def test_league_ols_matches_numpy(spark, frames):
    _, mart = frames
    got = {}
    for r in jobs.league_ols_full7(spark, scale_dir(SF)).collect():
        got.setdefault((r.country_name, r.league_name), {})[r.position] = r
    for (c, lg), part in mart.groupby(["country_name", "league_name"]):
        complete = part[["home_win_binary", *FULL7]].dropna()
        if len(complete) < 10:
            assert (c, lg) not in got
            continue
        est = [got[(c, lg)][i].estimate for i in range(8)]
        design = np.column_stack([np.ones(len(complete)), complete[list(FULL7)].astype(float).to_numpy()])
        if np.linalg.matrix_rank(design) < design.shape[1]:
            assert any(e is None for e in est)
        else:
            beta, *_ = _lstsq(part, FULL7)
            assert est == pytest.approx(list(beta), rel=1e-6, abs=1e-9)


def test_league_correlation_matches_numpy(spark, frames):
    _, mart = frames
    cols = ["home_win_binary", "goal_difference", *FULL7]
    got = {(r.country_name, r.league_name, r.x, r.y): r for r in
           jobs.league_correlation_full9(spark, scale_dir(SF)).collect()}
    for (c, lg), part in mart.groupby(["country_name", "league_name"]):
        complete = part[cols].dropna().astype(float)
        corr = np.corrcoef(complete.to_numpy().T) if len(complete) >= 2 else None
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                r = got[(c, lg, a, b)]
                assert r.n == len(complete)
                constant = complete[a].nunique() < 2 or complete[b].nunique() < 2
                if len(complete) < 2 or constant:
                    assert r.r is None
                else:
                    assert r.r == pytest.approx(corr[i, j], abs=1e-9)


def test_mart_profile_matches_pandas(spark, frames):
    _, mart = frames
    got = {(r.column_name, r.statistic): r.value for r in jobs.mart_profile(spark, scale_dir(SF)).collect()}
    for c in ("goal_difference", "rating_advantage", "diff_width", "home_team_goal"):
        v = mart[c].dropna().astype(float)
        assert got[(c, "min")] == pytest.approx(v.min()) and got[(c, "max")] == pytest.approx(v.max())
        assert got[(c, "mean")] == pytest.approx(v.mean())
        assert [got[(c, s)] for s in ("q1", "median", "q3")] == pytest.approx(
            list(np.percentile(v, [25, 50, 75])))
        assert got[(c, "nulls")] == mart[c].isna().sum()
    assert got[("result", "Draw")] == (mart["result"] == "Draw").sum()
    assert got[("home_win_factor", "Win")] == (mart["home_win_factor"] == "Win").sum()
    assert got[("season", "length")] == len(mart)


def test_slice_means_and_ols_match_pandas(spark, frames):
    _, mart = frames
    league = mart["league_name"].value_counts().index[0]
    part = mart[mart["league_name"] == league]
    means = {(r.measure, r.result): r for r in
             jobs.slice_mean_by_outcome(spark, scale_dir(SF), league=league).collect()}
    for (measure, result), r in means.items():
        want = part.loc[part["result"] == result, measure].dropna().mean()
        assert r.mean == pytest.approx(want)
        assert float(r.label) == pytest.approx(round(want, 2), abs=1e-9)
    features = ["diff_width", "rating_advantage"]
    coef = sorted(jobs.slice_ols_coefficients(spark, scale_dir(SF), league=league, features=features)
                  .collect(), key=lambda r: r.position)
    ordered = [f for f in MENU9 if f in features]
    beta, *_ = _lstsq(part, ordered)
    assert [r.term for r in coef] == ["(Intercept)", *ordered]
    assert [r.estimate for r in coef] == pytest.approx([round(b, 4) for b in beta], abs=1e-4)


def test_report_manifests_match_jobs(spark):
    source = scale_dir("sf0.001")
    batch = {r.output: r.rows for r in jobs.batch_analysis_report(spark, source).collect()}
    assert batch["enriched"] == jobs.enrich_matches(spark, source).count()
    assert batch["mart"] == jobs.build_analysis_mart(spark, source).count()
    assert batch["numeric_summary"] == 17 and batch["forest_full7_confusion"] == 4
    dash = {r.output: r.rows for r in jobs.slice_dashboard_refresh(spark, source, result="Draw").collect()}
    assert dash["kpis"] == 1 and dash["trend_line"] in (0, 80)
    assert dash["outcome_distribution"] == jobs.slice_outcome_distribution(spark, source, result="Draw").count()
    assert dash["ols_fit"] == jobs.slice_ols_fit(spark, source, result="Draw").count()


def test_league_forests_cover_eligible_leagues(spark):
    """Every league with 20 complete rows and both classes gets one ranked share per feature."""
    source = scale_dir("sf0.001")
    mart = duck(source).execute(q.MART_SQL).df()
    complete = mart.dropna(subset=["home_win_factor", *FULL7])
    sizes = complete.groupby(["country_name", "league_name"])["home_win_factor"].agg(["size", "nunique"])
    eligible = {k for k, r in sizes.iterrows() if r["size"] >= 20 and r["nunique"] >= 2}
    got = jobs.league_forest_importance(spark, source).toPandas()
    assert list(got.columns) == ["country_name", "league_name", "feature", "importance_share", "rank"]
    assert set(zip(got.country_name, got.league_name)) == eligible
    for _, part in got.groupby(["country_name", "league_name"]):
        assert sorted(part.feature) == sorted(FULL7)
        assert sorted(part["rank"]) == list(range(1, len(FULL7) + 1))
        assert part.importance_share.sum() == pytest.approx(1.0)
        assert (part.importance_share >= 0).all()


def test_upsets_match_pandas(spark, frames):
    enriched, _ = frames
    beta, *_ = _lstsq(enriched, FULL7)
    rows = enriched.dropna(subset=[*FULL7, "home_team_goal", "away_team_goal"])
    chance = beta[0] + rows[list(FULL7)].astype(float).to_numpy() @ beta[1:]
    surprise = np.abs(chance - rows["home_win_binary"])
    want = rows.assign(surprise=surprise.round(9)).sort_values(["surprise", "id"], ascending=[False, True]).head(50)
    got = jobs.biggest_upsets(spark, scale_dir(SF), n=50).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 51)) and [r.id for r in got] == want["id"].tolist()
    assert [r.surprise for r in got] == pytest.approx(want["surprise"].tolist(), abs=1e-8)
    first = jobs.biggest_upsets(spark, scale_dir(SF)).orderBy("rank").collect()
    assert [r.id for r in first] == [r.id for r in got[:20]]


def test_style_effects_match_a_fit_with_a_term_per_team(spark):
    con = duck(scale_dir("sf0.001"))
    sides = con.execute("""
        WITH sides AS (
            SELECT home_team_api_id AS team, home_team_goal - away_team_goal AS margin, CAST(date AS DATE) AS day FROM matches
            UNION ALL SELECT away_team_api_id, away_team_goal - home_team_goal, CAST(date AS DATE) FROM matches),
        daily AS (SELECT team_api_id, CAST(date AS DATE) AS day, min_by(COLUMNS('^(build.*(Speed|Passing)|chance.*ing|defence.*)$'), seq)
                  FROM team_attributes WHERE date IS NOT NULL GROUP BY 1, 2)
        SELECT s.team, s.margin, d.* FROM sides s JOIN daily d ON d.team_api_id = s.team AND d.day = (
            SELECT max(x.day) FROM daily x WHERE x.team_api_id = s.team AND x.day < s.day)
        WHERE s.margin IS NOT NULL""").df()
    got = {r["style"]: r for r in jobs.style_change_effects(spark, scale_dir("sf0.001")).collect()}
    assert len(got) == 7
    for style, r in got.items():
        column = next(c for c in sides.columns if style in c)
        part = sides[["team", "margin", column]].dropna().astype(float)
        x, y = part[column].to_numpy(), part["margin"].to_numpy()
        teams = pd.get_dummies(part["team"]).to_numpy(float)
        design = np.column_stack([x, teams])
        beta, *_ = np.linalg.lstsq(design, y, rcond=None)
        assert r["n"] == len(part) and r["changed_teams"] == (part.groupby("team")[column].nunique() > 1).sum()
        assert r["overall_slope"] == pytest.approx(np.polyfit(x, y, 1)[0], rel=1e-6)
        assert r["within_slope"] == pytest.approx(beta[0], rel=1e-6, abs=1e-12)
        freedom = len(part) - teams.shape[1] - 1
        rest = y - design @ beta
        t = beta[0] / np.sqrt(rest @ rest / freedom * np.linalg.pinv(design.T @ design)[0, 0])
        assert r["within_p_value"] == pytest.approx(t_two_sided_value(t, freedom), rel=1e-6)


def test_quarantined_and_clean_matches_are_all_matches(spark):
    from pitchlens.plans.conflicts import quarantine
    from pitchlens.sources.tables import load_sources
    sources = load_sources(spark, scale_dir("sf0.001"))
    faulty, clean = quarantine(sources.matches, sources.league)
    both = faulty.drop("faults").unionAll(clean)
    assert faulty.count() and both.exceptAll(sources.matches).count() == 0 and both.count() == sources.matches.count()
