"""Snapshots in force, forecasts and drivers against plain Python and NumPy on the same rows."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from pitchlens.operators.as_of import in_force_before
from pitchlens.plans import enrichment as en
from pitchlens.plans import jobs
from support import scale_dir

SF = "sf0.001"


def test_only_earlier_days_are_in_force(spark):
    day = lambda d, h=0: datetime(2020, 1, d, h)
    history = spark.createDataFrame(
        [(4, 1, day(1, 9), 10.0), (3, 1, day(1, 20), 11.0), (3, 1, day(1, 20), 11.0), (5, 1, day(5), None),
         (6, 1, None, 99.0), (7, 2, day(3), 20.0)], "seq long, team long, date timestamp_ntz, speed double")
    asked = spark.createDataFrame([(1, day(1)), (1, day(2)), (1, day(2)), (1, day(5)), (1, day(6)), (2, day(3)),
                                   (3, day(9)), (None, day(9))], "team long, day timestamp_ntz")
    found = in_force_before(history, asked.selectExpr("team", "date(day) day"), "team", ("speed",)).collect()
    assert sorted((r.team, r.day.day, r.speed) for r in found) == [(1, 2, 11.0), (1, 5, 11.0), (1, 6, None)]


def test_features_at_kickoff_match_a_row_by_row_search(spark):
    folder = scale_dir(SF)
    read = lambda name: pd.read_parquet(f"{folder}/{name}.parquet")
    matches, player = read("matches"), read("player").set_index("player_api_id")
    history = {}
    for name, key in (("team_attributes", "team_api_id"), ("player_attributes", "player_api_id")):
        rows = read(name).dropna(subset=["date"]).drop_duplicates()
        rows["day"] = rows["date"].dt.normalize()
        history[name] = {k: g.sort_values(["day", "seq"], ascending=[False, True]) for k, g in rows.groupby(key)}

    def newest(name, key, day):
        rows = history[name].get(key)
        rows = rows[rows["day"] < day] if rows is not None else ()
        return rows.iloc[0] if len(rows) else None

    def mean(values):
        values = [v for v in values if not pd.isna(v)]
        return sum(values) / len(values) if values else np.nan

    got = {r.id: r for r in jobs.enrich_matches_at_kickoff(spark, folder).collect()}
    assert len(got) == len(matches)
    for m in matches.iloc[::7].to_dict("records"):
        day, want = m["date"].normalize(), {}
        teams = [newest("team_attributes", m[f"{side}_team_api_id"], day) for side in ("home", "away")]
        for name in ("diff_pressure", "diff_aggression", "diff_speed", "diff_chance_passing"):
            values = [np.nan if t is None else t[en.TACTIC_DIFFERENCES[name]] for t in teams]
            want[name] = values[0] - values[1]
        sides = []
        for side in ("home", "away"):
            slots = [m[f"{side}_player_{i}"] for i in range(1, 12)]
            found = [(p, newest("player_attributes", p, day)) for p in slots if not pd.isna(p)]
            found = [(p, s) for p, s in found if s is not None]
            sides.append((mean([s["overall_rating"] for _, s in found]),
                          *[mean([player[c].get(p, np.nan) for p, _ in found]) for c in ("height", "weight")]))
        for i, name in enumerate(("rating_advantage", "height_advantage", "weight_advantage")):
            want[name] = sides[0][i] - sides[1][i]
        for name, value in want.items():
            actual = got[m["id"]][name]
            assert (actual is None) == bool(np.isnan(value)), (m["id"], name)
            assert actual is None or actual == pytest.approx(value, abs=1e-9)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
