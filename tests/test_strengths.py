"""Team strengths against a dense least-squares solution of the same matches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from support import duck, scale_dir
from pitchlens.operators.paired_ratings import rate
from pitchlens.plans import jobs


def solve(rows: pd.DataFrame) -> dict:
    """(group, player) -> (n, strength, edge) from one dense system per group."""
    found = {}
    for group, part in rows.dropna().groupby("group"):
        players = sorted(set(part["first"]) | set(part["second"]))
        design = np.zeros((len(part), len(players) + 1))
        at = {p: i for i, p in enumerate(players)}
        for i, (a, b) in enumerate(zip(part["first"], part["second"])):
            design[i, at[a]] += 1
            design[i, at[b]] -= 1
        design[:, -1] = 1
        penalty = np.diag([1.0] * len(players) + [0.0])
        beta = np.linalg.solve(design.T @ design + penalty, design.T @ part["margin"].to_numpy(float))
        for p in players:
            n = int(((part["first"] == p) | (part["second"] == p)).sum())
            found[group, p] = n, beta[at[p]], beta[-1]
    return found


def check(got, want):
    assert {(r[0], r[1]) for r in got} == set(want) and len(got) == len(want)
    for group, player, n, strength, edge in got:
        expected = want[group, player]
        assert n == expected[0]
        assert strength == pytest.approx(expected[1], abs=5e-4)
        assert edge == pytest.approx(expected[2], abs=5e-4)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_team_strengths_match_a_dense_solution(spark, sf):
    con = duck(scale_dir(sf))
    rows = con.execute("""SELECT season AS "group", home_team_api_id AS "first", away_team_api_id AS "second",
                          home_team_goal - away_team_goal AS margin FROM matches""").df()
    got = jobs.team_strengths(spark, scale_dir(sf)).collect()
    check([(r.season, r.team_api_id, r.matches, r.strength, r.home_edge) for r in got], solve(rows))
    names = dict(con.execute("SELECT team_api_id, team_long_name FROM team").fetchall())
    assert all(r.team_name == names.get(r.team_api_id) for r in got)


ODD = [
    ("a", 1, 2, 3), ("a", 1, 2, 3), ("a", 2, 1, -1), ("a", 3, 3, 4),   # repeated pairing; a team against itself
    ("a", 8, 9, 2),                                                   # never meets the others
    ("b", 1, 2, 0), ("b", 2, 1, 0),                                   # nothing to explain
    ("c", 5, 5, 7),                                                   # only a team against itself
    ("d", 1, 2, None), ("a", None, 2, 1), (None, 1, 2, 1),             # incomplete rows
] + [("e", 100, i, i % 4) for i in range(60)] + [("e", i, i + 1, 1) for i in range(0, 60, 7)]   # one busy team


def rated(spark, rows):
    df = spark.createDataFrame(rows, "g string, h long, a long, m int")
    return [tuple(r) for r in rate(df, F.col("g"), F.col("h"), F.col("a"), F.col("m")).collect()]


def test_odd_pairings(spark):
    check(rated(spark, ODD), solve(pd.DataFrame(ODD, columns=["group", "first", "second", "margin"])))


def test_no_contests(spark):
    assert rated(spark, []) == []
