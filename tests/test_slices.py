"""Slice filters: 'all' markers switch a filter off, shared team names select every id, text is exact."""

from __future__ import annotations

import os

import pytest

from support import duck, scale_dir
from pitchlens.plans import duckdb_sql as q
from pitchlens.plans import jobs

ODD = scale_dir("odd")
pytestmark = pytest.mark.skipif(not os.path.isdir(ODD), reason="needs the dirty copy of the tables")


def test_shared_name_selects_every_team_id(spark):
    for scale in ("odd", "sf0.01", "sf0.1"):
        con = duck(scale_dir(scale))
        mart = con.execute(q.MART_SQL).df()
        shared = [row[0] for row in con.execute(q.SHARED_TEAM_NAMES_SQL).fetchall()
                  if (mart["home_team_name"] == row[0]).any()]
        if shared:
            break
    else:
        pytest.skip("no shared long name with home matches in these tables")
    got = jobs.slice_matches(spark, scale_dir(scale), home_team=shared[0], country="Todos").count()
    assert got == (mart["home_team_name"] == shared[0]).sum()


def test_text_compares_exactly(spark):
    con = duck(ODD)
    mart = con.execute(q.MART_SQL).df()
    league = mart["league_name"].iloc[0]
    exact = jobs.slice_kpis(spark, ODD, league=league).first().matches
    assert exact == (mart["league_name"] == league).sum()
    assert jobs.slice_kpis(spark, ODD, league=league.upper() + " ").first().matches == (
        mart["league_name"] == league.upper() + " ").sum()
