"""Operators on small hand-made tables with hand-computed answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from pitchlens.functions.distributions import f_upper_tail_value, t_two_sided_value
from pitchlens.operators.lineups import lineup_long, side_means
from pitchlens.operators.lookups import attach, bounded_broadcast, fits_broadcast, size_aggregates
from pitchlens.operators.snapshots import newest_per_key
from pitchlens.plans.enrichment import with_outcomes


def test_outcome_rules(spark):
    df = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (3, 0, 3), (4, None, 1)],
                               "id BIGINT, home_team_goal INT, away_team_goal INT")
    rows = {r.id: r for r in with_outcomes(df).collect()}
    assert [rows[i].result for i in (1, 2, 3, 4)] == ["Home Win", "Draw", "Away Win", "Draw"]
    assert [rows[i].home_win_binary for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [rows[i].goal_difference for i in (1, 2, 3, 4)] == [1, 0, -3, None]
    assert [rows[i].home_win_factor for i in (1, 2, 3, 4)] == ["Win", "No Win", "No Win", "No Win"]


def test_newest_snapshot_rules(spark):
    day = dt.datetime
    df = spark.createDataFrame([
        (1, 7, day(2010, 1, 1), 70.0), (2, 7, day(2010, 1, 2, 8), None),
        (3, 7, day(2010, 1, 2, 20), 90.0), (4, 7, None, 99.0), (2, 7, day(2010, 1, 2, 8), None),
        (5, 8, None, 50.0), (6, 8, None, 55.0)],
        "seq BIGINT, player_api_id BIGINT, date TIMESTAMP_NTZ, overall_rating DOUBLE")
    out = {r.player_api_id: r for r in newest_per_key(df, "player_api_id").collect()}
    assert out[7].seq == 2 and out[7].overall_rating is None
    assert out[8].seq == 5


def test_newest_snapshot_ignores_partitioning(spark):
    rows = [(s, s % 3, dt.datetime(2011, 1 + s % 5, 1 + s % 7), float(s)) for s in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, k BIGINT, date TIMESTAMP_NTZ, v DOUBLE")
    a = sorted(newest_per_key(df, "k").collect())
    b = sorted(newest_per_key(df.repartition(7), "k").collect())
    assert a == b


def test_lineup_means_rules(spark):
    profile = {1: 60.0, 2: 90.0, 3: 70.0, 4: None, 5: 80.0}
    matches = spark.createDataFrame(
        [(10, 1, 1, 2, None, None, None), (11, 3, 4, 5, None, None, None),
         (12, None, None, None, None, None, None)],
        "id BIGINT, home_player_1 BIGINT, home_player_2 BIGINT, home_player_3 BIGINT, "
        "away_player_1 BIGINT, away_player_2 BIGINT, away_player_3 BIGINT")
    prof = spark.createDataFrame(list(profile.items()), "player_api_id BIGINT, overall_rating DOUBLE")
    long = lineup_long(matches, slots=(1, 2, 3)).join(prof, "player_api_id")
    out = {r.id: r for r in side_means(long, {"rating": "overall_rating"}).collect()}
    assert out[10].home_team_rating == pytest.approx(70.0)
    assert out[11].home_team_rating == pytest.approx(75.0)
    assert 12 not in out
    assert lineup_long(matches, slots=(1, 2, 3)).where("id = 12").count() == 0


def test_distribution_tails():
    assert f_upper_tail_value(21.0, 2.0, 6.0) == pytest.approx(1 / 512)
    assert t_two_sided_value(2.0, 1.0) == pytest.approx(1 - 2 * math.atan(2.0) / math.pi)
    assert t_two_sided_value(1.959963984540054, 1e7) == pytest.approx(0.05, rel=1e-4)


def test_size_bound_counts_widths_and_string_bytes(spark):
    # Two BIGINT keys (8 bytes each), one DOUBLE (8), one string measured in UTF-8 bytes.
    df = spark.createDataFrame([(1, 10, 1.5, "ab"), (2, 20, None, "ñ"), (3, 30, 2.0, None)],
                               "k BIGINT, v BIGINT, x DOUBLE, s STRING")
    row = df.agg(*size_aggregates(df)).first()
    assert row["rows"] == 3
    assert row["bytes"] == 3 * (16 + 8 + 8 + 8) + (2 + 2 + 0)
    assert fits_broadcast(3, row["bytes"], max_rows=3, max_bytes=row["bytes"])
    assert not fits_broadcast(3, row["bytes"], max_rows=2, max_bytes=10**9)
    assert not fits_broadcast(3, row["bytes"], max_rows=10, max_bytes=row["bytes"] - 1)


def test_lookup_over_the_byte_bound_is_not_broadcast(spark):
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "id BIGINT, key BIGINT")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "key BIGINT, name STRING")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = attach(fact, dim, "key", "key", {"name": "name"}, max_rows=10)
        assert "BroadcastHashJoin" in big._jdf.queryExecution().executedPlan().toString()
        side = dim.select("key", "name")
        probe = side.agg(*size_aggregates(side)).first()
        assert bounded_broadcast(side, 10, probe["bytes"] - 1) is side
        assert bounded_broadcast(side, 10, probe["bytes"]) is not side
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(tuple(r) for r in big.collect()) == [(1, 1, "one"), (2, 2, "two"), (3, 9, None)]


def test_newest_row_is_the_same_with_and_without_text(spark):
    rows = [(1, 5, "2020-01-02 08:00:00", 1.0), (1, 4, "2020-01-02 23:00:00", None), (1, 9, "2020-01-01 00:00:00", 3.0),
            (2, 7, None, 4.0), (2, 6, None, 5.0), (3, 1, None, 6.0), (3, 8, "1950-01-01 00:00:00", 7.0),
            (None, 2, "2020-01-01 00:00:00", 8.0)]
    history = spark.createDataFrame(rows, "k INT, seq LONG, day STRING, v DOUBLE").selectExpr(
        "k", "seq", "CAST(day AS TIMESTAMP_NTZ) date", "v", "'x' note")
    numbers = newest_per_key(history, "k", columns=["k", "seq", "v"])
    assert sorted(map(tuple, numbers.collect()), key=str) == sorted(
        [(1, 4, None), (2, 6, 5.0), (3, 8, 7.0), (None, 2, 8.0)], key=str)
    whole = newest_per_key(history, "k").select("k", "seq", "v")
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, numbers.collect()), key=str)
    plan = numbers._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
