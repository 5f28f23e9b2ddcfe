"""Physical plans: no cartesian products or row-wise Python, pushed filters, pruned scans, map-side reduction."""

from __future__ import annotations

import contextlib
import io
import re

from support import scale_dir
from pitchlens.operators.lineups import LINEUPS_PER_TASK, side_means, together
from pitchlens.plans import enrichment as en
from pitchlens.plans import jobs
from pitchlens.plans.study import study_for


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_enrichment_plan(spark):
    sources = study_for(spark, scale_dir("sf0.01")).sources
    plan = plan_of(en.enrich(sources))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert plan.count("player_attributes.parquet]") == 1
    nodes = [line for line in plan.splitlines() if re.match(r"\(\d+\) ", line)]
    assert sum(" Generate" in line for line in nodes) == 1
    # Four name lookups, two tactic lookups, profile to player, slots to profiles, means to matches.
    assert sum("Join" in line for line in nodes) == 9
    assert "partial_max_by" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(jobs.match_outcomes(spark, scale_dir("sf0.01")))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("home_player" not in line and "season" not in line for line in read)


def test_slice_filters_reach_the_scan(spark):
    plan = plan_of(jobs.slice_matches(spark, scale_dir("sf0.01"), country="Zåra", result="Draw"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(country_name,Zåra)" in line and "EqualTo(result,Draw)" in line for line in pushed)


def test_statistics_stay_on_the_jvm(spark):
    for job in (jobs.numeric_summary, jobs.correlation_matrix_full9, jobs.advantage_by_outcome):
        plan = plan_of(job(spark, scale_dir("sf0.01")))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_slots_meet_profiles_unsorted(spark):
    plan = plan_of(jobs.lineup_slots_long(spark, scale_dir("sf0.01")))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_tasks_average_few_lineups_however_many_there_are(spark):
    slots = spark.range(0, 1000).selectExpr("id % 100 AS id", "'home' AS side", "1 AS overall_rating")
    dealt = together(slots, lineups=5_000_000)
    assert dealt.rdd.getNumPartitions() == 5_000_000 // LINEUPS_PER_TASK
    means = side_means(dealt, {"rating": "overall_rating"})
    assert means.count() == 100 and plan_of(means).count("Exchange hashpartitioning") <= 1
