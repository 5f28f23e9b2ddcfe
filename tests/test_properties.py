"""Properties that must hold for any input: side swaps negate differences, ANOVA sums add up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import scale_dir
from pitchlens.plans.enrichment import ADVANTAGES, TACTIC_DIFFERENCES, enrich
from pitchlens.sources.tables import MatchSources, load_sources


def _swapped(matches):
    swap = {}
    for c in matches.columns:
        if c.startswith("home_"):
            swap[c] = F.col("away_" + c[len("home_"):])
        elif c.startswith("away_"):
            swap[c] = F.col("home_" + c[len("away_"):])
    return matches.withColumns(swap)


def test_swapping_sides_negates_every_difference(spark):
    src = load_sources(spark, scale_dir("sf0.01"))
    flipped = MatchSources({**src.tables, "matches": _swapped(src.matches)}, src.source_columns)
    a = enrich(src).alias("a")
    b = enrich(flipped).alias("b")
    j = a.join(b, "id")
    mirror = {"Home Win": "Away Win", "Away Win": "Home Win", "Draw": "Draw"}
    rows = j.select("a.result", "b.result", "a.goal_difference", "b.goal_difference",
                    *[F.col(f"a.{c}") + F.col(f"b.{c}") for c in (*TACTIC_DIFFERENCES, *ADVANTAGES)]).collect()
    assert len(rows) == src.matches.count()
    for r in rows:
        ra, rb, ga, gb, *sums = r
        assert mirror[ra] == rb or (ga is None and ra == rb == "Draw")
        assert (ga is None and gb is None) or ga == -gb
        assert all(s is None or abs(s) < 1e-9 for s in sums)
