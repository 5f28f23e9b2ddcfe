"""Mix documents to target weights by a budget handed down a tree of groups.

The levels of the tree are columns, for instance domain, language and source. The token
budget is split at the top by the target weights and handed down level by level. No group
is given more than its documents can supply in the allowed number of epochs; what it
cannot use goes to its siblings in proportion to their weights, and only when all of them
are full does it go unspent to the level above. Because a group's limit is the sum of its
children's limits, splitting from the top down settles this in one pass per level.

Each leaf then takes a prefix of its documents in a seeded random order, one order per
epoch, until its tokens are spent; a further epoch starts only when the one before is
used up. The prefix is found in two steps: tokens are added up per slice of the random
order, and only the slice in which the budget ends is ordered row by row. A leaf with a
third of all documents is therefore never sorted as a whole.

Edge cases: null and empty values of a level form one group. Rows equal in every column are
taken together. Documents with no tokens cost nothing and are taken with the prefix that
reaches them. A weight of 0 leaves a group out; groups
without a weight get the weight 1. An empty table gives an empty result. The result can
pass the budget by less than one document per leaf, and stays below it when all groups are full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.columns import fields_of, row_hash
from pitchlens.session import publish

# Documents that share a slice of the random order, about.
ROWS_PER_SLICE = 50_000
# Places in the random order.
DRAWS = 1 << 40


def word_tokens(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, F.coalesce(F.col(level).cast("string"), F.lit(""))),
                      F.lit(1.0))


def share_out(groups: DataFrame, parent: Sequence[str], level: str, budget: Column,
              weights: Mapping[str, float]) -> DataFrame:
    """Split each parent's ``budget`` among its children with their limits in ``_limit``; adds ``_budget``.

    Children are put in the order in which they fill up. The tokens per unit of weight that
    the open ones receive is what is left after the full ones, over the weights still open.
    """
    rows = groups.withColumn("_w", _weight(level, weights)).withColumn("_given", budget)
    rows = rows.withColumn("_full_at", F.when(F.col("_w") > 0, F.col("_limit") / F.col("_w"))
                           .otherwise(F.lit(float("inf"))))
    order = Window.partitionBy(*parent).orderBy("_full_at", F.col(level).asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    rate = ((F.col("_given") - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
            / F.nullif(F.sum("_w").over(onward), F.lit(0.0)))
    rows = rows.withColumn("_rate", rate)
    # The first child that the rate does not fill sets the rate for itself and all after it.
    level_rate = F.max(F.when(F.col("_rate") <= F.col("_full_at"), F.col("_rate"))).over(
        Window.partitionBy(*parent))
    return (rows.withColumn("_level", level_rate)
            .withColumn("_budget", F.when(F.col("_w") <= 0, F.lit(0.0)).otherwise(F.least(
                F.col("_limit").cast("double"),
                F.coalesce(F.col("_level") * F.col("_w"), F.col("_limit").cast("double")))))
            .drop("_w", "_given", "_full_at", "_rate", "_level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], budget: float,
                 weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """Tokens granted to every leaf; ``leaves`` has one row per leaf with its ``_tokens``."""
    granted = None
    for depth, level in enumerate(levels, 1):
        parent, path = list(levels[:depth - 1]), list(levels[:depth])
        usable = F.when(_usable(levels[depth - 1:], weights), F.col("_tokens")).otherwise(0)
        groups = leaves.groupBy(*path).agg((F.sum(usable) * max_epochs).alias("_limit"))
        if granted is None:
            granted = share_out(groups, parent, level, F.lit(float(budget)), weights.get(level, {}))
        else:
            above = granted.select(*[F.col(c).alias(f"_up_{c}") for c in parent],
                                   F.col("_budget").alias("_above"))
            same = [groups[c].eqNullSafe(above[f"_up_{c}"]) for c in parent]
            joined = groups.join(above, same).drop(*[f"_up_{c}" for c in parent])
            granted = share_out(joined, parent, level, F.col("_above"),
                                weights.get(level, {})).drop("_above")
    return granted.drop("_limit")


def _usable(levels: Sequence[str], weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Whether no weight at or below this level leaves the leaf out."""
    out = F.lit(True)
    for level in levels:
        out = out & (_weight(level, weights.get(level, {})) > 0)
    return out


def mix(df: DataFrame, levels: Sequence[str] | Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        tokens: Column, budget_share: float = 1.0, max_epochs: int = 1, seed: int = 7,
        rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Choose documents so that the groups' tokens follow ``weights``.

    ``levels`` names the columns of the tree from the top, or maps names to expressions.
    ``weights`` gives the weights of their values, and ``budget_share`` is the budget as a
    share of all tokens of ``df``.
    Returns the columns of ``df`` with ``mix_epoch`` (from 1) and ``mix_tokens``; a document
    appears once per epoch that takes it. Columns of ``df`` with these two names are replaced.
    """
    spark = df.sparkSession
    names = [f"_level{i}" for i in range(len(levels))]
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    slices = max(1, -(-df.count() // rows_per_slice))
    values = levels.values() if isinstance(levels, Mapping) else map(F.col, levels)
    groups = [F.coalesce(value.cast("string"), F.lit("")).alias(n) for n, value in zip(names, values, strict=True)]
    # Rows that share an id still have places of their own in the random order.
    about = [row_hash(df, seed).alias("_row_hash"), tokens.cast("long").alias("mix_tokens"), *groups]

    def placed(frame: DataFrame) -> DataFrame:
        """Every row once per epoch, with its place ``_draw`` in the epoch's random order."""
        epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("mix_epoch")
        return frame.select("*", epoch).withColumn("_draw", F.pmod(
            F.xxhash64("_row_hash", "mix_epoch"), F.lit(DRAWS)))

    sizes = publish(df.select(*about), spark, "mix-sizes")
    drawn = placed(sizes).withColumn("_slice", F.floor(F.col("_draw") / (DRAWS / slices)))
    leaf = [*names, "mix_epoch"]
    sums = drawn.groupBy(*leaf, "_slice").agg(F.sum("mix_tokens").alias("_tokens"))
    leaves = sizes.groupBy(*names).agg(F.sum("mix_tokens").alias("_tokens"))
    total = sizes.agg(F.sum("mix_tokens")).first()[0] or 0
    granted = leaf_budgets(leaves, names, total * budget_share, by_name, max_epochs)
    before = Window.partitionBy(*names).orderBy("mix_epoch", "_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    opened = (sums.withColumn("_start", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
              .join(granted, names).where("_start < _budget"))
    ended = F.col("_start") + F.col("_tokens") > F.col("_budget")
    # Where the budget ends inside a slice, the last row that starts below it sets the end.
    edge = opened.where(ended).select(*leaf, "_slice", (F.col("_budget") - F.col("_start")).alias("_left"))
    spent = F.sum("mix_tokens").over(Window.partitionBy(*leaf, "_slice").orderBy("_draw", "_row_hash")
                                     .rowsBetween(Window.unboundedPreceding, -1))
    edge = (drawn.join(edge, [*leaf, "_slice"]).withColumn("_spent", F.coalesce(spent, F.lit(0)))
            .where("_spent < _left").groupBy(*leaf).agg(F.max("_draw").alias("_end")))
    whole = (opened.where(~ended).groupBy(*leaf)
             .agg(((F.max("_slice") + 1) * (DRAWS / slices)).cast("long").alias("_end")))
    ends = publish(whole.union(edge).groupBy(*leaf).agg(F.max("_end").alias("_end")), spark, "mix-ends")
    out = placed(df.select(F.struct("*").alias("_row"), *about))
    return out.join(ends, leaf).where("_draw <= _end").select(
        *fields_of("_row", df, without=("mix_epoch", "mix_tokens")), "mix_epoch", "mix_tokens")
