"""Shards for a corpus by jump consistent hashing.

A document's shard depends only on its key and the number of shards, and no table of
ring positions is kept. When a shard is appended, the documents that move all move into
the new shard, and they are just its share of the corpus.

Within a shard every document gets a slot, numbered from 0 without gaps. Slots are
numbered in hash-made blocks of bounded size whose offsets are added up from their
counts, so no task ever sorts a whole shard.

Edge cases: null keys count as the key 0. Repeated rows go to the same shard and get
slots of their own. An empty table gives an empty result. Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.llm.columns import fields_of, row_hash

# Rows numbered by one task at a time.
ROWS_PER_BLOCK = 100_000
# A key makes about log(shards) jumps; more than this is as good as impossible for any number of shards.
MOST_JUMPS = 64


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a 64-bit integer key.

    A key jumps from shard to shard, each jump drawn from a hash of the key and the jump's
    number, until it would pass the last shard.
    """
    key = F.coalesce(key.cast("long"), F.lit(0))

    def jump(state: Column, number: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, number), 33) + 1  # 1 to 2^31
        ahead = F.floor((state["ahead"] + 1) * (F.lit(2.0 ** 31) / draw)).cast("long")
        return F.when(state["ahead"] < shards, F.struct(state["ahead"].alias("shard"), ahead.alias("ahead"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("ahead"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, jump, lambda s: s["shard"].cast("int"))


def with_slots(df: DataFrame, group: str, key: str, into: str = "slot",
               rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps; a column named ``into`` is replaced."""
    blocks = max(1, -(-df.count() // rows_per_block))
    # Blocks follow from the whole row, so rows that share a key are spread as well.
    placed = df.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(key).alias("key"),
                       F.pmod(row_hash(df, "slot"), F.lit(blocks)).alias("block"))
    counts = placed.groupBy("group", "block").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("group", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("group", "block").orderBy("key")
    slot = (F.col("offset") + F.col("nth") - 1).cast("long").alias(into)
    return (placed.withColumn("nth", F.row_number().over(within)).join(offsets, ["group", "block"])
            .select(*fields_of("row", df, without=(into,)), slot))


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", shard: str = "shard",
                  slot: str = "slot", grown: str | None = None) -> DataFrame:
    """Add each row's shard and slot and, if ``grown`` is given, its shard with one more shard.

    Columns of ``df`` with these names are replaced.
    """
    out = df.withColumn(shard, shard_of(F.col(key), shards))
    if grown:
        out = out.withColumn(grown, shard_of(F.col(key), shards + 1))
    return with_slots(out, shard, key, slot)
